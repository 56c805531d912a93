"""Strict parsing of text fields into typed columns.

Every check is a regular expression plus a ``try_cast``, so malformed input
gives NULL instead of an error and the whole parse stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotrail.functions.geometry import col, is_finite

# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar time yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_long(c: str | Column) -> Column:
    """64-bit integer, or NULL when the text is not one (overflow included)."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_finite_double(c: str | Column) -> Column:
    """Finite decimal number, or NULL (NaN, infinity, 'NA', '' are rejected)."""
    c = col(c)
    v = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & is_finite(v), v)


def parse_time(c: str | Column) -> Column:
    """Zone-less timestamp from 'yyyy-MM-dd HH:mm:ss[.ffffff]'; impossible
    dates such as February 30th give NULL."""
    c = col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def field(parts: Column, i: int) -> Column:
    """Trimmed i-th element of a split array, NULL when absent."""
    return F.trim(F.get(parts, i))
