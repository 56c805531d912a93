"""Box files and console point dumps stored one text line per row.

Box lines come in three spellings - ``mbr(a,b,c,d)``, ``a,b,c,d`` and
``a b c d`` - all meaning min x, min y, max x, max y. Point dumps are
``show()`` tables whose pipe-separated fields 3 and 4 (counting the empty
text before the leading pipe as field 0) hold x and y.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.text import field, parse_finite_double


def run_of(file_name: str | Column) -> Column:
    """The folder part of a file name: text before the last '/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def _box_pieces(line: Column) -> Column:
    s = F.trim(line)
    inner = F.when(
        s.startswith("mbr(") & s.endswith(")"), s.substr(F.lit(5), F.length(s) - F.lit(5))
    ).otherwise(s)
    return F.filter(F.split(inner, r"[,\s]+", -1), lambda p: p != "")


def box_lines(lines: DataFrame) -> DataFrame:
    """Every line that spells a box, inverted ones included.

    Adds ``pieces`` (the four number texts as written) and the four values.
    """
    pieces = _box_pieces(F.col("line"))
    vals = [parse_finite_double(F.get(F.col("pieces"), i)) for i in range(4)]
    return (
        lines.select("file_name", "line_no", pieces.alias("pieces"))
        .where(F.size("pieces") == 4)
        .select(
            "file_name",
            "line_no",
            "pieces",
            vals[0].alias("min_x"),
            vals[1].alias("min_y"),
            vals[2].alias("max_x"),
            vals[3].alias("max_y"),
        )
        .where(
            F.col("min_x").isNotNull()
            & F.col("min_y").isNotNull()
            & F.col("max_x").isNotNull()
            & F.col("max_y").isNotNull()
        )
    )


def is_inverted() -> Column:
    """An empty partition's box: min above max on an axis."""
    return (F.col("min_x") > F.col("max_x")) | (F.col("min_y") > F.col("max_y"))


def read_boxes(lines: DataFrame) -> DataFrame:
    """Typed boxes; log lines, blank lines and inverted boxes are dropped."""
    return (
        box_lines(lines)
        .where(~is_inverted())
        .select("file_name", "line_no", "min_x", "min_y", "max_x", "max_y")
    )


def point_lines(lines: DataFrame) -> DataFrame:
    """Dump lines that hold a point, with trimmed field texts and values."""
    parts = F.split(F.col("line"), r"\|", -1)
    return (
        lines.select(
            "file_name",
            "line_no",
            F.size(parts).alias("n_fields"),
            field(parts, 3).alias("x_text"),
            field(parts, 4).alias("y_text"),
        )
        .where(F.col("n_fields") >= 5)
        .select(
            "file_name",
            "line_no",
            "x_text",
            "y_text",
            parse_finite_double(F.col("x_text")).alias("x"),
            parse_finite_double(F.col("y_text")).alias("y"),
        )
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def read_point_dump(lines: DataFrame) -> DataFrame:
    """Points from console dumps; rules, headers, notes and nulls drop out."""
    return point_lines(lines).select("file_name", "line_no", "x", "y")
