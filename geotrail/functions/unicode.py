"""Unicode folding for text matching that ignores case and width."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F


@F.pandas_udf("string")
def nfkc_casefold(s: pd.Series) -> pd.Series:
    """NFKC normalisation then full case folding (so full-width letters and
    'RESTAURANT' compare equal to 'restaurant'), Arrow-batched."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).casefold())
