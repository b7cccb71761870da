"""Text checks Spark has no built-in for, as Arrow-batched pandas UDFs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf


@pandas_udf("boolean")
def is_nfc(names: pd.Series) -> pd.Series:
    """True where a name equals its Unicode Normalization Form C (null stays null)."""
    return names.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))
