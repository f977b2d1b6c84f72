"""Text normalization for grouping keys (cities, currencies, labels).

Case folding and trimming are Spark built-ins. Unicode NFC composition has no
Spark SQL function, so it is a vectorized pandas UDF over Arrow batches; it
is used only on the low-volume lifecycle feed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition of each value; nulls stay null."""
    return text.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def clean_label(col: Column) -> Column:
    """Trimmed and upper-cased label text (event types, currencies, statuses)."""
    return F.upper(F.trim(col))


def clean_city(col: Column) -> Column:
    """City in clean form: trimmed, NFC-normalized and lower-cased."""
    return F.lower(nfc(F.trim(col)))
