"""Unicode normalisation, which Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def nfc(text: Column) -> Column:
    """NFC form of the text, computed in Arrow batches.

    Apply it to distinct values (for example after grouping), not to every
    row of a large table.
    """
    return _nfc(text)
