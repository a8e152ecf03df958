"""Unicode normalisation, which Spark has no built-in for.

A vectorised pandas UDF: Arrow moves whole batches, and the per-value work is
one call to the standard library.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """NFC form of each text; NULL stays NULL."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)
