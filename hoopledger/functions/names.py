"""Player name normalization for matching spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalize(name: str) -> str:
    return "".join(filter(str.isalpha, unicodedata.normalize("NFD", name).lower()))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents and non-letters. Uses a UDF because Spark lacks Unicode decomposition."""

    @F.pandas_udf(StringType())
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(_normalize, na_action="ignore")

    return normalize_udf(name)
