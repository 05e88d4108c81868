"""Deterministic deduplication: keep the first row per key in an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per distinct key: the first by `order` (which must not tie).

    Nulls in a key compare equal, as in a GROUP BY.  Unlike dropDuplicates,
    which keeps an arbitrary row, the survivor is fixed by `order`.  Spark
    plans `row_number() = 1` as a partial group limit before the shuffle, so
    each map task sends at most one row per key and a hot key does not
    flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")
