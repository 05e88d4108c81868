"""Column and key profiles of raw inputs: checks that can actually fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count and the table's row count.

    All counts come from a single aggregate over the table.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col("_rows").cast("bigint").alias("rows"),
        )
        for i, c in enumerate(df.columns)
    ]
    return agg.select(F.inline(F.array(*entries)))


def duplicate_keys(df: DataFrame, keys: Sequence[str], source: str) -> DataFrame:
    """One row: source, rows and duplicates = rows - distinct keys (nulls compare equal)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
    ).select(F.lit(source).alias("source"), "rows", (F.col("rows") - F.col("keys")).cast("bigint").alias("duplicates"))
