"""Bounded samples of large tables, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPARE = 4.0


def hash_sample(rows: DataFrame, size: int, group: Column, max_groups: int = 1000) -> DataFrame:
    """At most `size` rows (`doc_id`, `text`, ...) of each non-null `group`, those with the smallest hash of `doc_id`.

    Groups are counted first.  The scan then keeps only hashes among which a
    few times `size` rows of each group are expected, so what is ranked does
    not grow with the table.  More than `max_groups` groups are an error.
    """
    hashed = rows.withColumns({"_group": group.cast("string"), "_order": F.xxhash64("doc_id")}).where("_group is not null")
    counts = hashed.groupBy("_group").agg(F.count("*").alias("n")).limit(max_groups + 1).collect()
    if len(counts) > max_groups:
        raise ValueError(f"more than max_groups={max_groups} groups to sample from")
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["_group"], _SPARE * size / r["n"])])
    likely = hashed.where(F.col("_order") / F.lit(2.0**64) + 0.5 <= shares[F.col("_group")])
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_order", "text"))
    return likely.withColumn("_rank", rank).where(F.col("_rank") <= size).select(rows.columns)
