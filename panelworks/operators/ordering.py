"""Global row positions without funnelling the data through one task.

`row_number() OVER (ORDER BY ...)` without a partition moves every row into a
single task.  Here the rows are range-partitioned and sorted by Spark, each
row's index inside its partition comes from monotonically_increasing_id, and
partition offsets come from per-partition counts.  The offset table has one
row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add a 1-based `name` giving each row's place in ascending `order`.

    The sorted frame is checkpointed so that the counts and the numbering see
    the same partitions, also if an executor is lost in between.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = sorted_df.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("int")
    )
    return numbered.select(name, *df.columns)
