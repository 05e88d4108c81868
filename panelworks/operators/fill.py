"""Forward fill within an entity, split so that no entity lands whole in one task.

A plain `last(ignorenulls) OVER (PARTITION BY entity ORDER BY ...)` sends all
rows of an entity to one task, which breaks down when one entity (or one day
of it, repeated many times) holds a large share of the data.  The helpers
here summarise ordered groups of rows by their last non-null values and
carry those values across groups with a window over the summaries, whose
size is bounded by the number of groups, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.session import work_dir


def block_last_values(df: DataFrame, keys: Sequence[str], tiebreak: str, columns: Sequence[str]):
    """Per column, the value of the last row (by `tiebreak`) whose value is not null."""
    return [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(tiebreak))).alias(f"_last_{c}")
        for c in columns
    ]


def carry_from_earlier_blocks(
    blocks: DataFrame, entity: Sequence[str], block: str, columns: Sequence[str]
) -> DataFrame:
    """Add `_carry_<c>`: the last non-null `_last_<c>` of strictly earlier blocks."""
    w = (
        Window.partitionBy(*entity)
        .orderBy(F.asc_nulls_last(block))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.withColumns(
        {f"_carry_{c}": F.last(F.col(f"_last_{c}"), ignorenulls=True).over(w) for c in columns}
    )


def forward_fill(
    df: DataFrame,
    entity: Sequence[str],
    block: str,
    tiebreak: str,
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls in `columns` from the nearest earlier row of the same entity.

    Rows are ordered by (`block` ascending, nulls last; `tiebreak`) within
    `entity`; `tiebreak` must be unique.  No gap limit; leading nulls stay
    null; non-null values never change; values never cross entities; a null
    entity is a group of its own.  One output row per input row.

    Rows are sorted into range partitions (Spark samples the bounds, and the
    unique tiebreak lets one hot entity or day spread over many partitions).
    The sorted rows are checkpointed so partition ids stay fixed.  Each row
    is filled from earlier rows of its own partition; the last values of
    each (partition, entity) are then carried to later partitions by a
    window over those summaries, which hold at most one row per partition
    and entity.  No task ever holds more than one range partition.
    """
    work_dir(df.sparkSession)
    order = [*[F.col(c).asc_nulls_first() for c in entity], F.col(block).asc_nulls_last(), F.col(tiebreak).asc()]
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    position = F.struct(F.col(block).isNull(), F.col(block), F.col(tiebreak))
    within = (
        Window.partitionBy("_part", *entity)
        .orderBy(F.col(block).asc_nulls_last(), F.col(tiebreak).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sorted_df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(within) for c in columns})
    summaries = local.groupBy("_part", *entity).agg(
        *[F.max_by(F.col(c), position).alias(f"_last_{c}") for c in columns]
    )
    keys = ["_part", *entity]
    carry = carry_from_earlier_blocks(summaries, entity, "_part", columns).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], *[f"_carry_{c}" for c in columns]
    )
    joined = local.join(carry, on=[local[k].eqNullSafe(carry[f"_key_{k}"]) for k in keys], how="left")
    return joined.select(
        *[F.coalesce(local[c], carry[f"_carry_{c}"]).alias(c) if c in columns else local[c] for c in df.columns]
    )
