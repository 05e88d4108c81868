"""Key sets of several sources: membership flags, overlaps and differences.

Instead of one intersect or subtract per pair, every source contributes its
keys tagged with its name; a single grouping by key, combined map-side, then
holds one row per key with a membership flag per source.  All overlap counts and lists
derive from that one table, so each source is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_membership(sources: Mapping[str, DataFrame], key: str = "iso_code") -> DataFrame:
    """One row per distinct non-null key with a boolean column `in_<source>` per source."""
    tagged = None
    for name, df in sources.items():
        part = df.select(F.col(key), F.lit(name).alias("_source")).filter(F.col(key).isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(key).agg(
        *[F.bool_or(F.col("_source") == F.lit(name)).alias(f"in_{name}") for name in sources]
    )
