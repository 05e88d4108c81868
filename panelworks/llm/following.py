"""Putting each row beside the one that follows it, without sorting whole texts in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_RANGE = 500
_MAX_RANGES = 50_000


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`doc_id`, `columns`, and as `next_<column>` those of the row with the next larger `doc_id`.

    The last row is followed by the one with the smallest id.  Rows without
    an id come first, rows that share an id follow one another by `columns`.
    A single row is followed by itself; next to rows without any id that
    follow nothing, the values are null.

    Ids are cut into ranges, and the first row of each range is copied to the
    end of the range before it.
    """
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = rows.select("doc_id", place.alias("_id"))
    known = ids.where("doc_id is not null")
    ranges = max(1, min(_MAX_RANGES, known.count() // _ROWS_PER_RANGE))
    cuts = known.approxQuantile("_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else [0.0]
    bucketizer = Bucketizer(splits=[float("-inf"), *sorted(set(cuts)), float("inf")], inputCol="_id", outputCol="_range")
    found = sorted(map(tuple, bucketizer.transform(known).groupBy("_range").agg(F.min("doc_id")).collect()))
    before = [(first, found[i - 1][0]) for i, (_, first) in enumerate(found)]
    # One short row a range, so at most `_MAX_RANGES`.
    copies = F.broadcast(rows.sparkSession.createDataFrame(before, "_first bigint, _before double"))
    placed = bucketizer.transform(rows.withColumn("_id", place)).join(copies, F.col("doc_id") == F.col("_first"), "left")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("_before").alias("range"), F.lit(True).alias("copy"))
    placed = placed.withColumn("_at", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    following = Window.partitionBy("_at.range").orderBy("_at.copy", "doc_id", *columns)
    return placed.select("doc_id", *columns, "_at", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns)).where("not _at.copy").drop("_at")
