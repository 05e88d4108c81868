"""Interleaving sources so that every prefix of the corpus has the target weights.

Each source is cut into blocks of equal text length.  Under Pfair scheduling
block k of a source with weight w may start at floor((k-1)/w) and must be
placed by ceil(k/w); taking the released block with the earliest deadline at
every slot keeps each source less than one block from its share.  Weights are
exact and the schedule covers the whole run, so no rounding adds up.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PLACES = ("doc_id", "source", "n_chars", "block", "start", "slot", "in_target")


def whole_weights(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the proportions of `weights`."""
    exact = [Fraction(w) for w in weights]
    if min(exact, default=0) < 0:
        raise ValueError("negative target weight")
    common = math.lcm(*(w.denominator for w in exact))
    return [int(w * common) for w in exact]


def block_slots(weights: Sequence[int], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) of all blocks: earliest deadline first among released blocks.

    Sources are numbered as in `weights`; those of weight 0 follow after all others.
    """
    total, slot = sum(weights), 0
    waiting = [(0, i, 0) for i, w in enumerate(weights) if w and blocks[i]]
    ready: list[tuple[int, int, int]] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // weights[i]), i, block))
        _, i, block = heapq.heappop(ready)
        yield i, block, slot
        slot += 1
        if block + 1 < blocks[i]:
            heapq.heappush(waiting, ((block + 1) * total // weights[i], i, block + 1))
    for i, w in enumerate(weights):
        for block in range(0 if w else blocks[i]):
            yield i, block, slot
            slot += 1


def _running_start(size: Column, within: list[str], order: list[str]) -> Column:
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(before), F.lit(0))


def mixing_order(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = 1 << 16,
    max_sources: int = 10_000,
    max_blocks: int = 1 << 20,
    kept: Sequence[str] = (),
) -> DataFrame:
    """`doc_id`, `source`, `n_chars`, `block`, `slot` and `in_target` for every document.

    Reading the documents by `slot`, `start`, `doc_id` gives the mixture.
    `weights` maps sources to target weights; sources it leaves out get none
    and are an error.  By default a source weighs the square root of its
    size, which raises small sources.  All documents stay: once the first
    source is used up (`in_target` false) the others go on at their own pace.

    A document belongs to the block in which its text starts, so one longer
    than a block uses up the slots it fills.  A null source is a source of
    its own, and a null text counts as empty.  The schedule is made on the
    driver and joined as a table with one row a block.  A corpus of more than
    `max_blocks` blocks gets larger ones instead, so that the schedule stays
    small and every source within a millionth of the run of its weight.

    Columns of `docs` in `kept` are passed along.
    """
    kept = [c for c in kept if c not in PLACES]
    rows = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"), F.struct(F.lit(0), *kept).alias("_kept"))
    rows = rows.withColumn("_shuffled", F.xxhash64("doc_id"))
    sizes = rows.groupBy("source").agg(F.sum("n_chars").alias("chars"), F.count("*").alias("n")).limit(max_sources + 1).collect()
    if len(sizes) > max_sources:
        raise ValueError(f"more than max_sources={max_sources} sources")
    if weights is None:
        weights = {r.source: max(r.chars, 1) ** 0.5 for r in sizes}
    if missing := {r.source for r in sizes} - set(weights):
        raise ValueError(f"no target weight for sources {sorted(map(str, missing))[:5]}")
    block_chars = max(block_chars, -(-sum(r.chars for r in sizes) // max_blocks))
    sizes.sort(key=lambda r: (r.source is not None, r.source or ""))
    shares = whole_weights([weights[r.source] for r in sizes])
    slots = np.fromiter(block_slots(shares, [r.chars // block_chars + 1 for r in sizes]), "i8,i8,i8")
    names = pa.array([r.source for r in sizes], pa.string()).take(pa.array(slots["f0"].copy()))
    schedule = docs.sparkSession.createDataFrame(pa.table({"_name": names, "_turn": slots["f1"].copy(), "slot": slots["f2"].copy()}))
    horizon = min((-(-(r.chars or 1) // block_chars) * sum(shares) // w for r, w in zip(sizes, shares) if w), default=0)

    # Start offsets within a source: a running sum inside each chunk of a few thousand documents, after those of all chunks before.
    chunks = max([1, *(r.n // 2000 for r in sizes)])
    chunked = rows.withColumn("_chunk", F.floor((F.col("_shuffled") / F.lit(2.0**64) + 0.5) * chunks))
    totals = chunked.groupBy("source", "_chunk").agg(F.sum("n_chars").alias("_chars"))
    offsets = totals.select(
        F.col("source").alias("_source"),
        F.col("_chunk").alias("_of_chunk"),
        _running_start(F.col("_chars"), ["source"], ["_chunk"]).alias("_offset"),
    )
    placed = chunked.withColumn("_inside", _running_start(F.col("n_chars"), ["source", "_chunk"], ["_shuffled", "doc_id"]))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_chunk") == F.col("_of_chunk")))
    placed = placed.withColumn("start", F.col("_offset") + F.col("_inside"))
    placed = placed.withColumn("block", F.floor(F.col("start") / block_chars))
    timed = placed.join(schedule, F.col("source").eqNullSafe(F.col("_name")) & (F.col("block") == F.col("_turn")))
    places = timed.withColumn("in_target", F.col("slot") < horizon)
    return places.select(*PLACES, *[F.col("_kept")[c].alias(c) for c in kept])
