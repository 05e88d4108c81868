"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by its own small
codebook, so that pairs of centroids divide the space into many cells.  A
search walks the pairs by their summed nearness with a heap until the cells
seen hold a given share of all vectors, and ranks what those cells hold by
the exact inner product.

How large a share a search needs depends on the data, and it is measured when
the codebooks are fitted.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_ROWS = 1 << 14
_FOUND = "query_id bigint, vec_id bigint, score double"


class MultiIndex(NamedTuple):
    """Two codebooks, and the share of all vectors that a search looks at."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float

    def nearness(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of both halves of each vector with the centroids of that half."""
        middle = vectors.shape[1] // 2
        return vectors[:, :middle] @ self.halves[0].T, vectors[:, middle:] @ self.halves[1].T

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The pair of closest centroids of each vector, as one number."""
        first, second = (
            (2 * near - (book**2).sum(axis=1)).argmax(axis=1) for near, book in zip(self.nearness(vectors), self.halves)
        )
        return first * len(self.halves[1]) + second


def walk(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> tuple[list[int], float]:
    """Cells from the largest summed nearness on, until they hold `wanted` vectors, and the sum of the last."""
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    near_a, near_b, counts = (-first[a]).tolist(), (-second[b]).tolist(), held.tolist()
    queue, seen, cells, last = [(near_a[0] + near_b[0], 0, 0)], 0, [], 0.0
    while queue and seen < wanted:
        last, i, j = heapq.heappop(queue)
        cells.append(a[i] * len(b) + b[j])
        seen += counts[cells[-1]]
        if j + 1 < len(b):
            heapq.heappush(queue, (near_a[i] + near_b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(queue, (near_a[i + 1] + near_b[0], i + 1, 0))
    return cells, -last


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced distinct points."""
    distinct = np.unique(points, axis=0)
    books = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        owner = (2 * points @ books.T - (books**2).sum(axis=1)).argmax(axis=1)
        sizes = np.bincount(owner, minlength=len(books))
        sums = np.zeros_like(books)
        np.add.at(sums, owner, points)
        books = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], books)
    return books


def fit_multi_index(sample: np.ndarray, total: int, k: int, recall: float, max_centroids: int = 256, probes: int = 400) -> MultiIndex:
    """Codebooks for `total` vectors, and the reach at which searches in the sample find `recall` of the nearest `k`.

    The codebooks grow with the square root of `total`, about 50 vectors a cell, up to `max_centroids`.
    """
    count = int(np.clip(np.sqrt(total / 50), 1, max_centroids))
    middle = sample.shape[1] // 2
    index = MultiIndex((_centroids(sample[:, :middle], count), _centroids(sample[:, middle:], count)), 1.0)
    cells = index.cells(sample)
    held = np.bincount(cells, minlength=len(index.halves[0]) * len(index.halves[1]))
    queries = np.linspace(0, len(sample) - 1, min(probes, len(sample))).astype(int)
    needed = []
    for q, first, second in zip(queries, *index.nearness(sample[queries])):
        exact = sample @ sample[q]
        exact[q] = -np.inf
        order = np.array(walk(first, second, held, np.inf)[0])
        before = np.empty(len(held), np.int64)
        before[order] = np.cumsum(held[order]) - held[order]
        needed.append(before[cells[np.argsort(-exact)[: min(k, len(sample) - 1)]]])
    seen = np.concatenate(needed) if len(sample) > 1 else np.zeros(1)
    return index._replace(reach=float(min(1.0, (np.quantile(seen, recall) + 1) / len(sample))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width) + 0.0


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components and one that is not zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


class _Block:
    """The vectors of one block, equal ones stored once, with the ids of each in order."""

    def __init__(self, parts: list[pa.RecordBatch], width: int, index: MultiIndex):
        joined = pa.Table.from_batches(parts).combine_chunks()
        self.rows, owner = np.unique(_matrix(joined["embedding"].combine_chunks(), width), axis=0, return_inverse=True)
        ids = joined["vec_id"].combine_chunks().to_numpy()
        order = np.lexsort((ids, owner.ravel()))
        self.ids, self.ends = ids[order], np.cumsum(np.bincount(owner.ravel())).tolist()
        self.index, self.cells = index, np.divmod(index.cells(self.rows), len(index.halves[1]))

    def copies(self, row: int, but: int, k: int) -> list[int]:
        """The `k` smallest ids of a stored vector, leaving out `but`."""
        ids = self.ids[self.ends[row - 1] if row else 0 : self.ends[row]]
        start, end = np.searchsorted(ids, but), np.searchsorted(ids, but, side="right")
        return [*ids[: min(k, start)].tolist(), *ids[end : end + max(0, k - start)].tolist()]

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """(query, vector, score) of the `k` best vectors for each query in cells of summed nearness `least` or more."""
        first, second = self.index.nearness(queries)
        visited = first[:, self.cells[0]] + second[:, self.cells[1]] >= least[:, None]
        scores = np.where(visited, queries @ self.rows.T, -np.inf)
        # One more than k, since the query's own vector may be among them.
        best = np.argpartition(-scores, k, axis=1)[:, : k + 1] if len(self.rows) > k + 1 else np.tile(np.arange(len(self.rows)), (len(ids), 1))
        for n, query_id in enumerate(ids.tolist()):
            rows = best[n][visited[n, best[n]]]
            exact = (self.rows[rows] * queries[n]).sum(axis=1)
            found = [(-s, i) for r, s in zip(rows.tolist(), exact.tolist()) for i in self.copies(r, query_id, k)]
            for s, i in heapq.nsmallest(k, found):
                yield query_id, i, -s


def _blocks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell and the number of blocks it is split into.

    Small cells share a block until it is full; a large one fills blocks of its own.
    """
    parts = np.maximum(1, -(-held // _BLOCK_ROWS))
    starts, block, filled = np.zeros(len(held), np.int64), 0, 0
    for cell, size in enumerate(held.tolist()):
        if filled + size > _BLOCK_ROWS and filled:
            block, filled = block + 1, 0
        starts[cell] = block
        block += int(parts[cell]) - 1
        filled += min(size, _BLOCK_ROWS)
    return starts, parts


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows))


def _sent(batch: pa.RecordBatch, picked: np.ndarray, block: np.ndarray, least: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of `batch` addressed to blocks; those that search have a least nearness."""
    floors = pa.nulls(len(picked), pa.float64()) if least is None else pa.array(least)
    some = batch.take(pa.array(picked))
    return pa.RecordBatch.from_arrays([pa.array(block), floors, some.column("vec_id"), some.column("embedding")], names=["block", "least", "vec_id", "embedding"])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96, sample_size: int = 1 << 14
) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the `k` nearest vectors found for each query.

    Both tables have `vec_id` and `embedding`; other columns are ignored.
    Nearness is the inner product in double precision, ties go to the smaller
    `vec_id`, and a vector with the query's own id is never an answer.  No
    part is taken by rows without an id, by vectors that are null, zero or
    hold a null or non-finite component, and by those of another length than
    most.  A vector that stands on several rows is found once for each.

    The codebooks are fitted on at most `sample_size` vectors, chosen by a
    hash; all vectors are indexed.  In that sample, searches find `recall` of
    the true neighbours.  Cells are packed into blocks of bounded size, large
    cells are split, and queries stream past the blocks that they visit.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()

    def taking_part(table: DataFrame) -> DataFrame:
        return table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding")
        )

    rows = taking_part(vectors)
    common = rows.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, total = common.width, common.n
    rows, asked = (t.where(F.size("embedding") == width) for t in (rows, taking_part(queries)))
    likely = rows.where(F.xxhash64("vec_id") / F.lit(2.0**64) + 0.5 <= 2 * sample_size / total)
    sample = likely.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    index = fit_multi_index(_matrix(sample["embedding"].combine_chunks(), width), total, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(index.cells(_matrix(batch.column("embedding"), width)))], names=["cell"])

    held = np.zeros(len(index.halves[0]) * len(index.halves[1]), np.int64)
    for r in rows.mapInArrow(assign, "cell bigint").groupBy("cell").agg(F.count("*").alias("n")).collect():
        held[r.cell] = r.n
    starts, parts = _blocks(held)

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = index.cells(_matrix(batch.column("embedding"), width))
            yield _sent(batch, np.arange(batch.num_rows), starts[cell] + batch.column("vec_id").to_numpy() % parts[cell])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1024):
            picked, blocks, least = [], [], []
            for i, (first, second) in enumerate(zip(*index.nearness(_matrix(batch.column("embedding"), width)))):
                cells, last = walk(first, second, held, index.reach * total)
                visited = {b for c in cells if held[c] for b in range(starts[c], starts[c] + parts[c])}
                picked += [i] * len(visited)
                blocks += visited
                least += [last] * len(visited)
            yield _sent(batch, np.array(picked, np.int64), np.array(blocks, np.int64), np.array(least, np.float64))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, ready = None, [], None
        for batch in batches:
            number, asks = batch.column("block").to_numpy(), batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            borders = np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *borders.tolist()], [*borders.tolist(), len(number)]):
                run = batch.slice(a, b - a)
                if number[a] != current:
                    current, waiting, ready = number[a], [], None
                if not asks[a]:
                    waiting.append(run)
                    continue
                if ready is None:
                    ready, waiting = _Block(waiting, width, index), []
                for some in _slices(iter([run]), 64):
                    found = ready.search(
                        some.column("vec_id").to_numpy(), _matrix(some.column("embedding"), width), some.column("least").to_numpy(), k
                    )
                    if columns := list(zip(*found)):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    addressed = f"block bigint, least double, vec_id bigint, embedding {kind}"
    meeting = rows.mapInArrow(home, addressed).union(asked.mapInArrow(route, addressed))
    found = meeting.repartition("block").sortWithinPartitions("block", F.col("least").isNotNull()).mapInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
