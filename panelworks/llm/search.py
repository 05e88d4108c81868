"""Ranked lexical search: the best documents for each of a set of queries.

Documents are reduced to their counts of query terms and searched in segments.
In a segment, each term has a posting list, and a sparse table over the lists
answers which document of an interval a term weighs most in.  The sum of these
maxima bounds every document of the interval.  Intervals are searched best
first and split at the document of largest impact, until no bound reaches the
results found so far.  The ranking is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.words import alphanumeric_words, map_batches, texts
from panelworks.session import work_dir

_NO_ID = np.iinfo(np.int64).min
_SCANNED = 512
_SEGMENT_POSTINGS = 1 << 19


class Segment:
    """Posting lists of some documents, laid end to end, with a sparse table of maxima."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """`sizes` has the number of `terms` of each document; `impacts` go with the terms."""
        self.ids = ids
        key = terms.astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(key)
        self.keys, self.impacts = key[order], impacts[order]
        # best[n, p]: where the largest impact among the 2^n postings from p on stands; no list is longer than the segment.
        self.best = np.tile(np.arange(len(key), dtype=np.int32), (len(ids).bit_length(), 1))
        for n in range(1, len(self.best)):
            step = 1 << (n - 1)
            left, right = self.best[n - 1, :-step], self.best[n - 1, step:]
            self.best[n, :-step] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def places(self, terms: np.ndarray, start: int, end: int) -> np.ndarray:
        """Where the postings of an interval begin and end in the list of each term."""
        return self.keys.searchsorted(terms * len(self.ids) + np.array([[start], [end]]))

    def interval(self, terms: np.ndarray, weights: np.ndarray, start: int, end: int) -> tuple[int, int, int, int] | None:
        """(-bound, start, end, document of largest impact) of an interval, or None if no term occurs in it."""
        low, high = self.places(terms, start, end)
        found = np.flatnonzero(high > low)
        if not len(found):
            return None
        low, high = low[found], high[found]
        level = np.frexp(high - low)[1] - 1
        left, right = self.best[level, low], self.best[level, high - (1 << level)]
        tops = np.where(self.impacts[left] >= self.impacts[right], left, right)
        worth = weights[found] * self.impacts[tops]
        return -int(worth.sum()), start, end, int(self.keys[tops[worth.argmax()]] % len(self.ids))

    def scores(self, terms: np.ndarray, weights: np.ndarray, start: int, end: int) -> np.ndarray:
        """Exact score of each document of an interval."""
        low, high = self.places(terms, start, end)
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        found = np.zeros(end - start, np.int64)
        np.add.at(found, self.keys[at] % len(self.ids) - start, np.repeat(weights, sizes) * self.impacts[at])
        return found

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """`best`, a sorted list of (-score, id), with the documents of this segment that belong among its `k`."""

        def add(start: int, end: int) -> None:
            score = self.scores(terms, weights, start, end)
            enough = max(1, -best[-1][0] if len(best) == k else 1)
            near = np.flatnonzero(score >= enough)
            if len(near):
                best[:] = heapq.nsmallest(k, [*best, *zip((-score[near]).tolist(), self.ids[start + near].tolist())])

        queue = [i for i in [self.interval(terms, weights, 0, len(self.ids))] if i]
        while queue and (len(best) < k or queue[0][0] <= best[-1][0]):
            _, start, end, top = heapq.heappop(queue)
            if end - start <= _SCANNED:
                add(start, end)
                continue
            add(top, top + 1)
            for a, b in ((start, top), (top + 1, end)):
                # A lopsided rest is halved, so that ties cannot make the search walk from end to end.
                middle = [(a + b) // 2] if b - a > (end - start) * 7 // 8 else []
                for part in zip([a, *middle], [*middle, b]):
                    if part[0] < part[1] and (inner := self.interval(terms, weights, *part)):
                        heapq.heappush(queue, inner)
        return best


def _counted(docs: DataFrame, number: Mapping[bytes, int]) -> DataFrame:
    """`doc_id`, `n` (all terms) and the numbers and counts of the known terms of each document."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, terms, times = [], [], []
        for text in texts(batch, "text"):
            words = alphanumeric_words(text)
            known = Counter(map(number.get, words))
            known.pop(None, None)
            sizes.append(len(words))
            terms.append(list(known))
            times.append(list(known.values()))
        lists = [pa.array(c, pa.list_(t)) for c, t in ((terms, pa.int32()), (times, pa.int64()))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), count, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


def _segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of postings, or one document."""
    ends = batch.column("terms").offsets.to_numpy() - batch.column("terms").offsets[0].as_py()
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + _SEGMENT_POSTINGS, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _searched(docs: DataFrame, items: dict, k: int, result: str, item_type: pa.DataType) -> DataFrame:
    number: dict[bytes, int] = {}
    wanted = {item: np.array(sorted({number.setdefault(w, len(number)) for t in found for w in alphanumeric_words(t)}), np.int64) for item, found in items.items()}
    counted = _counted(docs, number).checkpoint()
    whole = counted.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(number), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        holding[r.term] = r.n
    weights = np.array([math.floor(1000 * math.log((2 * whole.docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {item: [] for item in wanted}
        for batch in (s for b in batches for s in _segments(b)):
            sizes = pa.compute.list_value_length(batch.column("terms")).to_numpy()
            times = batch.column("times").flatten().to_numpy()
            length = 10 + 90 * batch.column("n").to_numpy() * whole.docs // max(whole.terms or 0, 1)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            segment = Segment(ids, sizes, batch.column("terms").flatten().to_numpy(), impacts)
            for item, terms in wanted.items():
                best[item] = segment.search(terms, weights[terms], best[item], k)
        rows = [(item, None if i == _NO_ID else i, -s) for item, found in best.items() for s, i in found]
        if rows:
            types = (item_type, pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(rank, result)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, query_bytes: int = 8 << 20) -> DataFrame:
    """`item_id`, `rank`, `doc_id` and `score` of the `k` best documents for each query.

    `docs` has `doc_id` and `text`, `queries` has `item_id` and `text`; other
    columns are ignored.  Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased.  A document scores by how
    rare the query's terms are and how often it holds them, given its length;
    only scores above 0 count, and equal ones rank by `doc_id`, null first.

    A null or empty text has no terms: such a query finds nothing, and such
    a document is never found.  Repeated documents rank one after another.
    Query rows that share an `item_id`, null included, are one query.

    Every task holds the queries, so they are taken `query_bytes` of text at
    a time; each such part reads the documents once.
    """
    spark = docs.sparkSession
    work_dir(spark)
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, kind = size // query_bytes + 1, queries.schema["item_id"].dataType
    result = f"item_id {kind.simpleString()}, doc_id bigint, score bigint"
    found = spark.createDataFrame([], result)
    for part in range(parts):
        rows = queries.where(F.col("text") != "").where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text").toArrow()
        items: dict = {}
        for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist()):
            items.setdefault(item, []).append(text.encode())
        if items:
            found = found.union(_searched(docs, items, k, result, rows.schema.field("item_id").type))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
