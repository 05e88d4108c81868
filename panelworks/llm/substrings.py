"""Removing long passages that also occur in an earlier document.

Every run of consecutive word windows that share a minimiser (the smallest
hash of any few words in the window) travels as one packed string to the
bucket of that minimiser.  Equal windows have equal minimisers, so each
bucket can find its repeated windows by sorting, exactly and on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.words import texts, whole_groups

GRAM = 8  # words hashed together as a candidate minimiser
_BATCH_BYTES = 1 << 20


class _Powers:
    """Powers of an odd factor modulo 2^64 and of its inverse, as far as needed so far."""

    def __init__(self, factor: int):
        self.factors = (factor, pow(factor, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for i, factor in enumerate(self.factors):
                steps = np.full(2 * n, factor, np.uint64)
                steps[0] = 1
                self.tables[i] = np.cumprod(steps)
        return self.tables[0][:n], self.tables[1][:n]


_BYTE_POWERS, _WORD_POWERS, _OTHER_POWERS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93), _Powers(0xA0761D6478BD642F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of values[start:end] for each span, independent of where the span stands."""
    up, down = powers.upto(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1])])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


class WordTable:
    """The words of several texts laid end to end, each with a 64-bit hash.

    `packed` holds them separated by single spaces, `begin` and `end` are byte
    offsets in it, and `first` is the number of each text's first word.
    """

    def __init__(self, docs: list[bytes]):
        split = [d.split() for d in docs]
        self.counts = np.array([len(w) for w in split], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.packed = b" ".join([b" ".join(w) for w in split if w])
        data = np.frombuffer(self.packed, np.uint8)
        gaps = np.flatnonzero(data == 0x20)
        total = int(self.counts.sum())
        self.begin = np.concatenate([[0], gaps + 1])[:total]
        self.end = np.concatenate([gaps, [len(data)]])[:total]
        self.hashes = _span_hashes(_mixed(data.astype(np.uint64) + np.uint64(1)), self.begin, self.end, _BYTE_POWERS)

    def grams(self, size: int, powers: _Powers = _WORD_POWERS) -> np.ndarray:
        """Hash of the `size` words from each word on; meaningless where a text ends before."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        return _span_hashes(self.hashes, starts, starts + size, powers)

    def windows(self, size: int) -> np.ndarray:
        """Number of the first word of every window of `size` words within one text."""
        inside = np.repeat(self.first + self.counts - size, self.counts) >= np.arange(len(self.hashes))
        return np.flatnonzero(inside)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _runs(table: WordTable, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, windows, minimiser) of each run of windows that share a minimiser."""
    at = table.windows(window)
    if not len(at):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.int64),)
    low = _sliding_min(table.grams(GRAM), window - GRAM + 1)[at]
    owner = np.repeat(np.arange(len(table.counts)), table.counts)[at]
    starts = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[starts], at[starts], np.diff(np.append(starts, len(at))), low[starts].view(np.int64)


def _chunks(docs: list[bytes]) -> Iterator[slice]:
    at, size = 0, 0
    for i, doc in enumerate(docs):
        if i > at and size + len(doc) > _BATCH_BYTES:
            yield slice(at, i)
            at, size = i, 0
        size += len(doc)
    yield slice(at, len(docs))


def _minimisers(docs: DataFrame, window: int) -> DataFrame:
    """`minimiser` and `doc_id`, once for each run of windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), texts(batch, "text")
            for part in _chunks(found):
                owner, _, _, low = _runs(WordTable(found[part]), window)
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(ids[part][owner])], names=["minimiser", "doc_id"])

    return docs.mapInArrow(find, "minimiser bigint, doc_id bigint")


_PACKED = "minimiser bigint, other bigint, doc_id bigint, start bigint, words binary"


def _packed(docs: DataFrame, window: int, common: bool) -> DataFrame:
    """Runs of windows whose minimiser is listed in `shared` (or, if `common`, in `common`).

    A run is packed into one row with its words.  Under a common minimiser
    each window is a row of its own, named by 128 bits of hash.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), texts(batch, "text")
            listed = batch.column("common" if common else "shared")
            for part in _chunks(found):
                table = WordTable(found[part])
                owner, at, size, low = _runs(table, window)
                lists = listed[part.start : part.stop]
                pairs = np.stack([np.repeat(np.arange(len(lists)), np.diff(lists.offsets)), lists.flatten().to_numpy()]) if len(lists.flatten()) else np.empty((2, 0), np.int64)
                wanted = np.isin(_mixed(low.view(np.uint64)) + owner.astype(np.uint64), _mixed(pairs[1].view(np.uint64)) + pairs[0].astype(np.uint64))
                owner, at, size, low = owner[wanted], at[wanted], size[wanted], low[wanted]
                words = None
                if common:
                    each = np.repeat(np.arange(len(at)), size)
                    at = at[each] + np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)
                    owner = owner[each]
                    low, other = (table.grams(window, p)[at].view(np.int64) for p in (_WORD_POWERS, _OTHER_POWERS))
                else:
                    other = np.zeros(len(at), np.int64)
                    words = [table.packed[a:b] for a, b in zip(table.begin[at].tolist(), table.end[at + size + window - 2].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(low),
                        pa.array(other),
                        pa.array(ids[part][owner]),
                        pa.array(at - table.first[owner]),
                        pa.array(words, pa.binary()) if words is not None else pa.nulls(len(at), pa.binary()),
                    ],
                    names=["minimiser", "other", "doc_id", "start", "words"],
                )

    return docs.mapInArrow(pack, _PACKED)


def _repeats_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """`doc_id`, `start` and `stop` (words) of windows that a smaller `doc_id` also has."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["minimiser"], rows=2000):
            table = WordTable(batch.column("words").to_pylist())
            at = table.windows(window)
            row = np.repeat(np.arange(len(table.counts)), table.counts)[at]
            doc = batch.column("doc_id").to_numpy()[row]
            one, two = table.grams(window)[at], table.grams(window, _OTHER_POWERS)[at]
            order = np.lexsort((doc, two, one))
            fresh = np.concatenate([[True], (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)])
            first = doc[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            again = np.sort(order[doc[order] > first])
            if not len(again):
                continue
            cut = np.flatnonzero(np.concatenate([[True], (np.diff(at[again]) != 1) | (np.diff(row[again]) != 0)]))
            last = np.append(cut[1:], len(again)) - 1
            start = batch.column("start").to_numpy()[row[again]] + at[again] - table.first[row[again]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[again][cut]), pa.array(start[cut]), pa.array(start[last] + window)], names=["doc_id", "start", "stop"]
            )

    buckets = packed.select("minimiser", "doc_id", "start", "words").repartition("minimiser").sortWithinPartitions("minimiser")
    return buckets.mapInArrow(sort, "doc_id bigint, start bigint, stop bigint")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """Drop the word spans listed in `gone`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, gone in zip(texts(batch, "text"), batch.column("gone").to_pylist()):
                words, at, left = text.split(), 0, []
                for span in sorted(gone or (), key=lambda s: s["start"]):
                    left += words[at : max(at, span["start"])]
                    at = max(at, span["stop"])
                left += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return docs.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def remove_repeated_passages(docs: DataFrame, window: int = 50, common_after: int = 5000) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `text` with the words that stay, joined by spaces.

    A word goes if it lies in a window of `window` words that also stands in
    a document with a smaller `doc_id`.  Windows are judged on the input.
    Words are separated by ASCII white space.  A null text has no words.

    A minimiser with more than `common_after` runs is too large for one
    bucket: its windows are compared by hash in a distributed aggregation
    instead, with the same result.

    Rows without a `doc_id` have no place in the order: they keep all words
    and take none from others.  Rows that share a `doc_id` lose the words at a
    place if any of them does.  Columns other than `doc_id` and `text` are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    runs = _minimisers(rows.where("doc_id is not null"), window).checkpoint()
    shared = (
        runs.groupBy("minimiser")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .select("minimiser", (F.col("n") > common_after).alias("common"))
        .checkpoint()
    )
    listed = (
        runs.join(shared, "minimiser")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(
            F.collect_set(F.when(~F.col("common"), F.col("minimiser"))).alias("shared"),
            F.collect_set(F.when(F.col("common"), F.col("minimiser"))).alias("common"),
        )
    )
    marked = rows.join(listed, F.col("doc_id") == F.col("_id")).drop("_id")
    repeats = _repeats_in_buckets(_packed(marked, window, common=False), window)
    if not shared.where("common").isEmpty():
        single = _packed(marked.where(F.size("common") > 0), window, common=True).drop("words").checkpoint()
        firsts = single.groupBy("minimiser", "other").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").checkpoint()
        again = single.join(firsts, ["minimiser", "other"]).where("doc_id > first")
        repeats = repeats.union(again.select("doc_id", "start", (F.col("start") + window).alias("stop")))
    gone = repeats.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "stop")).alias("gone")).checkpoint()
    return _without_repeats(rows.join(gone, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "gone"))
