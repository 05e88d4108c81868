"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The 64 bits are cut into so few segments that two fingerprints within the
bound differ by at most one bit in one of them.  Each fingerprint is indexed
under every variant of each segment with one bit made a wildcard; equal
variants meet by a shuffle on the variant, and the full distance is verified
there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.components import connected_components
from panelworks.llm.words import map_batches, texts, whole_groups, with_kept

BITS = 64
_SEED = 42
_COMPARED = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote, bit by bit, of the XXH64 of all word shingles; 0 without words.

    Words are separated by ASCII white space, A-Z count as a-z, and a text of
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts, ends[size - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, kept: Sequence[str] = ()) -> DataFrame:
    """`doc_id`, the 64-bit `fingerprint` (as a signed bigint) of the whole text, and the columns in `kept`."""

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array([fingerprint(t, shingle) for t in texts(batch, "text")], pa.int64())
        columns = [batch.column("doc_id"), values, *(batch.column(c) for c in kept)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "fingerprint", *kept])

    read = docs.select(F.col("doc_id").cast("bigint"), *dict.fromkeys(["text", *kept]))
    return map_batches(read, of, with_kept("doc_id bigint, fingerprint bigint", docs, kept))


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by at most one bit."""
    count = max_distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(max_distance: int):
    """Indexes fingerprints: one row for each segment and each bit of it that is left open."""
    masks = [(start, ((1 << width) - 1) ^ (1 << bit), bit) for start, width in segments(max_distance) for bit in range(width)]

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        keys = np.stack([(values >> np.uint64(start)) & np.uint64(mask) for start, mask, _ in masks], axis=1)
        slots = np.arange(len(masks), dtype=np.int16)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.tile(slots, len(values))),
                pa.array(keys.ravel().view(np.int64)),
                pa.array(np.repeat(values, len(masks)).view(np.int64)),
            ],
            names=["slot", "variant", "fingerprint"],
        )

    return index


def _joined(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels (a smaller or equal row for each row) after also linking rows a and b."""
    while True:
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label[a] == label[b]).all():
            return label


def _linked(prints: np.ndarray, order: np.ndarray, run: np.ndarray, max_distance: int, label: np.ndarray) -> np.ndarray:
    """`label` after linking rows within the distance that are in one run; `run` goes with `order`."""
    first, apart = np.arange(len(order)), 0
    while len(first):
        apart += 1
        first = first[first + apart < len(order)]
        first = first[run[first] == run[first + apart]]
        a, b = order[first], order[first + apart]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        a, b = a[near], b[near]
        fresh = label[a] != label[b]
        if fresh.any():
            label = _joined(len(label), a[fresh], b[fresh], label)
    return label


def _open_pieces(start: int, width: int, pieces: int) -> list[tuple[int, int]]:
    """(first bit, width) of pieces of the bits outside a segment."""
    found = []
    for low, high in ((0, start), (start + width, BITS)):
        count = max(1, round(pieces * (high - low) / (BITS - width))) if high > low else 0
        cuts = [low + (high - low) * i // count for i in range(count + 1)] if count else []
        found += [(a, b - a) for a, b in zip(cuts, cuts[1:])]
    return found


def _verified_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch | None:
    """Links that join what is within the distance inside each run of one variant.

    In a run of up to `_COMPARED` rows each is compared with all others.  A
    longer one is first split by pieces of the bits that the variant leaves
    out: there are more pieces than bits may differ, so that two near rows
    agree on one.  A run of m rows that belong together gives m - 1 links.
    """
    slot, variant, values = (batch.column(i).to_numpy() for i in range(3))
    prints = values.view(np.uint64)
    borders = np.flatnonzero(np.concatenate([[True], (slot[1:] != slot[:-1]) | (variant[1:] != variant[:-1])]))
    sizes = np.diff(np.append(borders, len(slot)))
    run, label = np.repeat(np.arange(len(borders)), sizes), np.arange(len(slot))
    short = np.flatnonzero(np.repeat(sizes <= _COMPARED, sizes))
    label = _linked(prints, short, run[short], max_distance, label)
    of_slot = [s for s in segments(max_distance) for _ in range(s[1])]
    for start, size in zip(borders[sizes > _COMPARED], sizes[sizes > _COMPARED]):
        for low, width in _open_pieces(*of_slot[slot[start]], max_distance + 1) if max_distance > 1 else [(0, 0)]:
            piece = (prints[start : start + size] >> np.uint64(low)) & np.uint64((1 << width) - 1)
            order = np.argsort(piece, kind="stable")
            label = _linked(prints, start + order, piece[order], max_distance, label)
    linked = np.flatnonzero(label != np.arange(len(label)))
    if not len(linked):
        return None
    return pa.RecordBatch.from_arrays([pa.array(values[label[linked]]), pa.array(values[linked])], names=["a", "b"])


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct `fingerprint` values within `max_distance` bits."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["slot", "variant"]):
            if (links := _verified_links(batch, max_distance)) is not None:
                yield links

    index = map_batches(prints.select("fingerprint").distinct(), _variants(max_distance), "slot smallint, variant bigint, fingerprint bigint")
    runs = index.repartition("slot", "variant").sortWithinPartitions("slot", "variant")
    return runs.mapInArrow(verify, "a bigint, b bigint").distinct()


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """`fingerprint`, the smallest id that has it (`first`), and the `root` of its group."""
    roots = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    return firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id`, the smallest id reachable over links.

    Documents are linked when their fingerprints differ in at most
    `max_distance` bits.  Texts that are null or have no words share
    fingerprint 0 and are linked like any others.  Columns other than
    `doc_id` and `text` are ignored.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    groups = _groups(prints, max_distance)
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3, kept: Sequence[str] = ()) -> DataFrame:
    """`doc_id`, `fingerprint` and the columns in `kept` of one document of each group of near duplicates.

    It is the one with the smallest id; rows without an id come last, and of
    rows that share the id one stays.  All but one row of each fingerprint go
    before texts are shuffled, so that a large group of copies stays spread.
    """
    groups = _groups(fingerprints(docs, shingle).checkpoint(), max_distance)
    order = F.struct(F.col("first").isNull(), "first", "fingerprint")
    chosen = groups.groupBy("root").agg(F.min_by("fingerprint", order).alias("fingerprint")).select("fingerprint")
    same = Window.partitionBy("fingerprint").orderBy(F.col("doc_id").asc_nulls_last())
    firsts = fingerprints(docs, shingle, kept).withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")
    return firsts.join(chosen, "fingerprint", "left_semi")
