"""Finding benchmark questions and answers that leaked into a corpus.

All word windows of the benchmark form one Aho-Corasick automaton over word
numbers.  Each document is scanned once, whatever the size of the benchmark,
and hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.words import alphanumeric_words, texts, with_kept

HITS = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint, end:bigint>>"
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


class WindowMatcher:
    """Marks the words of a text that lie in any window of the given items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            ids = tuple(self.number.setdefault(w, len(self.number) + 1) for w in alphanumeric_words(text))
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[ids[start : start + window]].update(() if item_id is None else (item_id,))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), ids))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint runs (first word, last word + 1) that are hit, and the items found."""
        runs: list[tuple[int, int]] = []
        found: set[str] = set()
        if self.empty or not words:
            return runs, found
        known = self.number.get
        for end, (length, ids) in self.automaton.iter(tuple([known(w, 0) for w in words])):
            found |= ids
            start = end - length + 1
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append((start, end + 1))
        return runs, found


_built: dict[str, WindowMatcher] = {}


def _matcher(name: str, items: Broadcast, window: int) -> WindowMatcher:
    """The matcher `name`, built by the first task in each Python worker and kept until another is asked for."""
    if name not in _built:
        _built.clear()
        _built[name] = WindowMatcher(items.value, window)
    return _built[name]


def _character_spans(text: bytes, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    at = [m.span() for m in _WORD.finditer(text.decode())]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_benchmark_bytes: int = 8 << 20,
    kept: Sequence[str] = (),
) -> DataFrame:
    """One row per document: its words, the words hit, the items found, the spans hit.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`;
    of the other columns of `docs`, those in `kept` are passed along.  A window is `window` consecutive words of
    an item; a shorter item is one window.  A null or empty text has no
    words.  Items with the same id count as one item, items without an id
    mark words but are not listed.  `spans` are offsets into the original
    text in code points, end exclusive.

    Every Python worker holds the automaton and builds it once, at about 130
    bytes of memory a byte of benchmark text.  A benchmark of more than
    `max_benchmark_bytes` of text is refused; search for its parts one by one.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"benchmark text has {size} bytes, more than max_benchmark_bytes={max_benchmark_bytes}")
    items = [
        (r.item_id, r.text.encode())
        for r in benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
        if r.text
    ]
    shared, name = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(name, shared, window)
        for batch in batches:
            n_words, n_hit, items_found, spans = [], [], [], []
            for text in texts(batch, "text"):
                words = alphanumeric_words(text)
                runs, found = matcher.scan(words)
                n_words.append(len(words))
                n_hit.append(sum(b - a for a, b in runs))
                items_found.append(sorted(found))
                spans.append(_character_spans(text, runs) if runs else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_hit, pa.int64()),
                    pa.array(items_found, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    *(batch.column(c) for c in kept),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "spans", *kept],
            )

    read = docs.select(F.col("doc_id").cast("bigint"), *dict.fromkeys(["text", *kept]))
    return read.mapInArrow(scan, with_kept(HITS, docs, kept))
