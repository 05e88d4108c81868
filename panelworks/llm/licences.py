"""Finding licence notices in files and documents.

A generalised suffix automaton holds the words of all licence templates.
Walking it along a text yields, for every word, the longest template
passage that ends there (the matching statistics).  Long matches that follow
one another in both text and template are chained into spans, and a span
that covers enough of its template carries the template's label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from importlib.resources import files as files_of

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.words import alphanumeric_words, texts

# Phrases that name a licence wherever their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices that licences ask authors to place in their files.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]


def licence_texts() -> list[tuple[str, str]]:
    """Label and full text of the common licences in the folder `licence_texts`, one file each, named label-version."""
    files = sorted((files_of(__package__) / "licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").split("-")[0], f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]


SPANS = (
    "doc_id bigint, n_words bigint, "
    "phrases array<struct<label:string, start:bigint>>, "
    "notices array<struct<label:string, start:bigint, end:bigint, cover:double>>"
)


class TemplateAutomaton:
    """Suffix automaton over the words of several templates.

    State 0 is the root.  `places[s]` lists (template, end) of every place
    where the passages of state `s` end, if those can have `least` words.
    """

    def __init__(self, templates: Sequence[Sequence[bytes]], least: int = 1):
        self.lengths = [len(t) for t in templates]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        for t, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._append(last, word)
                self.places[last].add((t, end))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            if self.longest[self.link[state]] >= least:
                self.places[self.link[state]] |= self.places[state]

    def _new(self, longest: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state that holds `parent`'s longest passage plus `word` as its longest."""
        target = self.next[parent][word]
        if self.longest[target] == self.longest[parent] + 1:
            return target
        twin = self._new(self.longest[parent] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = twin
            parent = self.link[parent]
        return twin

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, at = self._new(self.longest[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._split(at, word)
        return state

    def matches(self, words: Sequence[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each match of `least` words or more that the next word breaks."""
        edges, link, longest = self.next, self.link, self.longest
        root, state, length = edges[0], 0, 0
        for i, word in enumerate(words):
            if word in edges[state]:
                state, length = edges[state][word], length + 1
                continue
            if length >= least:
                yield i, length, state
            if word not in root:
                state = length = 0
                continue
            while word not in edges[state]:
                state = link[state]
            state, length = edges[state][word], longest[state] + 1
        if length >= least:
            yield len(words), length, state


class LicenceScanner:
    """Finds the places of phrases and the covered spans of notices in a list of words."""

    def __init__(self, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]], min_match: int, max_gap: int, min_cover: float):
        self.phrases = [(alphanumeric_words(p.encode()), label) for p, label in phrases]
        self.notices = [(alphanumeric_words(text.encode()), label) for label, text in notices]
        self.automaton = TemplateAutomaton([w for w, _ in self.phrases + self.notices], min_match)
        self.least = min([min_match, *(len(w) for w, _ in self.phrases)])
        self.min_match, self.min_cover = min_match, min_cover
        self.gaps = [min(max_gap, size // 3) for size in self.automaton.lengths]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        places: set[tuple[int, str]] = set()
        chains: dict[int, list[list[int]]] = defaultdict(list)
        for end, length, state in self.automaton.matches(words, self.least):
            start = end - length
            for phrase, label in self.phrases:
                for i in range(start, end - len(phrase) + 1):
                    if words[i : i + len(phrase)] == phrase:
                        places.add((i, label))
            if length < self.min_match:
                continue
            for template, t_end in self.automaton.places[state]:
                if template >= len(self.phrases):
                    self._chain(chains[template], start, end, t_end, self.gaps[template])
        spans = []
        for template, found in chains.items():
            size, label = self.automaton.lengths[template], self.notices[template - len(self.phrases)][1]
            spans += [(label, a, b, covered / size) for a, b, _, covered in found if covered >= self.min_cover * size]
        return [(label, i) for i, label in sorted(places)], sorted(spans, key=lambda s: s[1:3] + s[:1])

    def _chain(self, chains: list[list[int]], start: int, end: int, t_end: int, max_gap: int) -> None:
        """Extend the latest chain [start, end, template end, words covered] that this match can follow.

        `chains` is ordered by end, so the search stops at the first that ended too early.
        """
        for i in range(len(chains) - 1, -1, -1):
            first, last, t_last, covered = chains[i]
            if start - last > max_gap:
                break
            fresh = min(end - max(start, last), t_end - max(t_end - (end - start), t_last))
            if fresh > 0 and t_end - fresh - t_last <= max_gap:
                del chains[i]
                chains.append([first, end, t_end, covered + fresh])
                return
        chains.append([start, end, t_end, end - start])


@lru_cache(maxsize=1)
def _scanner(*settings) -> LicenceScanner:
    """The scanner for these settings, built once in each worker."""
    return LicenceScanner(*settings)


def licence_spans(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] | None = None,
    min_match: int = 4,
    max_gap: int = 12,
    min_cover: float = 0.8,
) -> DataFrame:
    """One row per document with the licence phrases and notices in its whole text.

    `phrases` gives each word place of a phrase; `notices` gives word spans
    (end exclusive) that cover at least `min_cover` of a notice by passages of
    `min_match` words or more, with gaps of at most `max_gap` words and a third
    of the notice.  By default the notices are `NOTICES` and the full texts of
    common licences.  Matching ignores the case of A-Z and all ASCII punctuation.  A null or empty text has no words and no places.  Columns
    other than `doc_id` and `text` are ignored.
    """

    templates = tuple(NOTICES + licence_texts() if notices is None else notices)
    settings = (tuple(phrases.items()), templates, min_match, max_gap, min_cover)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*settings)
        for batch in batches:
            n_words, places, spans = [], [], []
            for text in texts(batch, "text"):
                words = alphanumeric_words(text)
                found, covered = scanner.scan(words)
                n_words.append(len(words))
                places.append([{"label": label, "start": i} for label, i in found])
                spans.append([{"label": n, "start": a, "end": b, "cover": c} for n, a, b, c in covered])
            place = pa.struct([("label", pa.string()), ("start", pa.int64())])
            span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))],
                names=["doc_id", "n_words", "phrases", "notices"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, SPANS)
