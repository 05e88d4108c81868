"""Licence phrases and texts against naive searches; the documents are made up for the tests."""

from __future__ import annotations

import random

from panelworks.llm.licences import PHRASES, TemplateAutomaton, licence_spans, licence_texts
from panelworks.llm.words import alphanumeric_words


def test_phrases_match_naive_search(spark):
    rng = random.Random(3)
    words = "mit license apache general public the MIT License, é".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(400)]
    found = licence_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        split = alphanumeric_words(text.encode())
        want = [
            (i, label)
            for i in range(len(split))
            for phrase, label in PHRASES.items()
            if split[i : i + len(phrase.split())] == phrase.encode().split()
        ]
        assert [(p.start, p.label) for p in row.phrases] == want


def test_matches_are_the_longest_shared_passages():
    rng = random.Random(8)
    for _ in range(200):
        templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 12))] for _ in range(3)]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        passages = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        longest = [max((k for k in range(1, end + 1) if tuple(text[end - k : end]) in passages), default=0) for end in range(1, 31)]
        want = [(end, n) for end, n in enumerate(longest, 1) if n >= 2 and (end == 30 or longest[end] != n + 1)]
        automaton = TemplateAutomaton(templates, 2)
        found = list(automaton.matches(text, 2))
        assert [(end, n) for end, n, _ in found] == want
        for end, n, state in found:
            places = {(t, e) for t, words in enumerate(templates) for e in range(n, len(words) + 1) if words[e - n : e] == text[end - n : end]}
            assert automaton.places[state] == places


def test_full_texts_are_found_though_edited(spark):
    rng, rows = random.Random(6), []
    for label, text in licence_texts():
        words = text.split()
        edited = ["changed" if rng.random() < 0.01 else w for w in words]
        rows += [(len(rows), f"some words before {' '.join(edited)} and after", label), (len(rows) + 1, " ".join(words[: len(words) // 2]), None)]
    found = licence_spans(spark.createDataFrame(rows, "doc_id bigint, text string, label string")).orderBy("doc_id").collect()
    for (_, text, label), row in zip(rows, found):
        whole = {n.label for n in row.notices if n.end - n.start > 0.7 * row.n_words}
        assert whole == ({label} if label else set()), text[:80]
