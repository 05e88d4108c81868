"""Corpus operators against brute-force versions, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from panelworks.llm.components import connected_components
from panelworks.llm.decontamination import benchmark_hits
from panelworks.llm.fingerprints import likeness, sketch
from panelworks.llm.following import with_next
from panelworks.llm.language import detect_languages, fit_language_model, letter_words, training_sample, word_features
from panelworks.llm.licences import licence_spans
from panelworks.llm.lines import dedup_lines
from panelworks.llm.mixing import block_slots, mixing_order, whole_weights
from panelworks.llm.personal_data import fit_mention_model, inferred_spans, pattern_spans, personal_data
from panelworks.llm.sampling import hash_sample
from panelworks.llm.simhash import _joined, _verified_links, fingerprint, near_duplicates
from panelworks.llm.substrings import remove_repeated_passages
from panelworks.llm.urls import ALLOW, BLOCK, Rule, judge_urls

DOCS = "doc_id bigint, text string, source string, lang string, n_words string, start string, line string, place string"


def frame(spark, texts, **columns):
    """Documents with ids from 0 and extra columns whose names the operators also use."""
    rows = [(i, t, columns.get("source", "web"), columns.get("lang"), "a", "b", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "naïve", "MIT", "license"]
    base = [rng.choice(words) for _ in range(180)]
    copies = [" ".join(base), " ".join(base), " ".join(base[:90] + ["changed"] + base[91:]), " ".join(base[40:110])]
    lines = "\n".join(" ".join(base[i : i + 9]) for i in range(0, 90, 9))
    edited = "\n".join(" ".join(base[i : i + 4] + ["other"] + base[i + 5 : i + 9]) for i in range(0, 90, 9))
    longer = "\n".join(" ".join(base[i : i + 9] + ["more"]) for i in range(0, 90, 9))
    long = " ".join(rng.choice(words) for _ in range(30_000))
    return [None, "", "  \n\t ", "one", *copies, lines, edited, longer, lines, long, "a" * 200_000, "x x x x x x x x x x x x"]


def test_repeated_passages_match_brute_force(spark, odd_texts):
    size, first, want = 20, {}, {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in odd_texts]
    for i, words in enumerate(split):
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    for i, words in enumerate(split):
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(k, k + size)}
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert sum(w[1] for w in want.values()) > 300
    for common_after in (5000, 1):
        found = remove_repeated_passages(frame(spark, odd_texts), window=size, common_after=common_after).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want


def test_passages_of_rows_without_an_id_stay(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(None, passage), (None, passage), (4, passage), (5, f"a {passage} b"), (6, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), window=20).collect()
    assert sorted(((r.doc_id or 0, r.n_removed, r.text) for r in found)) == [(0, 0, passage), (0, 0, passage), (4, 0, passage), (5, 30, "a b"), (6, 0, "")]


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_line_dedup_matches_brute_force(spark, odd_texts):
    seen, want = [], {}
    for i, text in enumerate(odd_texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.strip(" ").split(" ")
            near = len(words) >= 5 and any(len(s) >= 5 and one_apart(words, s) for s in seen)
            if not line.strip() or not (near or words in seen):
                kept.append(line)
            seen.append(words)
        want[i] = None if text is None else "\n".join(kept)
    found = dedup_lines(frame(spark, odd_texts)).collect()
    assert {r.doc_id: r.text for r in found} == want
    assert want[9] == want[10] == want[11] == ""
    assert found[0].line == "c" and found[0].place == "d"


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    # Lines made up for the test.
    lines = ["All rights reserved.", "", "\t", "版权所有不得转载", "a\tb\tc\td\te\tf"]
    found = dedup_lines(frame(spark, ["\n".join(lines), "\n".join([*lines, "All rights waived."])])).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["\n".join(lines), "\n\t\nAll rights waived."]
    assert [r.n_removed for r in found] == [0, 3]


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_brute_force(spark):
    rng = random.Random(3)
    base = [f"t{i}" for i in range(150)]
    texts = [None, "", "A b", "a B", "É x y z"]
    for _ in range(60):
        words = list(base)
        words[rng.randrange(150)] = f"n{rng.randrange(9)}"
        texts.append(" ".join(words))
    prints = [slow_fingerprint(t or "") for t in texts]
    assert [fingerprint((t or "").encode(), 3) % (1 << 64) for t in texts] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_links_in_a_long_run_are_those_of_all_pairs():
    """All rows share one variant; only the other half of the bits tells them apart."""
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 32, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 32, (3000, 2), dtype=np.uint64), axis=1)
    for start in (0, 32):
        prints = np.unique((centres[rng.integers(0, 40, 3000)] ^ flips) << np.uint64(32 - start))
        slot = np.full(len(prints), start, np.int16)
        batch = pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.zeros(len(prints), np.int64)), pa.array(prints.view(np.int64))], names=["slot", "variant", "fingerprint"])
        found = _verified_links(batch, 3)
        where = {p: i for i, p in enumerate(prints.view(np.int64).tolist())}
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
        want = _joined(len(prints), *np.nonzero(near), np.arange(len(prints)))
        links = [np.array([where[x] for x in found.column(c).to_pylist()]) for c in ("a", "b")]
        assert len(prints) > 2048 and (_joined(len(prints), *links, np.arange(len(prints))) == want).all()


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = [*zip(ids, ids[1:]), (500, 501), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}


def test_benchmark_hits_match_brute_force(spark):
    items = [("q1", "The quick brown fox, jumps!"), ("q2", "quick brown"), ("q3", None), (None, "lazy dogs sleep"), ("q1", "The quick brown fox, jumps!")]
    texts = ["x THE QUICK-brown fox", "quick; brown quick brown", "Lazy dogs sleep é", None, "", "the quick brownfox"]
    found = benchmark_hits(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"), window=4).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.items) for r in found] == [
        (5, 4, ["q1", "q2"]), (4, 4, ["q2"]), (4, 3, []), (0, 0, []), (0, 0, []), (3, 0, []),
    ]
    assert [texts[0][s.start : s.end] for s in found[0].spans] == ["THE QUICK-brown fox"]


def test_licence_phrases_and_notices(spark):
    texts = ["Released under the MIT License. mit-license", "Licensed under CC BY-NC 4.0.", "the license of mit", None, "Apache license mit license " * 300]
    found = licence_spans(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(p.label, p.start) for p in found[0].phrases] == [("mit", 3), ("mit", 5)]
    assert {n.label for n in found[1].notices} == {"cc-by-nc"} and not found[1].phrases
    assert not found[2].phrases and found[3].n_words == 0
    assert len(found[4].phrases) == 600


def test_fingerprints_follow_shared_text():
    rng = random.Random(2)
    a, b = ("".join(rng.choice("abcdefghij ") for _ in range(4000)).encode() for _ in range(2))
    same, shifted, half, other, empty, blank = sketch([a, b"12345" + a, a[:2000] + b[:2000], b, b"", b""])
    assert sketch([b, a])[1] == same
    assert likeness(same, shifted) > 0.9
    assert 0.2 < likeness(same, half) < 0.55
    assert likeness(same, other) < 0.1
    assert likeness(empty, blank) == 1.0 and likeness(same, empty) == 0.0


def test_fingerprints_depend_on_the_text_alone():
    rng = random.Random(9)
    texts = [b"", b"a", b"ab", b"aaaa", "é".encode()]
    texts += [" ".join(rng.choice(["the", "of", "aa", "x1"]) for _ in range(rng.randrange(300))).encode() for _ in range(200)]
    alone = [sketch([t])[0] for t in texts]
    for _ in range(3):
        order = rng.sample(range(len(texts)), len(texts))
        assert sketch([texts[i] for i in order]) == [alone[i] for i in order]


def test_each_row_stands_beside_the_next(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-5000, 5000), 1500)
    rows = sorted([(i, f"text {i}") for i in ids] + [(None, "without id"), (ids[0], "again")], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    first = next(r for r in rows if r[0] is not None)
    want = [(*a, b[1]) for a, b in zip(rows, [*rows[1:], first])]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id bigint, text string")
    assert sorted(map(tuple, with_next(table, ["text"]).collect()), key=str) == sorted(want, key=str)
    assert with_next(table.limit(0), ["text"]).count() == 0
    assert with_next(table.where("doc_id is null"), ["text"]).collect() == [(None, "without id", None)]


def test_fingerprints_of_unrelated_long_texts_differ():
    rng = random.Random(4)
    assert likeness(*sketch([rng.randbytes(12 << 20) for _ in range(2)])) < 0.05


@pytest.mark.parametrize("weights", [[5, 3, 0.001, 1.7], [0.5] + [0.5 / 19] * 19])
def test_schedule_stays_within_one_block_of_the_given_weights(weights):
    n = 50_000
    placed = list(islice(block_slots(whole_weights(weights), [n] * len(weights)), n))
    assert [slot for *_, slot in placed] == list(range(n))
    counts = np.cumsum(np.eye(len(weights))[[source for source, *_ in placed]], axis=0)
    targets = np.arange(1, n + 1)[:, None] * np.array(weights) / sum(weights)
    assert np.abs(counts - targets).max() < 1 + 1e-6


def test_blocks_keep_their_pace_when_a_source_is_used_up():
    assert list(block_slots([1, 1, 0], [1, 3, 2])) == [(0, 0, 0), (1, 0, 1), (1, 1, 2), (1, 2, 4), (2, 0, 5), (2, 1, 6)]


def test_mixture_keeps_every_document_and_its_weights(spark):
    rows = [(i, "x" * 100, "big" if i % 4 else None) for i in range(4000)] + [(4000, None, "big")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing_order(docs, {"big": 1.0, None: 1.0}, block_chars=1000).orderBy("slot", "start").collect()
    assert sorted(r.doc_id for r in found) == list(range(4001))
    assert abs(sum(r.source is None for r in found[:1000]) - 500) <= 10
    assert mixing_order(docs.limit(0)).count() == 0


def test_personal_data_patterns(spark):
    text = "Mail a.b@c-d.org, 10.0.0.1 300.1.1.1, 4111 1111 1111 1111 or +1 (377) 555-0271."
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (377) 555-0271"),
    ]
    docs = frame(spark, [text, None, "", "none here", "@" * 5000 + "1" * 5000])
    found = personal_data(docs, fit_mention_model([text] * 20)).orderBy("doc_id").collect()
    assert [s.kind for s in found[0].spans if s.pattern] == ["email", "ip", "card", "phone"]
    assert not found[1].spans and not found[2].spans and not found[3].spans


def test_repeated_mentions_share_their_label():
    known = "card 4111111111111111 now " * 3
    model = fit_mention_model([known, "order 4222222222222 sent"] * 20)
    twin = "card 4111111111111111 and later 4111-1111-1111-1111x"
    assert [k for k, *_ in inferred_spans(twin, pattern_spans(twin)[:1], model, 0.5)] == ["card"]


def test_a_label_reaches_every_repeat():
    # Card numbers made up for the test.
    model = fit_mention_model(["card 4111111111111111 now " * 3] * 20 + ["order 4222222222222 sent " * 3] * 20)
    text = "card 4111111111111111 and later " + "some 4111/1111/1111/1111 words " * 40
    assert [k for k, *_ in inferred_spans(text, pattern_spans(text), model, 0.9)] == ["card"] * 40


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(training_sample(docs, ~held, per_language=60))
    found = detect_languages(docs.where(held), model).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = detect_languages(frame(spark, [None, "", "123 ½ !", "the"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en"]
    assert detect_languages(frame(spark, ["the"]), fit_language_model([])).first().lang_pred == "und"


def test_every_letter_of_a_long_run_is_looked_at():
    run = "".join(chr(0x4E00 + i) for i in range(70))
    words = letter_words(run)
    assert "".join(words) == run and len(words) == 3
    for word in words:
        trigrams = {word_features(word[i : i + 3], 1 << 30)[0] for i in range(len(word) - 2)}
        assert trigrams <= set(word_features(word, 1 << 30))


def test_unlabelled_documents_with_letters_stay(spark):
    docs = frame(spark, ["some words", None, "", "12 ½ !", "é"])
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 4]


def test_long_labelled_texts_are_learned_from(spark):
    docs = frame(spark, ["1 " * 20_000 + "some words " * 5_000, None, "12"], lang="en")
    (lang, text), = training_sample(docs, F.lit(True))
    assert lang == "en" and len(text) == 20_000 and text.startswith("some words")
    assert [r.doc_id for r in keep_known_languages(spark, docs, "").collect()] == [0]


def test_hash_sample_is_the_smallest_hashes_of_each_group(spark):
    rows = [(i, "big" if i % 50 else ("small" if i % 100 else None), "x") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    hashes = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    found = hash_sample(docs, 60, F.col("lang")).collect()
    for lang, kept in (("big", 60), ("small", 50)):
        smallest = sorted((i for i, name, _ in rows if name == lang), key=hashes.get)[:kept]
        assert sorted(r.doc_id for r in found if r.lang == lang) == sorted(smallest)
    assert len(found) == 110 and hash_sample(docs.limit(0), 5, F.col("lang")).count() == 0
    with pytest.raises(ValueError, match="max_groups"):
        hash_sample(docs, 5, F.col("lang"), max_groups=1)


def test_url_rules(spark):
    rules = [Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "com", "/de/")]
    urls = ["https://A.Example.ORG/es/1?x", "http://example.org/fr", "http://x.com/de/", "http://x.net/de/", "nothing", None, "http://org", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "org/", "com/de/", None, None, None, None, "org/"]
    assert (found[0].host, found[0].path) == ("a.example.org", "/es/1") and (found[5].host, found[5].path) == ("", "")
    assert [r.verdict for r in found[:3]] == [BLOCK, ALLOW, BLOCK] and all(r.verdict in (ALLOW, BLOCK) for r in found)


def test_the_url_classifier_learns_from_a_rare_verdict(spark):
    """One host in a thousand is blocked by rule, and only the letters of the others tell them apart."""
    urls = [f"http://news{i}.org/read/{i}" for i in range(6000)] + [f"http://casino{i}.bad/win/{i}" for i in range(6)]
    unruled = [f"http://news{i}.net/read/{i}" for i in range(20)] + [f"http://casino{i}.net/win/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls + unruled)), "page_id bigint, url string")
    found = judge_urls(pages, [Rule(ALLOW, "org"), Rule(BLOCK, "bad")], max_labelled=400).orderBy("page_id").collect()[-40:]
    assert [r.verdict for r in found] == [ALLOW] * 20 + [BLOCK] * 20


def test_benchmark_windows_match_a_plain_search(spark):
    rng = random.Random(4)
    terms = ["a", "b", "C", "é", "d-e", "f"]
    items = [("".join(rng.choice("xyz") for _ in range(2)), " ".join(rng.choice(terms) for _ in range(rng.randrange(9)))) for _ in range(30)]
    texts = [" ".join(rng.choice(terms) for _ in range(rng.randrange(60))) for _ in range(300)]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    found = benchmark_hits(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"), window=5).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            asked = split(item)
            for start in range(max(1, len(asked) - 4) if asked else 0):
                window = asked[start : start + 5]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_empty_tables(spark):
    docs, benchmark = frame(spark, []), spark.createDataFrame([], "item_id string, text string")
    for found in (
        dedup_lines(docs), near_duplicates(docs), remove_repeated_passages(docs), licence_spans(docs),
        benchmark_hits(docs, benchmark), judge_urls(spark.createDataFrame([], "page_id bigint, url string"), [Rule(ALLOW, "org")]),
    ):
        assert found.count() == 0
