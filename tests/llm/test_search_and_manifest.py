"""Ranked search, nearest neighbours and the Merkle manifest against brute-force versions, over rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelworks.llm.manifest import folded_root, merkle_manifest, row_digest
from panelworks.llm.neighbours import nearest_neighbours
from panelworks.llm.search import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, score string, rank string, n string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(docs, queries, k):
    counts = [(i, words(t)) for i, t in docs]
    total, length = sum(bool(w) for _, w in counts), sum(len(w) for _, w in counts)
    holding = Counter(t for _, w in counts for t in set(w))
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for i, w in counts:
            times = Counter(w)
            m = 10 + (90 * len(w) * total) // length if w else 0
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * m))
                for t in terms if times[t]
            )
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        found += [(item, n + 1, i if known else None, -s) for n, (s, known, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def test_ranked_search_matches_brute_force(spark):
    rng = random.Random(7)
    terms = [f"t{i}" for i in range(60)] + ["É", "naïve", "THE", "the"]
    texts = [" ".join(rng.choice(terms) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    texts += [texts[3]] * 700 + [None, "", " .,_ ", "rare t1 " * 30_000]
    docs = [*enumerate(texts), (5, texts[5]), (None, "rare word")]
    queries = [("a", "t1 t2 The the"), ("b", "rare_É"), ("b", "t9"), (None, "naïve"), ("c", None), ("d", ""), ("e", "absent"), ("f", texts[3])]
    frame = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS).repartition(3)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    want = slow_search(docs, queries, 10)
    assert sorted(map(tuple, ranked_search(frame, asked).collect()), key=str) == want
    assert sorted(map(tuple, ranked_search(frame, asked, query_bytes=40).collect()), key=str) == want
    assert ranked_search(frame.limit(0), asked).count() == ranked_search(frame, asked.limit(0)).count() == 0


def test_neighbours_are_exact_in_score_and_nearly_complete(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(4000, 16)).astype(np.float32)
    values[2000:2600] = values[7]  # many rows hold one vector
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [math.nan], [1.0] * 15 + [math.inf], [1.0], []]
    rows = [(i, v.tolist(), "x", 1.0) for i, v in enumerate(values)] + [(5000 + i, v, "x", 1.0) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "x", 1.0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cell string, score double").repartition(3)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 7"), k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (-r.score, r.vec_id)
    assert set(found) == {7, *range(0, 4000, 20)}
    hits = 0
    for query, ranks in found.items():
        scores = values.astype(float) @ values[query].astype(float)
        answers = [ranks[n] for n in range(1, 11)]
        assert answers == sorted(answers) and query not in dict(map(reversed, answers))
        assert [-s for s, _ in answers] == pytest.approx([scores[i] for _, i in answers], abs=1e-12)
        order = np.lexsort((np.arange(4000), -scores.round(9)))
        hits += len({i for _, i in answers} & set(order[order != query][:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i in sorted(found[7].values())] == list(range(2000, 2010))


def test_few_vectors_give_all_neighbours(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0])], "vec_id bigint, embedding array<double>")
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(vectors, vectors.where("vec_id < 3")).collect())
    assert found == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 3, 1.0), (2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 3, 1.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == nearest_neighbours(vectors, vectors.limit(0)).count() == 0
    alone = vectors.where("vec_id = 1")
    assert nearest_neighbours(alone, alone).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("bits", [12, 2])
def test_every_proof_leads_to_the_root(spark, bits):
    groups = {None: 1, "": 2, "é": 37, "de": 16, "en": 5}
    rows = [(i, name, f"text {i} ü") for i, name in enumerate(n for n, size in groups.items() for _ in range(size))]
    rows += [(None, "en", None), (None, "en", ""), (60, "en", "twice"), (60, "en", "twice")]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "id bigint, lang string, text string, tree string, place string, digest string")
    found = merkle_manifest(table, ["id", "text"], group="lang", key="id", carried={"twin": lambda leaf: leaf}, block_bits=bits)

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    leaves = {name: [leaf(r) for r in sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for name in groups}
    order = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    root = slow_root([slow_root(leaves[n]) for n in order])
    checked = found.withColumn("folded", folded_root(found.twin, found.proof)).collect()
    assert sorted(r.leaf for r in checked) == sorted(h for hs in leaves.values() for h in hs)
    assert {r.root for r in checked} == {r.folded for r in checked} == {root}
    assert {r.subroot for r in checked} == {slow_root(h) for h in leaves.values()}
    broken = found.withColumn("folded", folded_root(row_digest(["id"]), found.proof))
    assert broken.where("folded = root").count() == 0


def test_manifest_of_no_row_and_of_one(spark):
    table = spark.createDataFrame([(1, "en")], "id bigint, lang string")
    (only,) = merkle_manifest(table, ["id"], group="lang", key="id").collect()
    assert only.leaf == only.subroot == only.root == digest("1:1") and only.proof == []
    assert merkle_manifest(table.limit(0), ["id"], group="lang", key="id").count() == 0
