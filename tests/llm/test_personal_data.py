"""Personal data against plain patterns, full enumeration and held-out texts; all of it is made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from panelworks.llm.personal_data import disguised, fit_mention_model, inferred_spans, loopy_posteriors, passes_luhn, pattern_spans, personal_data

WORDS = "the of harbour and letter sent to from with order number call mail paid on at by".split()


def card(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if passes_luhn(body + d))


def sentences(rng, n):
    """Texts with personal data among plain numbers of similar lengths."""
    def value():
        return rng.choice([
            lambda: f"{rng.choice(WORDS)}.{rng.choice(WORDS)}@host{rng.randrange(99)}.org",
            lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            lambda: card(rng),
            lambda: f"+{rng.randrange(1, 99)} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
            lambda: f'token = "{rng.getrandbits(160):040x}"',
            lambda: str(rng.randrange(10 ** rng.randrange(1, 12))),
            lambda: f"{rng.getrandbits(160):040x}",
            lambda: f"2020-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}",
        ])()
    return [" ".join(value() if rng.random() < 0.15 else rng.choice(WORDS) for _ in range(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return fit_mention_model(sentences(random.Random(1), 300))


def test_patterns_match_plain_search():
    rng = random.Random(4)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[^0-9]", "", t)) <= 19 and passes_luhn(re.sub("[^0-9]", "", t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
    }
    for _ in range(3000):
        text = "".join(rng.choice("0123456789" * 3 + "..@+- ()ab\n") for _ in range(rng.randrange(80)))
        want = [(kind, *m.span()) for kind, (pattern, fits) in plain.items() for m in re.finditer(pattern, text) if fits(m[0])]
        assert pattern_spans(text) == want, text


def test_messages_give_exact_posteriors_without_loops():
    rng = np.random.default_rng(0)
    nodes, chain, skip = rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), rng.normal(size=(3, 3))
    edges = [(np.array([0, 1]), np.array([1, 2]), chain), (np.array([5, 5, 5]), np.array([2, 3, 4]), skip)]
    want = np.zeros((6, 3))
    for labels in product(range(3), repeat=6):
        score = sum(nodes[i, k] for i, k in enumerate(labels))
        score += sum(table[labels[a], labels[b]] for ends_a, ends_b, table in edges for a, b in zip(ends_a, ends_b))
        want[range(6), labels] += np.exp(score)
    assert np.allclose(loopy_posteriors(nodes, edges, 1e-9), want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_field_finds_what_no_pattern_fits(model):
    planted = found = wrong = 0
    for text in sentences(random.Random(2), 200):
        text, hidden = disguised(text, pattern_spans(text))
        hidden += [("secret", *m.span(1)) for m in re.finditer('token = "(.*?)"', text)]
        known = pattern_spans(text)
        spans = inferred_spans(text, known, model, 0.9)
        planted += len(hidden)
        found += sum(any(k == kind and a < end and start < b for k, a, b in spans + known) for kind, start, end in hidden)
        wrong += sum(not any(a < end and start < b for _, start, end in hidden) for _, a, b in spans)
    assert planted > 500 and found >= 0.95 * planted and wrong <= 0.02 * planted


def test_secret_is_recognised_where_its_name_is_missing(model):
    secret, other = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "1a2b3c4d5e6f708192a3b4c5d6e7f80912345678"
    text = f'é token = "{secret}" sent to the harbour, then {secret} by mail and {other} on order'
    assert [(k, text[a:b]) for k, a, b in inferred_spans(text, [], model, 0.9)] == [("secret", secret)] * 2


def test_texts_without_mentions_and_empty_tables(spark, model):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "= = ="), (2, "[at]"), (3, "@"), (4, "7")], "doc_id bigint, text string")
    assert [len(r.spans) for r in personal_data(docs, model).collect()] == [0] * 6
    assert personal_data(docs.limit(0), fit_mention_model([])).count() == 0
