"""Finding personal data: e-mail and IP addresses, card and phone numbers, and secrets.

Patterns find well-formed addresses and numbers.  A skip-chain conditional
random field adds what no pattern fits: passwords and access tokens, and
addresses and numbers in unusual spellings.  Tokens with digits or an `@` form
a chain, and all repeats of a token, however far apart, are linked to one
shared node.  Loopy message passing carries a label over that node to every
mention, so a bare one takes the label of a twin that its surroundings give away.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.sampling import hash_sample

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
SPANS = "doc_id bigint, spans array<struct<kind:string, start:bigint, end:bigint, pattern:boolean>>"

# Domain part of an e-mail address, and the characters its local part may have.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# An `@`, also written out in brackets, and a token that may hold one.
_AT = re.compile(r"@|[\[({]at[\])}]", re.IGNORECASE)
_HINT = re.compile(r"[0-9]|" + _AT.pattern, re.IGNORECASE)
_TOKEN = re.compile(r"=|[^\s=]+(?:\s?[\[({]at[\])}]\s?[^\s=]+)*", re.IGNORECASE)
_LETTER = re.compile(r"[^\W\d_]")

# Values with a digit that are assigned to a name for secrets.
_ASSIGNED = re.compile(
    r"(?:token|secret|password|passwd|pwd|api_?key|access_?key|private_?key)[\"']?\s?[=:]\s?[\"']?([^\s\"'=]{0,200}[0-9][^\s\"'=]{5,200})",
    re.IGNORECASE,
)

# Log weight against a label that a mention cannot have.
_NEVER = 50.0

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data as (kind, start, end), by kind and place; linear in the text."""
    spans: list[Span] = []
    free = 0
    for m in _DOMAIN.finditer(text):
        at = start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            spans.append(("email", start, m.end()))
            free = m.end()
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


@dataclass
class Mentions:
    """The tokens of one text that may be personal data.

    `repeat` numbers the groups of mentions of one long token; -1 marks those
    that stand alone.  `follows` tells mentions right behind another one.
    """

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    follows: np.ndarray
    repeat: np.ndarray


def _features(core: str, digits: str, before: str, name: str) -> tuple[str, ...]:
    """What is known of one token; always `_WIDTH` features."""
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core)))[:24]
    card = 13 <= len(digits) <= 19 and not _LETTER.search(core) and passes_luhn(digits)
    mixed = min(len(core) // 8, 5) if digits and _LETTER.search(core) else -1
    first, last = (["", *re.split(r"[\W_]+", name.strip("_\"'"))][-2:]) if name else ("", "")
    return (
        f"shape {shape}",
        f"digits {min(len(digits), 20)}",
        f"at {bool(_AT.search(core))}",
        f"card {card}",
        f"mixed {mixed}",
        f"before {before[-12:]}",
        f"name {first}" if first else "",
        f"name {last}" if last else "",
        f"named {mixed > 0} {last}" if last else "",
    )


_WIDTH = len(_features("", "", "", ""))


def mentions(text: str, number: Callable[[str], int]) -> Mentions:
    """All mentions in a text; `number` gives each feature its number."""
    starts, ends, follows, names, features = array("q"), array("q"), array("b"), array("Q"), array("i")
    before, name, last, mentioned = "", "", "", False
    for m in _TOKEN.finditer(text):
        token = m[0]
        if token == "=":
            before, name, mentioned = token, last, False
            continue
        if hit := bool(_HINT.search(token)):
            core = token.strip(".,;:!?\"'<>[]")
            start = m.start() + token.find(core)
            digits = _digits(core)
            starts.append(start)
            ends.append(start + len(core))
            follows.append(mentioned)
            features.extend(map(number, _features(core, digits, before, name)))
            same = core.lower() if _LETTER.search(core) or len(digits) < 7 else digits
            names.append(xxhash.xxh64_intdigest(same) | 1 if len(same) >= 7 else 0)
        before, mentioned, last = token, hit, token[-40:].lower()
        name = last[:-1] if token[-1] == ":" else ""
    _, group, size = np.unique(np.array(names, np.uint64), return_inverse=True, return_counts=True)
    repeated = (size[group] > 1) & (np.array(names, np.uint64) > 0)
    repeat = np.full(len(names), -1)
    repeat[repeated] = np.unique(group[repeated], return_inverse=True)[1]
    return Mentions(np.array(starts), np.array(ends), np.array(features).reshape(-1, _WIDTH), np.array(follows, bool), repeat)


@dataclass
class MentionModel:
    """Log potentials of the random field: features, neighbours, repeated tokens and their shared nodes."""

    number: dict[str, int]
    nodes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    shared: np.ndarray


def _labels(found: Mentions, known: Sequence[Span]) -> np.ndarray:
    """0 for mentions outside all known spans, else 1 + the kind's number."""
    labels = np.zeros(len(found.starts), np.int64)
    for number, kind in reversed(list(enumerate(KINDS, 1))):
        if spans := sorted((a, b) for k, a, b in known if k == kind):
            starts, ends = np.array(spans).T
            at = np.searchsorted(ends, found.starts, "right")
            inside = (at < len(ends)) & (starts[np.minimum(at, len(ends) - 1)] < found.ends)
            labels[inside] = number
    return labels


def _joint(pairs: np.ndarray, size: int, least: float) -> np.ndarray:
    """How often each two labels meet on an edge, as a share of all edges; `least` counts for those that never do."""
    joint = np.full((size, size), least)
    np.add.at(joint, (pairs[:, 0], pairs[:, 1]), 1.0)
    return joint / joint.sum()


def _association(joint: np.ndarray) -> np.ndarray:
    """How much more often labels meet on an edge than by chance, as log ratio."""
    return np.log(joint) - np.log(joint.sum(axis=1, keepdims=True)) - np.log(joint.sum(axis=0, keepdims=True))


def disguised(text: str, known: Sequence[Span]) -> tuple[str, list[Span]]:
    """The text with its known spans written in ways that no pattern fits, and where they now stand."""
    parts, spans, at, length = [], [], 0, 0
    for i, (start, end, kind) in enumerate(sorted((a, b, k) for k, a, b in known)):
        if start < at:
            continue
        value = text[start:end]
        if kind == "email":
            value = value.replace("@", (" [at] ", "(at)", " (at) ", "[at]")[i % 4])
        elif kind == "ip":
            value = value.replace(".", "[.]")
        elif kind == "card":
            value = "._/"[i % 3].join(re.findall("..?.?.?", _digits(value)))
        elif kind == "phone":
            value = "00" + value[1:]
        length += start - at
        parts += [text[at:start], value]
        spans.append((kind, length, length + len(value)))
        at, length = end, length + len(value)
    return "".join([*parts, text[at:]]), spans


def fit_mention_model(texts: Sequence[str], rounds: int = 100) -> MentionModel:
    """Fit the potentials piecewise to texts whose clear cases label themselves.

    Clear cases are what the patterns find and values assigned to a name such
    as `password`.  Each text is also learned from in a disguised form, and
    repeats of a clear case count as that case, so that the field learns to
    find what no pattern fits.
    """
    size = len(KINDS) + 1
    number: dict[str, int] = {"": 0}
    rows, labels = [np.zeros((0, _WIDTH), np.int64)], [np.zeros(0, np.int64)]
    chain = skip = [np.repeat(np.arange(size)[:, None], 2, axis=1)]
    for text in texts:
        known = pattern_spans(text) + [("secret", *m.span(1)) for m in _ASSIGNED.finditer(text)]
        for version, spans in [(text, known), disguised(text, known)][: 2 if known else 1]:
            found = mentions(version, lambda f: number.setdefault(f, len(number)))
            truth = _labels(found, spans)
            linked = found.repeat >= 0
            best = np.zeros(found.repeat.max(initial=-1) + 1, np.int64)
            np.maximum.at(best, found.repeat[linked], truth[linked])
            truth[linked] = np.where(truth[linked] > 0, truth[linked], best[found.repeat[linked]])
            behind = np.flatnonzero(found.follows)
            rows.append(found.features)
            labels.append(truth)
            chain = [*chain, np.stack([truth[behind - 1], truth[behind]], axis=1)]
            skip = [*skip, np.stack([best[found.repeat[linked]], truth[linked]], axis=1)]
    ids, truth = np.concatenate(rows), np.eye(size)[np.concatenate(labels)]
    nodes = np.zeros((len(number), size))
    if len(ids):
        order = np.argsort(ids, axis=None, kind="stable")
        used, first = np.unique(ids.ravel()[order], return_index=True)
        squares = np.full_like(nodes, 1e-8)
        for _ in range(rounds):
            scores = nodes[ids].sum(axis=1)
            guess = np.exp(scores - scores.max(axis=1, keepdims=True))
            guess /= guess.sum(axis=1, keepdims=True)
            gradient = -0.01 * nodes
            gradient[used] += np.add.reduceat((truth - guess)[order // _WIDTH], first)
            gradient[0] = 0.0
            squares += gradient**2
            nodes += 0.3 * gradient / np.sqrt(squares)
    neighbours, repeats = _joint(np.concatenate(chain), size, 0.1), _joint(np.concatenate(skip), size, 0.001)
    return MentionModel(number, nodes, _association(neighbours), _association(repeats), np.log(repeats.sum(axis=1)))


def loopy_posteriors(nodes: np.ndarray, edges: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], tolerance: float = 1e-3) -> np.ndarray:
    """Label posteriors after loopy message passing; exact where the graph has no loops.

    Each entry of `edges` holds the two ends of many edges and the log table
    they share.  Messages are passed until none changes by more than
    `tolerance`.  The steps shrink slowly, so that messages that would swing
    for ever settle too.
    """
    ways = [way for a, b, table in edges for way in ((a, b, np.exp(table)), (b, a, np.exp(table.T)))]
    messages = [np.zeros((len(source), nodes.shape[1]), nodes.dtype) for source, _, _ in ways]

    def beliefs() -> np.ndarray:
        total = nodes.copy()
        for (_, target, _), sent in zip(ways, messages):
            for label in range(nodes.shape[1]):
                total[:, label] += np.bincount(target, sent[:, label], len(nodes))
        return total

    step, change = 1.0, np.inf
    while change > tolerance:
        total, change, old = beliefs(), 0.0, list(messages)
        for i, (source, _, table) in enumerate(ways):
            sent = total[source] - old[i ^ 1]
            sent -= sent.max(axis=1, keepdims=True)
            fresh = np.log(np.exp(sent) @ table.astype(nodes.dtype))
            fresh -= fresh.max(axis=1, keepdims=True)
            fresh -= old[i]
            change = max(change, step * float(np.abs(fresh).max(initial=0.0)))
            messages[i] = old[i] + step * fresh
        step *= 0.98
    total = beliefs()
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def inferred_spans(text: str, known: Sequence[Span], model: MentionModel, sure: float) -> list[Span]:
    """Spans that the random field adds to the known ones, without touching those.

    The shared node of a token that is known somewhere, or whose surroundings
    alone make it `sure` somewhere, has only the kinds found there.  So many
    repeats without evidence do not outvote the one that has it.
    """
    found = mentions(text, lambda f: model.number.get(f, 0))
    n, groups = len(found.starts), found.repeat.max(initial=-1) + 1
    if not n:
        return []
    nodes = np.concatenate([np.zeros((n, len(KINDS) + 1)), np.tile(model.shared, (groups, 1))]).astype(np.float32)
    for column in found.features.T:
        nodes[:n] += model.nodes[column]
    alone = np.exp(nodes[:n] - nodes[:n].max(axis=1, keepdims=True))
    alone = np.where(alone.max(axis=1) >= sure * alone.sum(axis=1), alone.argmax(axis=1), 0)
    taken = _labels(found, known)
    settled = np.flatnonzero(taken)
    nodes[settled] = -_NEVER
    nodes[settled, taken[settled]] = 0.0
    linked = np.flatnonzero(found.repeat >= 0)
    possible = np.zeros((groups, len(KINDS) + 1), bool)
    possible[found.repeat[linked], np.where(taken, taken, alone)[linked]] = True
    possible[:, 0] = False
    nodes[n:][possible.any(axis=1, keepdims=True) & ~possible] = -_NEVER
    behind = np.flatnonzero(found.follows)
    edges = [(behind - 1, behind, model.chain), (n + found.repeat[linked], linked, model.skip)]
    posterior = loopy_posteriors(nodes, edges)[:n]
    best = posterior.argmax(axis=1)
    fresh = (taken == 0) & (best > 0) & (posterior.max(axis=1) >= sure)
    spans: list[Span] = []
    for i in np.flatnonzero(fresh):
        kind, start, end = KINDS[best[i] - 1], int(found.starts[i]), int(found.ends[i])
        if spans and found.follows[i] and fresh[i - 1] and best[i - 1] == best[i]:
            start = spans.pop()[1]
        spans.append((kind, start, end))
    return spans


def training_texts(docs: DataFrame, max_texts: int = 2000, max_chars: int = 20_000) -> list[str]:
    """At most `max_texts` texts with a digit or `@`, of up to `max_chars` characters, chosen by a hash."""
    usable = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= max_chars)).select("doc_id", "text")
    return sorted(r.text for r in hash_sample(usable, max_texts, F.lit("all")).collect())


def personal_data(docs: DataFrame, model: MentionModel, sure: float = 0.9) -> DataFrame:
    """`doc_id` and the `spans` of personal data in its whole text, by kind and place.

    Offsets are code points, end exclusive.  `pattern` tells spans that a
    pattern found from those that the model added with a posterior of at
    least `sure`.  A null or empty text has no spans.  Columns other than
    `doc_id` and `text` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

    def spans_of(text: str | None) -> list[dict[str, object]]:
        if not text or not _HINT.search(text):
            return []
        known = pattern_spans(text)
        added = inferred_spans(text, known, shared.value, sure)
        rows = [(KINDS.index(k), a, b, True) for k, a, b in known] + [(KINDS.index(k), a, b, False) for k, a, b in added]
        return [{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for k, a, b, p in sorted(rows)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, SPANS)
