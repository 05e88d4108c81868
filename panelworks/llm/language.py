"""Language identification for text that may switch languages between words.

A linear-chain conditional random field labels every word.  Its features are
the word itself, its affixes and its character n-grams; its transitions are
learned from sequences spliced together from texts of several languages.
Forward-backward gives each word's posterior, and the document's language is
the one with the largest share of all words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.sampling import hash_sample
from panelworks.llm.words import with_kept

UNDETERMINED = "und"
PREDICTIONS = "doc_id bigint, lang_pred string, score double"

_LETTERS = re.compile(r"[^\W\d_]{1,24}")
_CHARS_AT_ONCE = 1_500_000
_VOCABULARY = 200_000  # words whose scores a worker remembers


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; long ones, as in scripts without spaces, in pieces of 24."""
    return _LETTERS.findall(text.lower()) if text else []


@lru_cache(1 << 18)
def _bucket(part: str, buckets: int) -> int:
    return zlib.crc32(part.encode()) % buckets


def word_features(word: str, buckets: int) -> list[int]:
    """Hashed identity, affixes and all character trigrams of a word."""
    ids = [zlib.crc32(word.encode()) % buckets]
    ids += [_bucket(p, buckets) for p in ("<" + word[:2], "<" + word[:3], word[-2:] + ">", word[-3:] + ">")]
    return ids + [_bucket(word[i : i + 3], buckets) for i in range(len(word) - 2)]


def _all_features(words: Iterable[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words, end to end, and how many each word has."""
    ids = [word_features(w, buckets) for w in words]
    return np.array(list(chain.from_iterable(ids))), np.array([len(i) for i in ids])


def _summed(nodes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word's scores: the weights of its features, summed."""
    return np.add.reduceat(nodes[ids], np.cumsum(sizes) - sizes, axis=0)


@dataclass
class LanguageModel:
    """Weights of the random field: `nodes` (features x languages), `moves` (from x to)."""

    languages: list[str]
    nodes: np.ndarray
    moves: np.ndarray
    _row: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Numbers of the words in the table of node scores, which grows with the vocabulary met."""
        if len(self._row) > _VOCABULARY:
            self._row, self._scores = {}, None
        known = self._row
        rows = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            fresh = list(dict.fromkeys(words[i] for i in missing))
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            scores = _summed(self.nodes, *_all_features(fresh, len(self.nodes)))
            self._scores = scores if self._scores is None else np.concatenate([self._scores, scores])
            rows[missing] = [known[words[i]] for i in missing]
        return rows

    def word_scores(self, words: list[str]) -> np.ndarray:
        rows = self.word_rows(words)
        return self._scores[rows]


def posteriors(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences laid end to end in `scores`.

    `lengths` must not increase.  All sequences advance together, so the
    number of steps is the length of the first.  Returns each word's
    posterior and the expected number of each transition.
    """
    n_labels, longest = scores.shape[1], int(lengths[0])
    starts = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    first = np.concatenate([[0], np.cumsum(active)])
    step_of = np.repeat(np.arange(longest), active)
    by_step = starts[np.arange(len(scores)) - first[step_of]] + step_of
    emit = scores[by_step]
    emit = np.exp(emit - emit.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    ones = np.ones((n_labels, 1))
    forward = np.empty_like(emit)
    state = np.full((len(lengths), n_labels), 1.0 / n_labels)
    for t in range(longest):
        now = slice(first[t], first[t + 1])
        state = (state[: active[t]] @ step if t else state) * emit[now]
        total = state @ ones
        state /= total
        forward[now] = state
        emit[now] /= total  # so that forward x behind needs no further scaling
    behind = np.ones_like(emit)
    for t in range(longest - 1, 0, -1):
        now = slice(first[t], first[t + 1])
        behind[first[t - 1] : first[t - 1] + active[t]] = (emit[now] * behind[now]) @ step.T
    later = np.arange(first[1], len(emit))
    before = later - active[step_of[later] - 1]
    expected = step * (forward[before].T @ (emit[later] * behind[later]))
    found = np.empty_like(emit)
    found[by_step] = forward * behind
    return found, expected


def _spliced(samples: Sequence[tuple[str, list[str]]], length: int, seed: int) -> list[list[tuple[str, str]]]:
    """Training sequences of (word, language): pieces of several texts, one after another."""
    rng = np.random.default_rng(seed)
    pieces = []
    for lang, words in samples:
        at = 0
        while at < len(words):
            size = int(rng.integers(4, length))
            pieces.append([(w, lang) for w in words[at : at + size]])
            at += size
    order, sequences = rng.permutation(len(pieces)), []
    for i in order:
        if not sequences or len(sequences[-1]) >= length:
            sequences.append([])
        sequences[-1] += pieces[i]
    return sequences


def fit_language_model(
    samples: Sequence[tuple[str, str]], buckets: int = 1 << 15, rounds: int = 25, words_per_text: int = 100, seed: int = 7
) -> LanguageModel:
    """Fit the random field to (language, text) pairs by gradient ascent on its likelihood.

    Up to `words_per_text` words of each text are used for training.
    """
    texts = [(lang, letter_words(text)[:words_per_text]) for lang, text in samples]
    languages = sorted({lang for lang, words in texts if words})
    number = {lang: i for i, lang in enumerate(languages)}
    model = LanguageModel(languages, np.zeros((buckets, len(languages))), np.zeros((len(languages),) * 2))
    sequences = sorted(_spliced(texts, 40, seed), key=len, reverse=True)
    flat = [(w, number[lang]) for s in sequences for w, lang in s]
    if not flat:
        return model
    lengths = np.array([len(s) for s in sequences])
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in flat))}
    rows = np.array([vocabulary[w] for w, _ in flat])
    labels = np.array([label for _, label in flat])
    ids, sizes = _all_features(vocabulary, buckets)
    truth = np.eye(len(languages))[labels]
    inside = np.ones(len(flat), bool)
    inside[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = False
    second = np.flatnonzero(inside)
    seen = np.zeros_like(model.moves)
    np.add.at(seen, (labels[second - 1], labels[second]), 1.0)
    squares, move_squares = np.full_like(model.nodes, 1e-8), np.full_like(model.moves, 1e-8)
    for _ in range(rounds):
        scores = _summed(model.nodes, ids, sizes)[rows]
        posterior, expected = posteriors(scores, lengths, model.moves)
        per_word = np.stack([np.bincount(rows, column, len(sizes)) for column in (truth - posterior).T], axis=1)
        gradient = np.stack(
            [np.bincount(ids, np.repeat(column, sizes), buckets) for column in per_word.T], axis=1
        ) - 0.01 * model.nodes
        squares += gradient**2
        model.nodes += 0.3 * gradient / np.sqrt(squares)
        step = seen - expected - 0.01 * model.moves
        move_squares += step**2
        model.moves += 0.3 * step / np.sqrt(move_squares)
    return model


def _shares(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Mean posterior of each language over the words of each text; zero without letters."""
    shares = np.zeros((len(texts), len(model.languages)))
    sizes = np.array([len(t) if t else 0 for t in texts])
    longest_first = np.argsort(-sizes, kind="stable")
    group = np.cumsum(sizes[longest_first]) // _CHARS_AT_ONCE
    for chosen in np.split(longest_first, np.flatnonzero(np.diff(group)) + 1):
        words = [letter_words(texts[i]) for i in chosen]
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        if len(order):
            lengths = lengths[order]
            scores = model.word_scores([w for i in order for w in words[i]])
            posterior, _ = posteriors(scores, lengths, model.moves)
            shares[chosen[order]] = np.add.reduceat(posterior, np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
    return shares


def training_sample(docs: DataFrame, usable: Column, per_language: int = 300, max_chars: int = 20_000) -> list[tuple[str, str]]:
    """(language, text) of at most `per_language` labelled documents a language, chosen by a hash of their id.

    Of each text, up to `max_chars` characters from its first letter on are
    taken, which bounds what reaches the driver.  Texts without letters are
    left out.
    """
    excerpt = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, max_chars)
    labelled = docs.where(usable & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", excerpt.alias("text"))
    return sorted((r.lang, r.text) for r in hash_sample(labelled, per_language, F.col("lang")).collect())


def detect_languages(docs: DataFrame, model: LanguageModel, kept: Sequence[str] = ()) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` for every document, from its whole text alone.

    `score` is the share of words in the predicted language.  A null text, a
    text without letters, and any text under a model that was fitted to no
    labelled words, are `und` with score 0.  Of the other columns, those in
    `kept` are passed along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        names = np.array([*fitted.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            found = batch.column("text").to_pylist()
            if fitted.languages:
                lettered = [t if t and any(map(str.isalpha, t)) else None for t in found]
                shares = _shares(fitted, lettered)
                best, score = shares.argmax(axis=1), shares.max(axis=1)
                best[score == 0] = len(fitted.languages)
            else:
                best, score = np.zeros(len(found), int), np.zeros(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0)), *(batch.column(c) for c in kept)],
                names=["doc_id", "lang_pred", "score", *kept],
            )

    read = docs.select(F.col("doc_id").cast("bigint"), *dict.fromkeys(["text", *kept]))
    return read.mapInArrow(detect, with_kept(PREDICTIONS, docs, kept))
