"""Document fingerprints by locally consistent parsing.

A text is cut into phrases whose borders depend only on the few symbols
around them, by deterministic coin tossing; phrases are named by their
content, and the names are parsed again, level by level.  Equal passages
therefore hold the same phrase names inside, wherever they stand.  The
fingerprint samples the names of the upper levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 64
_EMPTY = 0xFFFF
_NO_NAME = np.uint64(0xFFFFFFFFFFFFFFFF)
_LEVELS = (2, 3, 4)  # phrases of roughly 10, 30 and 100 bytes
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tossed(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: where a label first differs from its left neighbour, and its bit there."""
    differ = labels.copy()
    differ[1:] ^= labels[:-1]
    differ[first] = 1
    low = differ & (~differ + labels.dtype.type(1))
    place = np.bitwise_count(low - labels.dtype.type(1))
    return place * np.uint8(2) + ((labels & low) != 0)


def _phrase_starts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions at which phrases start; `first` marks the starts of texts, no neighbours are equal.

    Three tosses bring 64-bit symbols down to labels of at most 7.  Their
    number is fixed, and no label of one text is compared with another's, so
    phrases depend on their own text alone.
    """
    labels = symbols
    for _ in range(3):
        labels = _tossed(labels, first)
    peak = np.zeros(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]) & ~first[2:]
    return np.flatnonzero(peak | first)


def _names(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase, computed from its symbols and their order."""
    sizes = np.diff(np.append(starts, len(symbols)))
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    return _mixed(np.add.reduceat(_mixed(symbols) * powers[place], starts))


def _runs_named(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of one repeated symbol by a symbol for the run, so that neighbours differ."""
    starts = np.flatnonzero(np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])]))
    sizes = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
    if len(starts) == len(symbols):
        return symbols, owner
    named = symbols[starts]
    return np.where(sizes > 1, _mixed(named + sizes * _BASE), named), owner[starts]


def phrase_names(docs: list[bytes], levels: tuple[int, ...] = _LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """(document number, phrase name) of all phrases on the given levels of the non-empty texts."""
    data = np.frombuffer(b"".join(docs), np.uint8)
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    symbols = data.astype(np.uint64)
    owners, names = [], []
    for level in range(1, max(levels) + 1 if len(data) else 0):
        symbols, owner = _runs_named(symbols, owner)
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        starts = _phrase_starts(symbols, first)
        symbols, owner = _names(symbols, starts), owner[starts]
        if level in levels:
            owners.append(owner)
            names.append(_mixed(symbols + np.uint64(level)))
    if not names:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(owners), np.concatenate(names)


def sketch(docs: list[bytes]) -> list[str]:
    """Hexadecimal fingerprint of each text: 16 mixed bits of the smallest name in each of 64 bins."""
    found = np.full((len(docs), BINS), _NO_NAME)
    at = 0
    while at < len(docs):
        end, size = at, 0
        while end < len(docs) and (end == at or size + len(docs[end]) <= 1 << 20):
            size += len(docs[end])
            end += 1
        owner, names = phrase_names(docs[at:end])
        slot = (at + owner) * BINS + (names % np.uint64(BINS)).astype(np.int64)
        np.minimum.at(found.reshape(-1), slot, names)
        at = end
    bits = np.where(found == _NO_NAME, np.uint64(_EMPTY), _mixed(found) % np.uint64(_EMPTY)).astype(np.uint16)
    return [row.tobytes().hex() for row in bits]


def likeness(a: str, b: str) -> float:
    """Estimated share of phrase names that two fingerprints have in common; 1 for two empty texts."""
    x, y = (np.frombuffer(bytes.fromhex(f), np.uint16) for f in (a, b))
    used = (x != _EMPTY) | (y != _EMPTY)
    return float((x == y)[used].mean()) if used.any() else 1.0


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of each text; null counts as empty."""
    return pd.Series(sketch([t.encode() if t else b"" for t in text]))


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)])
