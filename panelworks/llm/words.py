"""Splitting UTF-8 text into words inside Arrow tasks.

Texts are handled as bytes: all separators and upper-case letters treated
here are ASCII, so multi-byte characters pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _alphanumeric_table() -> bytes:
    """Maps A-Z to a-z and every other ASCII byte but digits and letters to a space."""
    table = bytearray(range(256))
    for b in range(128):
        table[b] = ord(chr(b).lower()) if chr(b).isalnum() else 0x20
    return bytes(table)


_ALPHANUMERIC = _alphanumeric_table()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_ALPHANUMERIC).split()


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | T.StructType) -> DataFrame:
    """Apply `fn` to each Arrow batch of `df`; batches for which it returns None vanish."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := fn(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def with_kept(schema: str, table: DataFrame, kept: Sequence[str]) -> T.StructType:
    """The columns of `schema`, then those of `table` that are passed along unchanged."""
    return T.StructType([*T.StructType.fromDDL(schema).fields, *(table.schema[c] for c in kept)])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by `keys` (integers, never null) so that no group is cut.

    Each batch given back has about `rows` rows, or one larger group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        joined = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        columns = [joined.column(k).to_numpy() for k in keys]
        borders = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        at = 0
        while len(borders) and borders[-1] - at >= rows:
            end = int(borders[np.searchsorted(borders, at + rows)])
            yield joined.slice(at, end - at)
            at = end
        if len(borders) and borders[-1] > at:
            yield joined.slice(at, int(borders[-1]) - at)
            at = int(borders[-1])
        held = [joined.slice(at)]
    if held := [b for b in held if b.num_rows]:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
