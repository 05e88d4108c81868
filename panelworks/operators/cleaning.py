"""Row filters and schema-tolerant column operations.

These wrap one or two DataFrame calls each; they exist because the inputs'
columns may or may not be present, and names must match exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows whose `column` starts with the literal, case-sensitive `prefix`.

    Rows with a null `column` are dropped as well (the test cannot pass).
    """
    return df.filter(~F.col(column).startswith(prefix))


def filter_equals_if_present(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows whose columns equal the given values; a null fails the test.

    A condition whose column is absent from `df` (exact name) is skipped.
    """
    present = set(df.columns)
    for column, value in conditions.items():
        if column in present:
            df = df.filter(F.col(f"`{column}`") == F.lit(value))
    return df


def rename_if_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name, ignoring names that are absent."""
    present = set(df.columns)
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in present})


def select_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the wanted columns that exist (exact names), in the wanted order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def drop_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns by exact, case-sensitive name, ignoring absent ones.

    `DataFrame.drop` resolves names case-insensitively by default, so the
    kept columns are selected instead.
    """
    drop = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0.0 in the given double columns; other columns unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in columns})
