"""Order-aware aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: str, order: str) -> Column:
    """Value of the row with the smallest `order` among rows whose value is not null.

    Rows with a null value get a null ordering key, which min_by skips.
    Both buffers are fixed-width, so this stays a hash aggregate.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def last_non_null(value: str, order: str) -> Column:
    """Value of the row with the greatest `order` among rows whose value is not null."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def sum_or_zero(value: str) -> Column:
    """Sum that skips nulls and gives 0.0 for a group without any value."""
    return F.coalesce(F.sum(F.col(value)), F.lit(0.0))
