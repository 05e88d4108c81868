"""Column-level functions: parsing, missing-value handling and arithmetic."""

from panelworks.functions.scalar import (
    MISSING_TOKENS,
    count_delimited_items,
    missing_to_null,
    nan_to_null,
    parse_date_strict,
    parse_double_strict,
    rate_per_capita,
    round_half_even,
)

__all__ = [
    "MISSING_TOKENS",
    "count_delimited_items",
    "missing_to_null",
    "nan_to_null",
    "parse_date_strict",
    "parse_double_strict",
    "rate_per_capita",
    "round_half_even",
]
