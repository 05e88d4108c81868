"""Generic DataFrame operators: cleaning, deduplication, filling, key sets, ordering."""

from panelworks.operators.aggregates import first_non_null, last_non_null, sum_or_zero
from panelworks.operators.cleaning import (
    drop_if_present,
    exclude_prefix,
    fill_zero,
    filter_equals_if_present,
    rename_if_present,
    select_if_present,
)
from panelworks.operators.dedup import keep_first
from panelworks.operators.fill import forward_fill
from panelworks.operators.keysets import key_membership
from panelworks.operators.ordering import with_position
from panelworks.operators.profiling import duplicate_keys, null_counts

__all__ = [
    "drop_if_present",
    "duplicate_keys",
    "exclude_prefix",
    "fill_zero",
    "filter_equals_if_present",
    "first_non_null",
    "forward_fill",
    "keep_first",
    "key_membership",
    "last_non_null",
    "null_counts",
    "rename_if_present",
    "select_if_present",
    "sum_or_zero",
    "with_position",
]
