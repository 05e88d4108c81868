"""Readers that turn raw inputs into typed DataFrames."""

from panelworks.sources.cases import normalize_case_reports, read_case_reports
from panelworks.sources.indicator import (
    classify_feed_responses,
    feed_failures,
    flatten_feed_records,
    spread_responses,
    successful_responses,
)
from panelworks.sources.tables import read_table, read_table_optional
from panelworks.sources.vaccination import (
    normalize_vaccination_text,
    read_vaccination_csv,
    read_vaccination_optional,
    scan_csv_text,
)

__all__ = [
    "classify_feed_responses",
    "feed_failures",
    "flatten_feed_records",
    "normalize_case_reports",
    "normalize_vaccination_text",
    "read_case_reports",
    "read_table",
    "read_table_optional",
    "read_vaccination_csv",
    "read_vaccination_optional",
    "scan_csv_text",
    "spread_responses",
    "successful_responses",
]
