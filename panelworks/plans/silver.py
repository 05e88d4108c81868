"""Raw to silver: the three cleaning jobs.

Each job is a lazy DataFrame transform.  With a RowAudit it also counts rows
read, removed at each filter, removed as duplicates and written, during the
job's own write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions import count_delimited_items
from panelworks.operators import (
    drop_if_present,
    exclude_prefix,
    fill_zero,
    filter_equals_if_present,
    keep_first,
    rename_if_present,
    select_if_present,
)
from panelworks.operators.audit import RowAudit
from panelworks.operators.fill import block_last_values, carry_from_earlier_blocks
from panelworks.schemas import (
    SILVER_VACCINATION,
    VACCINATION_CUMULATIVE_COLUMNS,
    VACCINATION_DAILY_COLUMNS,
    VACCINATION_SOURCE_COLUMNS,
)

AGGREGATE_PREFIX = "OWID_"
CASE_FILLED_COLUMNS = ("new_cases", "new_deaths", "total_cases", "total_deaths")
INDICATOR_FILTER = {"SpatialDimType": "COUNTRY", "Dim1": "SEX_BTSX"}
INDICATOR_RENAMES = {"SpatialDim": "iso_code", "TimeDim": "year", "NumericValue": "life_expectancy"}
FEED_ORDER = ("response_id", "item_index")


def _count(df: DataFrame, audit: RowAudit | None, point: str) -> DataFrame:
    return audit.count(df, point) if audit is not None else df


def real_area_reports(df: DataFrame, audit: RowAudit | None = None) -> DataFrame:
    """Drop rows without an area code, then rows of regional aggregates (codes OWID_*)."""
    df = df.filter(F.col("iso_code").isNotNull())
    df = _count(df, audit, "after_null_key")
    df = exclude_prefix(df, "iso_code", AGGREGATE_PREFIX)
    return _count(df, audit, "after_aggregate")


def clean_case_rows(reports: DataFrame, audit: RowAudit | None = None) -> DataFrame:
    """Per-report part of the case cleaning: null and aggregate codes dropped, year added, counts zero-filled."""
    df = real_area_reports(reports, audit)
    df = df.withColumn("year", F.year("date"))
    return fill_zero(df, CASE_FILLED_COLUMNS)


def silver_cases(reports: DataFrame, audit: RowAudit | None = None) -> DataFrame:
    """Typed case reports to silver cases, keyed by (iso_code, date).

    Drops null and aggregate codes, adds the calendar year, zero-fills the
    four case and death counts and keeps the report with the smallest
    record_id per (iso_code, date); null dates of an area form one key.
    """
    df = _count(reports, audit, "read")
    df = keep_first(clean_case_rows(df, audit), ["iso_code", "date"], ["record_id"])
    return _count(df, audit, "written")


def indicator_country_both_sexes(records: DataFrame) -> DataFrame:
    """Keep records of a country for both sexes; a test whose column is absent is skipped."""
    return filter_equals_if_present(records, INDICATOR_FILTER)


def indicator_rename_select(records: DataFrame) -> DataFrame:
    """Rename area, year and value fields; keep them with the feed-order columns."""
    renamed = rename_if_present(records, INDICATOR_RENAMES)
    return select_if_present(renamed, [*FEED_ORDER, *INDICATOR_RENAMES.values()])


def silver_life_expectancy(records: DataFrame, audit: RowAudit | None = None) -> DataFrame:
    """Flattened feed records to silver life expectancy, keyed by (iso_code, year).

    The first record in feed order wins a key, even when its value is null;
    implausible values are kept (the quality report counts them).
    """
    df = _count(records, audit, "read")
    df = _count(indicator_country_both_sexes(df), audit, "after_filter")
    df = indicator_rename_select(df)
    df = df.dropna(subset=[c for c in ("iso_code", "year") if c in df.columns])
    df = _count(df, audit, "after_null_key")
    df = keep_first(df, ["iso_code", "year"], list(FEED_ORDER))
    df = select_if_present(df, INDICATOR_RENAMES.values())
    return _count(df, audit, "written")


def prepare_vaccination(typed: DataFrame) -> DataFrame:
    """Per-line part of the vaccination cleaning: year, source columns dropped, item count."""
    df = typed.withColumn("year", F.year("date"))
    df = drop_if_present(df, VACCINATION_SOURCE_COLUMNS)
    return df.withColumn("num_vaccine_types", count_delimited_items("vaccines"))


def vaccination_day_blocks(lines: DataFrame) -> DataFrame:
    """One row per (iso_code, date): the first line (smallest line_id) and, per
    cumulative column, the last non-null value of the day by line_id.

    This is an aggregate, so repeated lines of a hot area combine map-side.
    """
    keys = ["iso_code", "date"]
    row_cols = [c for c in SILVER_VACCINATION.fieldNames() if c not in keys]
    return lines.groupBy(*keys).agg(
        F.min_by(F.struct(*row_cols), F.col("line_id")).alias("_first"),
        *block_last_values(lines, keys, "line_id", VACCINATION_CUMULATIVE_COLUMNS),
    )


def fill_vaccination_blocks(blocks: DataFrame) -> DataFrame:
    """Silver rows from day blocks: forward-fill cumulative counts, zero-fill daily ones.

    The surviving line of a day has the smallest line_id, so no earlier line
    of the same day exists; its gaps take the last value of strictly earlier
    days of the area.  The window runs over day blocks, at most one per day
    of the area's span, never over raw lines.
    """
    carried = carry_from_earlier_blocks(blocks, ["iso_code"], "date", VACCINATION_CUMULATIVE_COLUMNS)
    cols = []
    for name in SILVER_VACCINATION.fieldNames():
        if name in ("iso_code", "date"):
            c = F.col(name)
        elif name in VACCINATION_CUMULATIVE_COLUMNS:
            c = F.coalesce(F.col(f"_first.{name}"), F.col(f"_carry_{name}"))
        elif name in VACCINATION_DAILY_COLUMNS:
            c = F.coalesce(F.col(f"_first.{name}"), F.lit(0.0))
        else:
            c = F.col(f"_first.{name}")
        cols.append(c.alias(name))
    return carried.select(*cols)


def silver_vaccination(typed: DataFrame, audit: RowAudit | None = None) -> DataFrame:
    """Typed vaccination lines to silver vaccination, keyed by (iso_code, date).

    Drops null and aggregate codes, adds year and num_vaccine_types, drops the
    publisher and per-capita columns, forward-fills the cumulative counts per
    area in (date, line_id) order across years and duplicate lines, zero-fills
    the daily counts and keeps the smallest line_id per (iso_code, date).
    """
    df = _count(typed, audit, "read")
    df = real_area_reports(df, audit)
    df = prepare_vaccination(df)
    df = fill_vaccination_blocks(vaccination_day_blocks(df))
    return _count(df, audit, "written")


# Reference SQL (DuckDB) for the three silver tables, over the raw tables.
def _silver_cases_sql() -> str:
    from panelworks.schemas import SILVER_CASES
    from panelworks.sources.cases import CASE_REPORTS_SQL

    cols = ", ".join(
        f"coalesce({c}, 0.0) AS {c}" if c in CASE_FILLED_COLUMNS else c
        for c in SILVER_CASES.fieldNames() if c != "year"
    )
    return f"""
SELECT {", ".join(SILVER_CASES.fieldNames())} FROM (
  SELECT {cols}, CAST(year(date) AS INTEGER) AS year,
         row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn
  FROM ({CASE_REPORTS_SQL})
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID_')
) WHERE rn = 1
"""


def _silver_vaccination_sql() -> str:
    from panelworks.sources.vaccination import VACCINATION_REPORTS_SQL

    window = "PARTITION BY iso_code ORDER BY date, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    filled = ", ".join(f"last_value({c} IGNORE NULLS) OVER ({window}) AS {c}" for c in VACCINATION_CUMULATIVE_COLUMNS)
    cols = []
    for c in SILVER_VACCINATION.fieldNames():
        if c in VACCINATION_DAILY_COLUMNS:
            cols.append(f"coalesce({c}, 0.0) AS {c}")
        else:
            cols.append(c)
    return f"""
SELECT {", ".join(cols)} FROM (
  SELECT line_id, country, iso_code, date, {filled}, daily_vaccinations_raw, daily_vaccinations, vaccines,
         CAST(year(date) AS INTEGER) AS year,
         CAST(len(string_split(vaccines, ',')) AS INTEGER) AS num_vaccine_types,
         row_number() OVER (PARTITION BY iso_code, date ORDER BY line_id) AS rn
  FROM ({VACCINATION_REPORTS_SQL})
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID_')
) WHERE rn = 1
"""


def _indicator_rename_select_sql() -> str:
    from panelworks.sources.indicator import FLATTENED_FEED_SQL

    return f"""
SELECT response_id, item_index, SpatialDim AS iso_code, TimeDim AS year, NumericValue AS life_expectancy
FROM ({FLATTENED_FEED_SQL}) WHERE SpatialDimType = 'COUNTRY' AND Dim1 = 'SEX_BTSX'
"""


SILVER_CASES_SQL = _silver_cases_sql()
SILVER_VACCINATION_SQL = _silver_vaccination_sql()
INDICATOR_RENAME_SELECT_SQL = _indicator_rename_select_sql()
SILVER_LIFE_EXPECTANCY_SQL = f"""
SELECT iso_code, year, life_expectancy FROM (
  SELECT *, row_number() OVER (PARTITION BY iso_code, year ORDER BY response_id, item_index) AS rn
  FROM ({INDICATOR_RENAME_SELECT_SQL}) WHERE iso_code IS NOT NULL AND year IS NOT NULL
) WHERE rn = 1
"""
