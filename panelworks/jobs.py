"""Job entry points over a source root holding the raw Parquet tables.

Each function takes a SparkSession and the root folder holding
`case_reports.parquet`, `vaccination_reports.parquet` and
`indicator_feed.parquet`, and returns the job's result DataFrame.  Jobs
that write take their output locations from the session's work folder
(see `panelworks.session.work_dir`) unless given explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.functions import count_delimited_items
from panelworks.operators import (
    drop_if_present,
    duplicate_keys,
    exclude_prefix,
    fill_zero,
    forward_fill,
    keep_first,
    null_counts,
    with_position,
)
from panelworks import sources
from panelworks.plans import (
    analysis,
    area_names,
    extract,
    forecast,
    gold,
    history,
    incidence,
    incremental,
    overview,
    quality,
    refresh,
    silver,
    within_areas,
)
from panelworks.schemas import (
    GOLD,
    GOLD_KEY,
    SILVER_CASES,
    VACCINATION_CUMULATIVE_COLUMNS,
    VACCINATION_DAILY_COLUMNS,
    VACCINATION_SOURCE_COLUMNS,
)
from panelworks.session import fresh_dir, work_dir
from panelworks.sinks.files import CSV_OPTIONS, read_csv, read_written_order, remove_own, write_csv, write_published
from panelworks.sources import (
    feed_failures,
    flatten_feed_records,
    normalize_case_reports,
    normalize_vaccination_text,
    successful_responses,
)
from panelworks.sources.csv_files import PLACE
from panelworks.sources.tables import read_table, table_path

CASE_REPORTS = "case_reports"
VACCINATION_REPORTS = "vaccination_reports"
INDICATOR_FEED = "indicator_feed"


# Readers ---------------------------------------------------------------

def read_case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Case reports with their types: NaN as null, date text as dates."""
    return normalize_case_reports(read_table(spark, root, CASE_REPORTS))


def read_vaccination_csv(spark: SparkSession, root: str) -> DataFrame:
    """Vaccination text lines with tokens as null and counts and dates typed."""
    return normalize_vaccination_text(read_table(spark, root, VACCINATION_REPORTS))


def read_indicator_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INDICATOR_FEED)


def flatten_indicator_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each successful feed response, in feed order."""
    return flatten_feed_records(read_indicator_feed(spark, root))


def fetch_indicator_responses(spark: SparkSession, root: str) -> DataFrame:
    """Successful feed responses, tagged with their indicator code, for flattening."""
    return successful_responses(read_indicator_feed(spark, root))


def indicator_feed_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write feed responses that yield no records to a quarantine table, with the reason; return it read back."""
    out = _out(spark, out, "indicator-quarantine")
    feed_failures(read_indicator_feed(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Silver ------------------------------------------------------------------

def silver_cases(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_cases(read_case_reports(spark, root))


def silver_vaccination(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_vaccination(read_vaccination_csv(spark, root))


def silver_life_expectancy(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_life_expectancy(flatten_indicator_feed(spark, root))


def _publish_silver(spark: SparkSession, root: str, name: str, out_root: str | None) -> DataFrame:
    tables, _ = refresh.write_silver(spark, root, out_root or fresh_dir(spark, "silver"), names=(name,))
    return tables[name]


def publish_silver_cases(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and publish silver cases, log rows read, removed and written, and return the table read back."""
    return _publish_silver(spark, root, "cases", out_root)


def publish_silver_vaccination(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and publish silver vaccination, log rows read, removed and written, and return the table read back."""
    return _publish_silver(spark, root, "vaccination", out_root)


def publish_silver_life_expectancy(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and publish silver life expectancy, log its row counts, and return the table read back."""
    return _publish_silver(spark, root, "life_expectancy", out_root)


# Gold ----------------------------------------------------------------------

def cases_yearly(spark: SparkSession, root: str) -> DataFrame:
    return gold.cases_yearly(silver_cases(spark, root))


def vaccination_yearly(spark: SparkSession, root: str) -> DataFrame:
    return gold.vaccination_yearly(silver_vaccination(spark, root))


def latest_life_expectancy(spark: SparkSession, root: str) -> DataFrame:
    return gold.latest_life_expectancy(silver_life_expectancy(spark, root))


def gold_country_year(spark: SparkSession, root: str) -> DataFrame:
    return gold.gold_country_year(
        silver_cases(spark, root), silver_life_expectancy(spark, root), silver_vaccination(spark, root)
    )


def publish_gold_country_year(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the gold table as a new published version, which replaces the old one, and return it read back."""
    return refresh.write_gold(gold_country_year(spark, root), out_root or fresh_dir(spark, "gold"))


def _silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "cases": silver_cases(spark, root),
        "life_expectancy": silver_life_expectancy(spark, root),
        "vaccination": silver_vaccination(spark, root),
    }


def _area_rows(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Rows with the areas of each silver table; not deduplicated, since that never removes an area."""
    return {
        "cases": silver.real_area_reports(read_case_reports(spark, root)),
        "life_expectancy": indicator_rename_select(spark, root).dropna(subset=["iso_code", "year"]),
        "vaccination": silver.real_area_reports(read_vaccination_csv(spark, root)),
    }


def first_population_per_year(spark: SparkSession, root: str) -> DataFrame:
    return gold.first_population_per_year(silver_cases(spark, root))


def join_cases_life_expectancy(spark: SparkSession, root: str) -> DataFrame:
    return gold.join_cases_life_expectancy(cases_yearly(spark, root), latest_life_expectancy(spark, root))


def join_vaccination_yearly(spark: SparkSession, root: str) -> DataFrame:
    return gold.join_vaccination_yearly(join_cases_life_expectancy(spark, root), vaccination_yearly(spark, root))


def per_capita_rates(spark: SparkSession, root: str) -> DataFrame:
    return gold.per_capita_rates(cases_yearly(spark, root), vaccination_yearly(spark, root))


def sort_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows with their 1-based position in (iso_code, year, location) order."""
    work_dir(spark)
    return with_position(gold_country_year(spark, root), list(GOLD_KEY))


# Quality and overviews -------------------------------------------------------

def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return quality.quality_metrics(s["cases"], s["life_expectancy"], s["vaccination"], _area_rows(spark, root))


def publish_quality_metrics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and publish the quality metrics and their text report; return the metrics read back."""
    return refresh.write_quality(quality_metrics(spark, root), out_root or fresh_dir(spark, "quality"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality metrics rendered as report lines (line_no, line): banners, four sections, one line per metric."""
    return quality.report_lines(quality_metrics(spark, root))


def row_counts_per_source(spark: SparkSession, root: str) -> DataFrame:
    return overview.row_counts_per_source(_silver(spark, root))


def distinct_areas_per_source(spark: SparkSession, root: str) -> DataFrame:
    return overview.distinct_areas_per_source(_area_rows(spark, root))


def distinct_area_counts(spark: SparkSession, root: str) -> DataFrame:
    return overview.distinct_area_counts(_area_rows(spark, root))


def approx_distinct_areas(spark: SparkSession, root: str) -> DataFrame:
    return overview.approx_distinct_areas(_area_rows(spark, root))


def date_ranges_per_source(spark: SparkSession, root: str) -> DataFrame:
    return overview.date_ranges_per_source(_silver(spark, root))


def shared_area_keys(spark: SparkSession, root: str) -> DataFrame:
    return overview.shared_area_keys(_area_rows(spark, root))


def missing_area_keys(spark: SparkSession, root: str) -> DataFrame:
    return overview.missing_area_keys(_area_rows(spark, root))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    return overview.source_coverage(_area_rows(spark, root))


def mean_max_vaccine_types(spark: SparkSession, root: str) -> DataFrame:
    return overview.mean_max_vaccine_types(silver_vaccination(spark, root))


def vaccination_null_share(spark: SparkSession, root: str) -> DataFrame:
    return overview.vaccination_null_share(silver_vaccination(spark, root))


def negative_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return overview.negative_new_cases(silver_cases(spark, root))


def life_expectancy_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return overview.life_expectancy_out_of_range(silver_life_expectancy(spark, root))


def zero_case_areas(spark: SparkSession, root: str) -> DataFrame:
    return overview.zero_case_areas(silver_cases(spark, root))


def null_counts_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the typed raw case and vaccination inputs."""
    return null_counts(read_case_reports(spark, root), CASE_REPORTS).unionByName(
        null_counts(read_vaccination_csv(spark, root), VACCINATION_REPORTS)
    )


def duplicate_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per natural key in the raw inputs, before deduplication."""
    renamed = silver.indicator_rename_select(silver.indicator_country_both_sexes(flatten_indicator_feed(spark, root)))
    return (
        duplicate_keys(read_case_reports(spark, root), ["iso_code", "date"], "cases")
        .unionByName(duplicate_keys(renamed, ["iso_code", "year"], "life_expectancy"))
        .unionByName(duplicate_keys(read_vaccination_csv(spark, root), ["iso_code", "date"], "vaccination"))
    )


# Analyses ------------------------------------------------------------------------

def _gold_per_area(spark: SparkSession, root: str) -> DataFrame:
    return gold.gold_country_year(
        analysis.one_place(silver_cases(spark, root)), silver_life_expectancy(spark, root), silver_vaccination(spark, root)
    )


def daily_country_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily cases and deaths per area, smoothed, beside its vaccination state as of that day."""
    return analysis.daily_country_panel(silver_cases(spark, root), silver_vaccination(spark, root))


def region_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals and rates per continent and for the world."""
    return analysis.region_year_summary(
        silver_cases(spark, root), silver_life_expectancy(spark, root), silver_vaccination(spark, root)
    )


def health_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Yearly correlations of the health measures across areas."""
    return analysis.health_correlations(_gold_per_area(spark, root))


def death_rate_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each measure goes with the yearly death rate, the others held fixed."""
    return analysis.death_rate_drivers(_gold_per_area(spark, root))


def life_expectancy_shift(spark: SparkSession, root: str) -> DataFrame:
    """Life expectancy since 2020 against each area's earlier baseline."""
    return analysis.life_expectancy_shift(silver_life_expectancy(spark, root), silver_cases(spark, root))


def report_revisions_yearly(spark: SparkSession, root: str) -> DataFrame:
    """What keeping the first report of a day costs against its latest revision."""
    return analysis.report_revisions_yearly(read_case_reports(spark, root))


def quality_findings(spark: SparkSession, root: str) -> DataFrame:
    """The rows and areas behind the non-zero quality metrics."""
    return analysis.quality_findings(
        silver_cases(spark, root), silver_life_expectancy(spark, root), silver_vaccination(spark, root)
    )


def area_directory(spark: SparkSession, root: str) -> DataFrame:
    """One name, continent and population per area code, with its other spellings."""
    return analysis.area_directory(silver_cases(spark, root), silver_vaccination(spark, root))


def vaccine_rollout_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Areas using each vaccine product per month, and those that newly took it up."""
    return analysis.vaccine_rollout_monthly(silver_vaccination(spark, root))


def gold_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Gold as it stood at the end of each quarter, from the reports published by then."""
    return history.gold_as_known(
        read_case_reports(spark, root), silver_life_expectancy(spark, root), silver_vaccination(spark, root)
    )


def nowcast_recent_days(spark: SparkSession, root: str) -> DataFrame:
    """Each day's cases and deaths as reported, and as expected once late reports are in."""
    return history.nowcast_recent_days(read_case_reports(spark, root))


def daily_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Daily cases and deaths per area, free of negative corrections and weekly totals."""
    return incidence.daily_incidence(silver_cases(spark, root))


def reproduction_number(spark: SparkSession, root: str) -> DataFrame:
    """Each area's effective reproduction number day by day, beside the published one."""
    cases = silver_cases(spark, root)
    return incidence.reproduction_number(incidence.daily_incidence(cases), cases)


def epidemic_waves(spark: SparkSession, root: str) -> DataFrame:
    """The epidemic waves of each area with their weeks, cases, deaths and hospital load."""
    cases = silver_cases(spark, root)
    return incidence.epidemic_waves(incidence.daily_incidence(cases), cases)


def forecast_weekly_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases expected in each area in the four weeks after its last report."""
    work_dir(spark)
    return forecast.forecast_weekly_cases(daily_incidence(spark, root))


def death_rate_within_areas(spark: SparkSession, root: str) -> DataFrame:
    """How the death rate moves with vaccination and stringency within areas."""
    return within_areas.death_rate_within_areas(silver_cases(spark, root), silver_vaccination(spark, root))


def recover_area_codes(spark: SparkSession, root: str) -> DataFrame:
    """The area codes that fit the names of reports without one."""
    return area_names.recover_area_codes(read_case_reports(spark, root), read_vaccination_csv(spark, root))


# Row-level steps ---------------------------------------------------------------

def parse_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """record_id, the report date parsed from text, and its calendar year."""
    return read_case_reports(spark, root).select("record_id", "date", F.year("date").alias("year"))


def count_vaccine_items(spark: SparkSession, root: str) -> DataFrame:
    return read_vaccination_csv(spark, root).select(
        "line_id", "vaccines", count_delimited_items("vaccines").alias("num_vaccine_types")
    )


def cases_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    return fill_zero(read_case_reports(spark, root), silver.CASE_FILLED_COLUMNS)


def vaccination_daily_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    return fill_zero(read_vaccination_csv(spark, root), VACCINATION_DAILY_COLUMNS)


def dedup_case_reports(spark: SparkSession, root: str) -> DataFrame:
    return keep_first(read_case_reports(spark, root), ["iso_code", "date"], ["record_id"])


def dedup_vaccination_reports(spark: SparkSession, root: str) -> DataFrame:
    return keep_first(read_vaccination_csv(spark, root), ["iso_code", "date"], ["line_id"])


def drop_null_case_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_case_reports(spark, root).dropna(subset=["iso_code"])


def exclude_aggregate_areas(spark: SparkSession, root: str) -> DataFrame:
    return exclude_prefix(read_case_reports(spark, root), "iso_code", silver.AGGREGATE_PREFIX)


def indicator_country_both_sexes(spark: SparkSession, root: str) -> DataFrame:
    return silver.indicator_country_both_sexes(flatten_indicator_feed(spark, root))


def indicator_rename_select(spark: SparkSession, root: str) -> DataFrame:
    return silver.indicator_rename_select(indicator_country_both_sexes(spark, root))


def vaccination_drop_source_columns(spark: SparkSession, root: str) -> DataFrame:
    return drop_if_present(read_vaccination_csv(spark, root), VACCINATION_SOURCE_COLUMNS)


def forward_fill_vaccination(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative vaccination counts carried forward per area over unreported days."""
    lines = read_vaccination_csv(spark, root).filter(F.col("iso_code").isNotNull()).select(
        "line_id", "iso_code", "date", *VACCINATION_CUMULATIVE_COLUMNS
    )
    return forward_fill(lines, ["iso_code"], "date", "line_id", VACCINATION_CUMULATIVE_COLUMNS)


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.
def _reference_sql() -> dict[str, str]:
    from panelworks.plans.gold import JOINED_BODY_SQL, LATEST_LIFE_EXPECTANCY_BODY_SQL, _with_silver
    from panelworks.plans.gold import CASES_YEARLY_BODY_SQL, VACCINATION_YEARLY_BODY_SQL
    from panelworks.plans.silver import INDICATOR_RENAME_SELECT_SQL
    from panelworks.schemas import CASE_REPORTS as CASE_SCHEMA, VACCINATION_REPORTS as VACC_SCHEMA
    from panelworks.sources.cases import CASE_REPORTS_SQL
    from panelworks.sources.indicator import FLATTENED_FEED_SQL
    from panelworks.sources.vaccination import VACCINATION_REPORTS_SQL

    cases = f"({CASE_REPORTS_SQL})"
    vacc = f"({VACCINATION_REPORTS_SQL})"
    case_cols = CASE_SCHEMA.fieldNames()
    vacc_cols = VACC_SCHEMA.fieldNames()

    def filled(cols, fill):
        return ", ".join(f"coalesce({c}, 0.0) AS {c}" if c in fill else c for c in cols)

    def first_per_key(src, order):
        return f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY iso_code, date ORDER BY {order}) AS rn FROM {src}) WHERE rn = 1"

    def nulls(src, table, cols):
        return " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS rows FROM {src}"
            for c in cols
        )

    def dups(src, keys, source):
        k = ", ".join(keys)
        return f"SELECT '{source}' AS source, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {src})) AS duplicates FROM {src}"

    window = "PARTITION BY iso_code ORDER BY date, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    renamed = f"({INDICATOR_RENAME_SELECT_SQL})"
    return {
        "parse_report_dates": f"SELECT record_id, date, CAST(year(date) AS INTEGER) AS year FROM {cases}",
        "count_vaccine_items": f"SELECT line_id, vaccines, CAST(len(string_split(vaccines, ',')) AS INTEGER) AS num_vaccine_types FROM {vacc}",
        "cases_zero_fill": f"SELECT {filled(case_cols, silver.CASE_FILLED_COLUMNS)} FROM {cases}",
        "vaccination_daily_zero_fill": f"SELECT {filled(vacc_cols, VACCINATION_DAILY_COLUMNS)} FROM {vacc}",
        "dedup_case_reports": first_per_key(cases, "record_id"),
        "dedup_vaccination_reports": first_per_key(vacc, "line_id"),
        "drop_null_case_keys": f"SELECT * FROM {cases} WHERE iso_code IS NOT NULL",
        "exclude_aggregate_areas": f"SELECT * FROM {cases} WHERE NOT starts_with(iso_code, 'OWID_')",
        "indicator_country_both_sexes": f"SELECT * FROM ({FLATTENED_FEED_SQL}) WHERE SpatialDimType = 'COUNTRY' AND Dim1 = 'SEX_BTSX'",
        "indicator_rename_select": INDICATOR_RENAME_SELECT_SQL,
        "vaccination_drop_source_columns": "SELECT " + ", ".join(c for c in vacc_cols if c not in VACCINATION_SOURCE_COLUMNS) + f" FROM {vacc}",
        "forward_fill_vaccination": "SELECT line_id, iso_code, date, "
        + ", ".join(f"last_value({c} IGNORE NULLS) OVER ({window}) AS {c}" for c in VACCINATION_CUMULATIVE_COLUMNS)
        + f" FROM {vacc} WHERE iso_code IS NOT NULL",
        "first_population_per_year": _with_silver(
            "SELECT iso_code, year, location, arg_min(population, record_id) FILTER (WHERE population IS NOT NULL) AS population "
            "FROM silver_cases WHERE year IS NOT NULL AND location IS NOT NULL GROUP BY iso_code, year, location"
        ),
        "join_cases_life_expectancy": _with_silver(
            f"SELECT c.*, l.life_expectancy FROM ({CASES_YEARLY_BODY_SQL}) c JOIN ({LATEST_LIFE_EXPECTANCY_BODY_SQL}) l ON c.iso_code = l.iso_code"
        ),
        "join_vaccination_yearly": _with_silver(JOINED_BODY_SQL),
        "per_capita_rates": _with_silver(
            f"SELECT c.iso_code, c.year, c.location, c.total_deaths_year / nullif(c.population, 0) * 100000 AS death_rate_per_100k, "
            f"v.max_people_vaccinated / nullif(c.population, 0) * 100 AS vaccination_rate FROM ({CASES_YEARLY_BODY_SQL}) c "
            f"LEFT JOIN ({VACCINATION_YEARLY_BODY_SQL}) v ON c.iso_code = v.iso_code AND c.year = v.year"
        ),
        "null_counts_per_column": nulls(cases, CASE_REPORTS, case_cols) + " UNION ALL " + nulls(vacc, VACCINATION_REPORTS, vacc_cols),
        "duplicate_key_counts": " UNION ALL ".join([
            dups(cases, ["iso_code", "date"], "cases"),
            dups(renamed, ["iso_code", "year"], "life_expectancy"),
            dups(vacc, ["iso_code", "date"], "vaccination"),
        ]),
    }


ROW_LEVEL_SQL = _reference_sql()


# Extraction, exports and refresh ------------------------------------------------------
#
# These jobs write.  Without an explicit output location they write under a
# new folder of the session's work folder (spark.checkpoint.dir).


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or fresh_dir(spark, label)


def read_vaccination_optional(spark: SparkSession, root: str) -> DataFrame:
    """Vaccination lines typed as in read_vaccination_csv; zero rows and a logged error if absent."""
    return sources.read_vaccination_optional(spark, table_path(root, VACCINATION_REPORTS))


def land_indicator_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one row per record of each successful feed response as the raw landing table."""
    out = _out(spark, out, "indicator-landing")
    return extract.land_indicator_feed(read_indicator_feed(spark, root), f"{out}/records", f"{out}/failures")


def extract_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows yielded by each raw source, landing the feed on the way."""
    out = _out(spark, out, "extract")
    return extract.extract_sources(
        spark,
        table_path(root, CASE_REPORTS),
        table_path(root, VACCINATION_REPORTS),
        table_path(root, INDICATOR_FEED),
        f"{out}/indicator_records",
        f"{out}/indicator_failures",
    )


def export_gold_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write gold as a CSV folder in key order; return it read back with each row's position in the files."""
    out = _out(spark, out, "gold-csv")
    write_csv(gold_country_year(spark, root).orderBy(*GOLD_KEY), out)
    work_dir(spark)
    return with_position(read_written_order(spark, out, GOLD), [PLACE]).drop(PLACE)


def export_gold_csv_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish gold as CSV with one subfolder per year, in place of the earlier export; return it read back."""
    out = _out(spark, out, "gold-csv-by-year")
    rows = gold_country_year(spark, root).hint("rebalance", F.col("year"))
    path = write_published(rows, out, "csv", ["year"], **CSV_OPTIONS)
    return read_csv(spark, path, GOLD).select(*GOLD.fieldNames())


def export_silver_cases_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write silver cases as a CSV folder; return it read back with the silver types."""
    out = _out(spark, out, "silver-cases-csv")
    write_csv(silver_cases(spark, root), out)
    return read_csv(spark, out, SILVER_CASES)


def row_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows read, removed per step and written by the three silver jobs, counted as they write."""
    return refresh.row_audit(spark, root, _out(spark, out, "silver-audit"))


def full_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild silver, quality metrics and report, and gold; return the published gold rows."""
    return refresh.full_refresh(spark, root, _out(spark, out, "full-refresh"))


# Batch merges ----------------------------------------------------------------------------


PUBLICATION_MONTH = "publication_month"
LINE_BATCH = "line_batch"


def stage_by_month(spark: SparkSession, reports: DataFrame, folder: str) -> DataFrame:
    """Write reports once, partitioned by UTC publication month ('yyyy-MM'), and read them back.

    Each monthly batch then reads only its own partition instead of
    scanning the whole input once per month, and the staged copy cuts the
    lineage, so a lost executor reruns a batch from it.
    """
    reports.withColumn(PUBLICATION_MONTH, F.date_format(F.to_utc_timestamp("published_at", F.current_timezone()), "yyyy-MM")).write.partitionBy(
        PUBLICATION_MONTH
    ).parquet(folder)
    return spark.read.schema(T.StructType([*reports.schema.fields, T.StructField(PUBLICATION_MONTH, T.StringType())])).parquet(folder)


def publication_months(staged: DataFrame) -> list[str]:
    """The publication months present, in order; one value per month of the span, so a few dozen."""
    months = staged.select(PUBLICATION_MONTH).distinct().orderBy(PUBLICATION_MONTH)
    return [row[PUBLICATION_MONTH] for row in months.collect()]


def month_batch(staged: DataFrame, month: str) -> DataFrame:
    """The reports published in `month`; a partition filter, so only that folder is read."""
    return staged.filter(F.col(PUBLICATION_MONTH) == F.lit(month)).drop(PUBLICATION_MONTH)


def merge_case_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert case reports month by month of publication into the silver cases table under `out`, empty at first."""
    base = _out(spark, out, "merged-cases")
    location, batches = f"{base}/silver_cases", fresh_dir(spark, "case-batches")
    staged = stage_by_month(spark, read_case_reports(spark, root), batches)
    for month in publication_months(staged):
        incremental.upsert_case_batch(spark, location, month_batch(staged, month))
    remove_own(spark, batches)
    return incremental.read_silver_cases(spark, location)


def line_id_batches(lines: DataFrame, batches: int = 10) -> list[tuple[int | None, int | None]]:
    """(low, high] line_id ranges holding near-equal numbers of lines.

    Bounds are approximate quantiles of line_id (one small aggregate), so
    nothing but the bounds reaches the driver.
    """
    probs = [i / batches for i in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("line_id", probs, 100000).alias("b")).first()["b"] or []
    edges = [None, *bounds, None]
    return list(zip(edges[:-1], edges[1:]))


def _in_range(low, high):
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col("line_id") > F.lit(low))
    if high is not None:
        cond = cond & (F.col("line_id") <= F.lit(high))
    return cond


def stage_by_line_range(spark: SparkSession, lines: DataFrame, ranges, folder: str) -> DataFrame:
    """Write lines once, partitioned by the index of their line_id range, and read them back."""
    index = F.lit(None).cast("int")
    for i, (low, high) in reversed(list(enumerate(ranges))):
        index = F.when(_in_range(low, high), F.lit(i)).otherwise(index)
    lines.withColumn(LINE_BATCH, index).write.partitionBy(LINE_BATCH).parquet(folder)
    return spark.read.schema(T.StructType([*lines.schema.fields, T.StructField(LINE_BATCH, T.IntegerType())])).parquet(folder)


def merge_vaccination_batches(spark: SparkSession, root: str, out: str | None = None, batches: int = 10) -> DataFrame:
    """Merge vaccination lines in consecutive line_id ranges into the silver table under `out`, empty at first."""
    base = _out(spark, out, "merged-vaccination")
    lines = read_vaccination_csv(spark, root)
    ranges = line_id_batches(lines, batches)
    staged_path = fresh_dir(spark, "line-batches")
    staged = stage_by_line_range(spark, lines, ranges, staged_path)
    for i in range(len(ranges)):
        batch = staged.filter(F.col(LINE_BATCH) == F.lit(i)).drop(LINE_BATCH)
        incremental.merge_vaccination_batch(spark, f"{base}/vaccination_lines", f"{base}/silver_vaccination", batch)
    remove_own(spark, staged_path)
    return incremental.read_silver_vaccination(spark, f"{base}/silver_vaccination")


def incremental_gold_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge case batches by publication month, replacing the gold rows of changed country-years."""
    base = _out(spark, out, "incremental-gold")
    inputs = fresh_dir(spark, "gold-inputs")
    latest_path, vaccination_path = f"{inputs}/latest_life_expectancy", f"{inputs}/vaccination_yearly"
    latest_life_expectancy(spark, root).write.parquet(latest_path)
    vaccination_yearly(spark, root).write.parquet(vaccination_path)
    latest, vaccination = spark.read.parquet(latest_path), spark.read.parquet(vaccination_path)
    staged = stage_by_month(spark, read_case_reports(spark, root), f"{inputs}/case_batches")
    for month in publication_months(staged):
        changed_path = fresh_dir(spark, "cases-changed")
        changed = incremental.upsert_case_batch(spark, f"{base}/silver_cases", month_batch(staged, month), changed_path)
        incremental.refresh_gold_pairs(spark, f"{base}/gold", f"{base}/silver_cases", changed, latest, vaccination)
        remove_own(spark, changed_path)
    remove_own(spark, inputs)
    return incremental.read_gold(spark, f"{base}/gold")
