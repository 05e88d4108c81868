"""Full refresh: raw inputs to silver tables, quality metrics and report, and gold.

Every output is written as a new version of its location and published only
once Spark's committer has finished it (see `panelworks.sinks.files`), so a
reader sees the previous complete version or the new complete one.  A run
that stops part way leaves at most unpublished version folders behind;
readers never look at them, and rerunning the refresh publishes complete new
versions of every output, equal to what one uninterrupted run writes, since
every step is deterministic.

The report and gold are computed from the silver versions this run
published, read back, so all outputs describe the same silver data and the
silver work is not repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelworks.operators.audit import RowAudit
from panelworks.plans import gold, quality, silver
from panelworks.schemas import GOLD, QUALITY_METRICS, SILVER_CASES, SILVER_LIFE_EXPECTANCY, SILVER_VACCINATION
from panelworks.session import fresh_dir
from panelworks.sinks.files import read_published, remove_own, write_published
from panelworks.sources import flatten_feed_records, normalize_case_reports, normalize_vaccination_text
from panelworks.sources.cases import case_reports_from_text
from panelworks.sources.csv_files import PLACE, read_csv_in_order
from panelworks.sources.tables import read_table

log = logging.getLogger(__name__)

OUTPUTS = (
    "silver_cases", "silver_life_expectancy", "silver_vaccination",
    "quality_metrics", "quality_report", "gold_country_year",
)
REPORT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# Steps of each silver job's row audit: (step, count before, count after).
# A step's rows are the rows removed between the two points; read and
# written are the counts at those points.
AUDIT_STEPS = {
    "cases": (
        ("read", None, "read"),
        ("null_key_removed", "read", "after_null_key"),
        ("aggregate_removed", "after_null_key", "after_aggregate"),
        ("duplicate_removed", "after_aggregate", "written"),
        ("written", None, "written"),
    ),
    "vaccination": (
        ("read", None, "read"),
        ("null_key_removed", "read", "after_null_key"),
        ("aggregate_removed", "after_null_key", "after_aggregate"),
        ("duplicate_removed", "after_aggregate", "written"),
        ("written", None, "written"),
    ),
    "life_expectancy": (
        ("read", None, "read"),
        ("filter_removed", "read", "after_filter"),
        ("null_key_removed", "after_filter", "after_null_key"),
        ("duplicate_removed", "after_null_key", "written"),
        ("written", None, "written"),
    ),
}


def audit_rows(table: str, counts: dict[str, int]) -> list[tuple[str, str, int]]:
    """(table_name, step, rows) for one silver job, from its observed counts."""
    out = []
    for step, before, after in AUDIT_STEPS[table]:
        rows = counts[after] if before is None else counts[before] - counts[after]
        out.append((table, step, rows))
        log.info("%s: %s %d rows", table, step, rows)
        if step == "duplicate_removed" and rows > 0:
            log.warning("%s: %d duplicate rows removed", table, rows)
    return out


def _silver_plans(cases: DataFrame, feed: DataFrame, vaccination: DataFrame) -> tuple[dict[str, DataFrame], dict[str, RowAudit]]:
    """The three silver jobs over typed inputs, and the audit that each fills while it writes."""
    audits = {name: RowAudit(name) for name in AUDIT_STEPS}
    return {
        "cases": silver.silver_cases(cases, audits["cases"]),
        "life_expectancy": silver.silver_life_expectancy(flatten_feed_records(feed), audits["life_expectancy"]),
        "vaccination": silver.silver_vaccination(vaccination, audits["vaccination"]),
    }, audits


def write_silver(
    spark: SparkSession, raw_root: str, out_root: str, names: tuple[str, ...] = tuple(AUDIT_STEPS)
) -> tuple[dict[str, DataFrame], list[tuple]]:
    """Run the named silver jobs, each writing one published version.

    Rows are counted by observations on the jobs' own plans while they
    write, so no input is read twice for the audit.  Returns the published
    silver tables (read back) and the audit rows.
    """
    plans, audits = _silver_plans(
        normalize_case_reports(read_table(spark, raw_root, "case_reports")),
        read_table(spark, raw_root, "indicator_feed"),
        normalize_vaccination_text(read_table(spark, raw_root, "vaccination_reports")),
    )
    schemas = {"cases": SILVER_CASES, "life_expectancy": SILVER_LIFE_EXPECTANCY, "vaccination": SILVER_VACCINATION}
    tables, audit = {}, []
    for name in names:
        df, location = plans[name], f"{out_root}/silver_{name}"
        write_published(df, location)
        tables[name] = read_published(spark, location, schema=schemas[name])
        audit += audit_rows(name, audits[name].counts())
    return tables, audit


def write_quality(metrics: DataFrame, out_root: str) -> DataFrame:
    """Publish the quality metrics and the report rendered from them; returns the published metrics."""
    spark = metrics.sparkSession
    write_published(metrics, f"{out_root}/quality_metrics")
    published = read_published(spark, f"{out_root}/quality_metrics", schema=QUALITY_METRICS)
    lines = quality.report_lines(published).repartition(1).sortWithinPartitions("line_no").select("line")
    write_published(lines, f"{out_root}/quality_report", fmt="text")
    return published


def write_gold(table: DataFrame, out_root: str) -> DataFrame:
    """Publish the gold table and return it read back."""
    write_published(table, f"{out_root}/gold_country_year")
    return read_published(table.sparkSession, f"{out_root}/gold_country_year", schema=GOLD)


def full_refresh(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    after_output: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild every output under `out_root` from the raw tables under `raw_root`.

    Outputs (each a published location under `out_root`): silver_cases,
    silver_life_expectancy, silver_vaccination, quality_metrics,
    quality_report (text, one line per row) and gold_country_year.  Inputs
    are only read.  `after_output`, if given, is called with each output's
    name once it is published.  Returns the published gold rows.
    """
    done = after_output or (lambda name: None)
    tables, _ = write_silver(spark, raw_root, out_root)
    for name in ("silver_cases", "silver_life_expectancy", "silver_vaccination"):
        done(name)
    metrics = quality.quality_metrics(tables["cases"], tables["life_expectancy"], tables["vaccination"])
    write_quality(metrics, out_root)
    done("quality_metrics")
    done("quality_report")
    table = write_gold(gold.gold_country_year(tables["cases"], tables["life_expectancy"], tables["vaccination"]), out_root)
    done("gold_country_year")
    return table


def refresh_from_files(spark: SparkSession, cases_path: str, vaccination_path: str, feed: DataFrame, out_root: str) -> DataFrame:
    """The full refresh from the publishers' own CSV files, which have no line numbers or publication times.

    A row's place in its file decides which report of a day comes first.
    Such places mean nothing outside the run, so the silver tables are
    published without them; quality figures and gold are computed from a
    copy that still has them.  Returns the published gold rows.
    """
    plans, audits = _silver_plans(
        case_reports_from_text(read_csv_in_order(spark, cases_path), PLACE),
        feed,
        normalize_vaccination_text(read_csv_in_order(spark, vaccination_path).withColumnRenamed(PLACE, "line_id")),
    )
    placed, tables = fresh_dir(spark, "placed-silver"), {}
    for name, plan in plans.items():
        plan.write.parquet(f"{placed}/{name}")
        audit_rows(name, audits[name].counts())
        tables[name] = spark.read.parquet(f"{placed}/{name}")
        write_published(tables[name].drop("record_id", "line_id", "published_at"), f"{out_root}/silver_{name}")
    write_quality(quality.quality_metrics(tables["cases"], tables["life_expectancy"], tables["vaccination"]), out_root)
    table = write_gold(gold.gold_country_year(tables["cases"], tables["life_expectancy"], tables["vaccination"]), out_root)
    remove_own(spark, placed)
    return table


def read_outputs(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The published version of every refresh output."""
    schemas = {
        "silver_cases": SILVER_CASES, "silver_life_expectancy": SILVER_LIFE_EXPECTANCY,
        "silver_vaccination": SILVER_VACCINATION, "quality_metrics": QUALITY_METRICS, "gold_country_year": GOLD,
    }
    out = {name: read_published(spark, f"{out_root}/{name}", schema=schema) for name, schema in schemas.items()}
    out["quality_report"] = read_published(spark, f"{out_root}/quality_report", fmt="text")
    return out


def row_audit(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Rows read, removed at each step and written by the three silver jobs."""
    _, audit = write_silver(spark, raw_root, out_root)
    return spark.createDataFrame(audit, "table_name string, step string, rows bigint")
