"""File-stream jobs for the three raw sources.

`run_*_stream` starts a stream over a folder of raw Parquet files, applies
each micro-batch to the tables named in a `StreamTables`, and by default
processes what is available and stops (`availableNow`), which is how a
scheduled incremental run works.  With `available_now=False` it keeps
running and the caller owns the returned query.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelworks.plans import gold, incremental, quality
from panelworks.schemas import CASE_REPORTS_RAW, INDICATOR_FEED, VACCINATION_REPORTS_TEXT
from panelworks.session import fresh_dir
from panelworks.sinks.files import path_exists, remove_own, replace_rows
from panelworks.sources import (
    feed_failures,
    flatten_feed_records,
    normalize_case_reports,
    normalize_vaccination_text,
    spread_responses,
)

log = logging.getLogger(__name__)

# Micro-batches of different streams run on different driver threads; table
# replacement and the metrics that read the replaced tables take turns.
_TABLE_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTables:
    """Locations of the tables the streams maintain, all under one root."""

    root: str

    @property
    def silver_cases(self) -> str:
        return f"{self.root}/silver_cases"

    @property
    def silver_vaccination(self) -> str:
        return f"{self.root}/silver_vaccination"

    @property
    def vaccination_lines(self) -> str:
        return f"{self.root}/vaccination_lines"

    @property
    def silver_life_expectancy(self) -> str:
        return f"{self.root}/silver_life_expectancy"

    @property
    def cases_yearly(self) -> str:
        return f"{self.root}/cases_yearly"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold_country_year"

    @property
    def indicator_landing(self) -> str:
        return f"{self.root}/indicator_landing"

    @property
    def indicator_failures(self) -> str:
        return f"{self.root}/indicator_failures"

    @property
    def quality_metrics(self) -> str:
        return f"{self.root}/quality_metrics"

    def metric_section(self, source: str) -> str:
        return f"{self.root}/_metric_sections/{source}"

    def area_set(self, source: str) -> str:
        return f"{self.root}/_area_sets/{source}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_progress/{stream}"


def _start(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    handler,
    max_files_per_trigger: int | None,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_silver(spark: SparkSession, tables: StreamTables, source: str) -> DataFrame:
    readers = {
        "cases": (incremental.read_silver_cases, tables.silver_cases),
        "life_expectancy": (incremental.read_silver_life_expectancy, tables.silver_life_expectancy),
        "vaccination": (incremental.read_silver_vaccination, tables.silver_vaccination),
    }
    read, location = readers[source]
    return read(spark, location)


def _store_section(spark: SparkSession, tables: StreamTables, source: str) -> None:
    """Profile one source's silver table: store its metric rows and its set of areas."""
    silver_table = _read_silver(spark, tables, source)
    replace_rows(quality.section_metrics(source, silver_table), tables.metric_section(source))
    replace_rows(quality.area_set(silver_table), tables.area_set(source))


def refresh_quality_metrics(spark: SparkSession, tables: StreamTables, changed: str) -> None:
    """Bring the 28 metrics up to date after `changed` ('cases', 'life_expectancy' or
    'vaccination') received a batch.

    Only the changed source's silver table is profiled again; the other
    sections and area sets are read as stored (profiled once if missing).
    Coverage comes from the three area sets, one row per area, not from the
    silver tables.
    """
    for source in quality.SOURCES:
        if source == changed or not path_exists(spark, tables.metric_section(source)):
            _store_section(spark, tables, source)
    sections = [spark.read.parquet(tables.metric_section(source)) for source in quality.SOURCES]
    coverage = quality.coverage_metrics({s: spark.read.parquet(tables.area_set(s)) for s in quality.SOURCES})
    metrics = sections[0]
    for part in [*sections[1:], coverage]:
        metrics = metrics.unionByName(part)
    replace_rows(metrics, tables.quality_metrics)


def run_cases_stream(
    spark: SparkSession,
    source: str,
    tables: StreamTables,
    yearly: bool = False,
    gold_inputs: tuple[DataFrame, DataFrame] | None = None,
    metrics: bool = False,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain silver cases (and optionally yearly totals, gold and metrics) from case reports.

    `gold_inputs` is (latest life expectancy, yearly vaccination), held
    fixed while cases stream in; given, the gold rows of every country-year
    a batch changes are recomputed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _TABLE_LOCK:
            derived = yearly or gold_inputs is not None
            changed_path = fresh_dir(spark, f"cases-changed-{batch_id}") if derived else None
            changed = incremental.upsert_case_batch(spark, tables.silver_cases, normalize_case_reports(batch), changed_path)
            if yearly:
                incremental.refresh_cases_yearly_pairs(spark, tables.cases_yearly, tables.silver_cases, changed)
            if gold_inputs is not None:
                latest, vaccination = gold_inputs
                incremental.refresh_gold_pairs(spark, tables.gold, tables.silver_cases, changed, latest, vaccination)
            if changed_path is not None:
                remove_own(spark, changed_path)
            if metrics:
                refresh_quality_metrics(spark, tables, "cases")

    return _start(spark, source, CASE_REPORTS_RAW, tables.checkpoint("cases"), handle,
                  max_files_per_trigger, available_now, "case_reports")


def run_vaccination_stream(
    spark: SparkSession,
    source: str,
    tables: StreamTables,
    metrics: bool = False,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain silver vaccination from vaccination text lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _TABLE_LOCK:
            incremental.merge_vaccination_batch(
                spark, tables.vaccination_lines, tables.silver_vaccination, normalize_vaccination_text(batch)
            )
            if metrics:
                refresh_quality_metrics(spark, tables, "vaccination")

    return _start(spark, source, VACCINATION_REPORTS_TEXT, tables.checkpoint("vaccination"), handle,
                  max_files_per_trigger, available_now, "vaccination_reports")


def _log_failure_rows(rows) -> None:
    logger = logging.getLogger("panelworks.feed")
    for row in rows:
        logger.error("feed response %s failed (http_status=%s, reason=%s)", row["response_id"], row["http_status"], row["reason"])


def run_indicator_stream(
    spark: SparkSession,
    source: str,
    tables: StreamTables,
    silver: bool = False,
    metrics: bool = False,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Land feed responses as records, one folder per micro-batch, and report failures.

    A micro-batch writes its records to `batch=<id>` of the landing table,
    replacing that folder, so a replayed batch lands its records once.
    With `silver`, the landed records are also merged into silver life
    expectancy.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread_responses(batch).persist()
        flatten_feed_records(batch).write.mode("overwrite").parquet(f"{tables.indicator_landing}/batch={batch_id}")
        failures_path = f"{tables.indicator_failures}/batch={batch_id}"
        feed_failures(batch).write.mode("overwrite").parquet(failures_path)
        spark.read.parquet(failures_path).foreachPartition(_log_failure_rows)
        batch.unpersist()
        if silver or metrics:
            with _TABLE_LOCK:
                landed = spark.read.parquet(f"{tables.indicator_landing}/batch={batch_id}")
                incremental.upsert_life_expectancy_batch(spark, tables.silver_life_expectancy, landed)
                if metrics:
                    refresh_quality_metrics(spark, tables, "life_expectancy")

    return _start(spark, source, INDICATOR_FEED, tables.checkpoint("indicator"), handle,
                  max_files_per_trigger, available_now, "indicator_feed")


def read_landed_records(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Every landed record, without the batch column."""
    df = spark.read.parquet(tables.indicator_landing)
    return df.drop("batch")


def fixed_gold_inputs(spark: SparkSession, silver_life_expectancy: DataFrame, silver_vaccination: DataFrame, root: str):
    """Latest life expectancy and yearly vaccination, written once and read back for the stream's lifetime."""
    latest_path, vaccination_path = f"{root}/latest_life_expectancy", f"{root}/vaccination_yearly"
    gold.latest_life_expectancy(silver_life_expectancy).write.mode("overwrite").parquet(latest_path)
    gold.vaccination_yearly(silver_vaccination).write.mode("overwrite").parquet(vaccination_path)
    return spark.read.parquet(latest_path), spark.read.parquet(vaccination_path)
