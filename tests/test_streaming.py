"""Stream jobs: raw rows arrive as files in several runs from one checkpoint.

The tests land the odd tables in two parts (later-published, larger line ids
and later fetches in the second part), run the stream after each part, and
compare the maintained tables with their batch reference SQL.  The second
run resumes from the progress the first one saved.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelworks.plans import gold, quality
from panelworks.sources.tables import read_table
from panelworks.streaming import StreamTables, run_cases_stream, run_indicator_stream, run_vaccination_stream
from panelworks.streaming.jobs import read_landed_records
from panelworks.sources import indicator
from tests.reference import assert_matches_sql


def _land_halves(spark, root, table, column, source):
    df = read_table(spark, root, table)
    middle = df.agg(F.percentile_approx(F.col(column).cast("double"), 0.5).alias("m")).first()["m"]
    first = F.col(column).cast("double") <= F.lit(middle)
    return [lambda: df.filter(first).write.mode("append").parquet(source),
            lambda: df.filter(~first).write.mode("append").parquet(source)]


def test_indicator_stream_lands_records_and_metrics(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    tables = StreamTables(f"{scratch}/tables")
    sources = {t: f"{scratch}/source/{t}" for t in ("case_reports", "vaccination_reports", "indicator_feed")}
    read_table(spark, root, "case_reports").write.parquet(sources["case_reports"])
    read_table(spark, root, "vaccination_reports").write.parquet(sources["vaccination_reports"])
    run_cases_stream(spark, sources["case_reports"], tables, metrics=True)
    run_vaccination_stream(spark, sources["vaccination_reports"], tables, metrics=True)
    for land in _land_halves(spark, root, "indicator_feed", "fetched_at", sources["indicator_feed"]):
        land()
        run_indicator_stream(spark, sources["indicator_feed"], tables, metrics=True, max_files_per_trigger=None)
    assert_matches_sql(read_landed_records(spark, tables), root, indicator.FLATTENED_FEED_SQL)
    assert_matches_sql(spark.read.parquet(tables.quality_metrics), root, quality.QUALITY_METRICS_SQL)
