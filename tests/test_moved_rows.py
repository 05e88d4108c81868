"""Merges and file readers move wide rows no more often than they must."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from panelworks.functions import parse_date_strict, parse_double_strict
from panelworks.sources import flatten_feed_records, spread_responses
from panelworks.sources.csv_files import read_csv_in_order


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Plans as they are for tables too large to be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_lines_are_not_moved_to_join_small_tables(spark, scratch, no_automatic_broadcast):
    spark.createDataFrame([("a", "b\nc"), ("d", "e")], "x string, y string").write.csv(scratch + "/csv", header=True)
    rows = read_csv_in_order(spark, scratch + "/csv")
    assert "SortMergeJoin" not in _plan(rows)
    assert sorted((r["x"], r["y"]) for r in rows.collect()) == [("a", "b\nc"), ("d", "e")]


def test_texts_are_parsed_once(spark):
    texts = spark.createDataFrame([("1.5", "2021-03-01"), (None, None)], "n string, d string")
    parsed = texts.select(parse_double_strict("n").alias("n"), parse_date_strict("d").alias("d"))
    assert [tuple(r) for r in parsed.collect()] == [(1.5, date(2021, 3, 1)), (None, None)]
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1
    assert plan.count("try_to_date") == 1


def test_responses_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    # Made-up responses with one record each, long enough not to be gathered in one task again.
    long_text = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.sha2(F.concat_ws("-", F.col("id"), i), 256)))
    bodies = F.concat(F.lit('{"value": [{"Id": '), F.col("id"), F.lit(', "Comments": "'), long_text, F.lit('"}]}'))
    feed = spark.range(64, numPartitions=1).select(F.col("id").alias("response_id"), F.lit(200).alias("http_status"), bodies.alias("body"))
    feed.write.parquet(f"{scratch}/feed")
    records = flatten_feed_records(spread_responses(spark.read.parquet(f"{scratch}/feed")))
    rows = records.select("Id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["Id"] for r in rows) == list(range(64))
    assert len({r["task"] for r in rows}) > 1
