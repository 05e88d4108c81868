"""Inputs that look valid to a lenient parser, exact CSV round trips, replayed batches, published tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelworks import jobs
from panelworks.functions import parse_double_strict
from panelworks.plans.refresh import read_published
from panelworks.plans.silver import silver_cases
from panelworks.sinks.files import read_csv, write_csv
from panelworks.sources.indicator import feed_failures


@pytest.mark.parametrize("text", ["1d", "12f", "0x1p3", "inf", "NAN", "1,5", "."])
def test_lenient_number_texts_fail(spark, text):
    with pytest.raises(Exception, match="invalid number text"):
        spark.createDataFrame([(text,)], "x string").select(parse_double_strict("x")).collect()


def test_number_texts(spark):
    rows = spark.createDataFrame([("1234.0",), ("-1e3",), (".5",), (None,)], "x string").select(parse_double_strict("x")).collect()
    assert [r[0] for r in rows] == [1234.0, -1000.0, 0.5, None]


def test_text_after_the_json_body_is_malformed(spark):
    # Bodies made up for the test.
    bodies = ['{"value":[]}', ' {"value":[]} \n', '{"value":[]}<html>', '{"value":[]},{}', '{"value":[', "[]"]
    feed = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id bigint, http_status int, body string")
    assert {r.response_id: r.reason for r in feed_failures(feed).collect()} == {
        2: "malformed_body", 3: "malformed_body", 4: "malformed_body", 5: "missing_value",
    }


def test_csv_round_trip_is_exact(spark, scratch):
    rows = [(1, "", "a\"b"), (2, None, "line\nbreak"), (3, " x ", "")]
    table = spark.createDataFrame(rows, "id int, a string, b string").withColumn("t", F.timestamp_seconds(F.lit(1698539400) + F.col("id") * 1800))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # the clock goes back within these rows
    try:
        write_csv(table, f"{scratch}/csv")
        back = read_csv(spark, f"{scratch}/csv", table.schema)
        columns = ["id", "a", "b", F.unix_seconds("t")]
        assert sorted(back.select(*columns).collect()) == sorted(table.select(*columns).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_published_tables_are_written(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    returned = jobs.publish_silver_cases(spark, root, scratch)
    assert returned.count() == read_published(spark, f"{scratch}/silver_cases").count() == jobs.silver_cases(spark, root).count()
    jobs.publish_quality_metrics(spark, root, scratch)
    assert read_published(spark, f"{scratch}/quality_report", fmt="text").count() == 36
