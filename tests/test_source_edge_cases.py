"""Readers and cleaning steps on small made-up inputs with missing columns, bad text and odd bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from panelworks.operators import drop_if_present, filter_equals_if_present, rename_if_present, select_if_present
from panelworks.plans import silver
from panelworks.schemas import CASE_REPORTS_RAW, INDICATOR_FEED, VACCINATION_REPORTS_TEXT
from panelworks.sources import feed_failures, flatten_feed_records, normalize_case_reports, normalize_vaccination_text
from panelworks.sources.vaccination import read_vaccination_optional

FETCHED = dt.datetime(2021, 1, 1)


def _feed(spark, bodies):
    rows = [(i, "WHOSIS_000001", "file:feed", FETCHED, status, "application/json", body)
            for i, (status, body) in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, INDICATOR_FEED)


def test_feed_bodies_that_yield_no_records(spark):
    # Made-up responses: malformed JSON, no value member, value not an array, an empty array, a 500.
    feed = _feed(spark, [
        (200, "{not json"),
        (200, json.dumps({"other": []})),
        (200, json.dumps({"value": {"a": 1}})),
        (200, json.dumps({"value": []})),
        (500, json.dumps({"value": [{"Id": 1}]})),
        (200, json.dumps({"value": [{"Id": 7, "SpatialDim": "AAA", "TimeDim": 2020, "Extra": "x"}]})),
    ])
    records = flatten_feed_records(feed).collect()
    assert [(r["response_id"], r["item_index"], r["Id"], r["SpatialDim"], r["TimeDim"]) for r in records] == [
        (6, 0, 7, "AAA", 2020)
    ]
    reasons = {r["response_id"]: r["reason"] for r in feed_failures(feed).collect()}
    assert reasons == {1: "malformed_body", 2: "missing_value", 3: "missing_value", 5: "http_status"}


def test_indicator_filters_skip_absent_columns(spark):
    df = spark.createDataFrame([("AAA", 2020, 70.0)], "SpatialDim string, TimeDim int, NumericValue double")
    kept = filter_equals_if_present(df, {"SpatialDimType": "COUNTRY", "Dim1": "SEX_BTSX"})
    assert kept.count() == 1
    renamed = rename_if_present(kept, {"SpatialDim": "iso_code", "TimeDim": "year", "Missing": "x"})
    assert select_if_present(renamed, ["iso_code", "absent", "year"]).columns == ["iso_code", "year"]
    assert drop_if_present(renamed, ["NumericValue", "absent"]).columns == ["iso_code", "year"]


def test_indicator_filter_treats_null_as_failing(spark):
    df = spark.createDataFrame([("COUNTRY", None), ("COUNTRY", "SEX_BTSX")], "SpatialDimType string, Dim1 string")
    assert filter_equals_if_present(df, {"SpatialDimType": "COUNTRY", "Dim1": "SEX_BTSX"}).count() == 1


def _case_rows(spark, dates):
    rows = []
    for i, d in enumerate(dates, start=1):
        row = {f.name: None for f in CASE_REPORTS_RAW.fields}
        row.update(record_id=i, iso_code="AAA", location="Aland", date=d, published_at=FETCHED)
        rows.append(row)
    return spark.createDataFrame(rows, CASE_REPORTS_RAW)


def test_null_date_stays_null(spark):
    out = normalize_case_reports(_case_rows(spark, ["2021-01-02", None])).orderBy("record_id").collect()
    assert [r["date"] for r in out] == [dt.date(2021, 1, 2), None]


def test_invalid_date_fails_the_job(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        normalize_case_reports(_case_rows(spark, ["2021-13-45"])).collect()


def test_vaccination_null_iso_code_and_vaccines(spark):
    rows = []
    # Made-up lines: a null area, a null vaccines text, a missing-value token in a count.
    for i, (iso, vaccines, total) in enumerate([(None, "V1", "5"), ("AAA", None, "N/A"), ("AAA", "V1,V2", "7")], 1):
        row = {f.name: None for f in VACCINATION_REPORTS_TEXT.fields}
        row.update(line_id=i, country="Aland", iso_code=iso, date=f"2021-01-0{i}", vaccines=vaccines,
                   total_vaccinations=total)
        rows.append(row)
    typed = normalize_vaccination_text(spark.createDataFrame(rows, VACCINATION_REPORTS_TEXT))
    assert [r["total_vaccinations"] for r in typed.orderBy("line_id").collect()] == [5.0, None, 7.0]
    out = {r["line_id"]: r for r in silver.silver_vaccination(typed).collect()}
    assert 1 not in out
    assert out[2]["num_vaccine_types"] is None
    assert out[3]["num_vaccine_types"] == 2


def test_missing_vaccination_source_gives_empty_result(spark, scratch):
    df = read_vaccination_optional(spark, f"{scratch}/absent.parquet")
    assert df.count() == 0


def test_header_only_csv_reads_as_no_rows(spark, scratch):
    path = f"{scratch}/header_only.csv"
    with open(path, "w") as f:
        f.write(",".join(VACCINATION_REPORTS_TEXT.fieldNames()) + "\n")
    df = read_vaccination_optional(spark, path, fmt="csv")
    assert df.count() == 0
