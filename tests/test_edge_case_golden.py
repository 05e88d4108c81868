"""A hand-worked edge-case fixture: gold rows and quality metrics checked value by value.

All rows below are made up for the test.  They exercise, among others: a
repeated area-day where the first report wins, a population taken from the
first report that has one (not the earliest date), a report without a
location (kept in silver, left out of gold), a zero population (no death
rate), a literal 'OWID_' prefix ('OWIDX' stays), cumulative vaccination
counts filled from a duplicate line that is then dropped and carried over a
year boundary, a vaccine list with a trailing comma (two items), and a null
life-expectancy value skipped for the latest one.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from panelworks import jobs
from panelworks.schemas import CASE_REPORTS_RAW, INDICATOR_FEED, VACCINATION_REPORTS_TEXT

NAN = float("nan")
PUBLISHED = dt.datetime(2021, 2, 1, 12, 0, 0)

# iso_code, location, date, total_cases, new_cases, total_deaths, new_deaths, stringency_index, population
CASES = [
    ("AAA", "Aland", "2020-12-31", 10, 10, 1, 1, 40.5, None),
    ("AAA", "Aland", "2020-12-31", 99, 99, 9, 9, 99, 9999),
    ("AAA", "Aland", "2020-12-30", None, None, None, None, None, 1000),
    ("AAA", "Aland", "2020-12-29", 5, 5, 1, 1, 20, 2000),
    ("AAA", "Aland", "2021-01-01", 30, 20, 4, 3, 60, 1000),
    ("AAA", None, "2021-01-02", 37, 7, 4, 0, 70, 1000),
    ("BBB", "Bland", "2021-01-01", 5, 5, 0, 0, None, 500),
    ("BBB", "Bland", "2021-01-02", 0, -5, 1, 1, None, 500),
    ("CCC", "Cland", "2021-01-01", None, None, None, None, 10, 200),
    ("EEE", "Eland", "2021-01-01", 4, 4, 2, 2, NAN, 0),
    ("OWIDX", "Xland", "2021-01-01", 1, 1, 0, 0, 5, 100),
    ("OWID_WRL", "World", "2021-01-01", 50, 50, 5, 5, None, 9000),
    (None, "Nowhere", "2021-01-01", 1, 1, 0, 0, None, 10),
]

# SpatialDimType, SpatialDim, TimeDim, Dim1, NumericValue
INDICATOR = [
    ("COUNTRY", "AAA", 2021, "SEX_BTSX", None),
    ("COUNTRY", "AAA", 2020, "SEX_MLE", 60),
    ("COUNTRY", "AAA", 2020, "SEX_BTSX", 71.5),
    ("COUNTRY", "AAA", 2020, "SEX_BTSX", 88),
    ("COUNTRY", "AAA", 2019, "SEX_BTSX", 100),
    ("COUNTRY", "BBB", 2021, "SEX_BTSX", 29.5),
    ("COUNTRY", "DDD", 2021, "SEX_BTSX", 101),
    ("COUNTRY", "EEE", 2021, "SEX_BTSX", 30),
    ("COUNTRY", None, 2021, "SEX_BTSX", 50),
    ("REGION", "EUR", 2021, "SEX_BTSX", 78),
]

# iso_code, date, total_vaccinations, people_vaccinated, people_fully_vaccinated,
# daily_vaccinations_raw, daily_vaccinations, vaccines (text as landed; "" is missing)
VACCINATION = [
    ("AAA", "2021-01-01", "", "", "", "", "30", "V1, V2, V3"),
    ("AAA", "2020-12-30", "", "", "", "", "", "V1"),
    ("AAA", "2020-12-31", "100", "80", "20", "100", "50", "V1, V2"),
    ("AAA", "2020-12-31", "300", "250", "50", "300", "70", "V1"),
    ("CCC", "2021-01-01", "10", "10", "", "10", "10", "V1,"),
    ("OWID_ENG", "2021-01-01", "5", "5", "5", "5", "5", "V1"),
]

GOLD = [
    ("AAA", 2020, "Aland", 15, 2, 40.5, 1000, 71.5, 100, 80, 20, 50, 2, 200, 8),
    ("AAA", 2021, "Aland", 20, 3, 60, 1000, 71.5, 300, 250, 50, 30, 3, 300, 25),
    ("BBB", 2021, "Bland", 0, 1, None, 500, 29.5, None, None, None, None, None, 200, None),
    ("EEE", 2021, "Eland", 4, 2, None, 0, 30, None, None, None, None, None, None, None),
]

METRICS = {
    "cases": {"row_count": 10, "area_count": 5, "date_min": "2020-12-29", "date_max": "2021-01-02",
              "negative_new_cases": 1, "null_iso_code": 0, "duplicate_keys": 0, "zero_case_areas": 2},
    "life_expectancy": {"row_count": 6, "area_count": 4, "year_min": 2019, "year_max": 2021,
                        "null_iso_code": 0, "out_of_range": 2, "duplicate_keys": 0},
    "vaccination": {"row_count": 4, "area_count": 2, "date_min": "2020-12-30", "date_max": "2021-01-01",
                    "null_total_vaccinations": 1, "null_total_vaccinations_pct": 25.0, "duplicate_keys": 0,
                    "mean_max_vaccine_types": 2.5},
    "coverage": {"cases_and_life": 3, "all_three": 1, "cases_not_life": 2, "life_not_cases": 1,
                 "cases_not_vaccination": 3},
}


def _num(v):
    return None if v is None else float(v)


@pytest.fixture(scope="module")
def fixture_root(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("edge-case"))
    case_rows = []
    for i, (iso, loc, date, tc, nc, td, nd, si, pop) in enumerate(CASES, start=1):
        row = {f.name: None for f in CASE_REPORTS_RAW.fields}
        row.update(record_id=i, iso_code=iso, location=loc, date=date, total_cases=_num(tc), new_cases=_num(nc),
                   total_deaths=_num(td), new_deaths=_num(nd), stringency_index=_num(si), population=_num(pop),
                   published_at=PUBLISHED)
        case_rows.append(row)
    spark.createDataFrame(case_rows, CASE_REPORTS_RAW).write.parquet(f"{root}/case_reports.parquet")

    vacc_rows = []
    for i, (iso, date, tv, pv, pfv, dvr, dv, vaccines) in enumerate(VACCINATION, start=1):
        row = {f.name: None for f in VACCINATION_REPORTS_TEXT.fields}
        row.update(line_id=i, country=f"Country {iso}", iso_code=iso, date=date, total_vaccinations=tv,
                   people_vaccinated=pv, people_fully_vaccinated=pfv, daily_vaccinations_raw=dvr,
                   daily_vaccinations=dv, vaccines=vaccines, source_name="s")
        vacc_rows.append(row)
    spark.createDataFrame(vacc_rows, VACCINATION_REPORTS_TEXT).write.parquet(f"{root}/vaccination_reports.parquet")

    records = [
        {"Id": i, "IndicatorCode": "WHOSIS_000001", "SpatialDimType": t, "SpatialDim": area, "TimeDim": year,
         "Dim1": sex, "NumericValue": value}
        for i, (t, area, year, sex, value) in enumerate(INDICATOR, start=1)
    ]
    feed = [(1, "WHOSIS_000001", "file:feed", PUBLISHED, 200, "application/json", json.dumps({"value": records}))]
    spark.createDataFrame(feed, INDICATOR_FEED).write.parquet(f"{root}/indicator_feed.parquet")
    return root


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_gold_rows(spark, fixture_root):
    got = [tuple(r) for r in jobs.gold_country_year(spark, fixture_root).orderBy("iso_code", "year", "location").collect()]
    assert len(got) == len(GOLD)
    for g, w in zip(got, GOLD):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


def test_quality_metrics(spark, fixture_root):
    rows = jobs.quality_metrics(spark, fixture_root).collect()
    got = {(r["section"], r["metric"]): r["value_text"] if r["value_text"] is not None else r["value_num"] for r in rows}
    for section, metrics in METRICS.items():
        for metric, want in metrics.items():
            assert _same(got[(section, metric)], want), (section, metric, got[(section, metric)], want)


def test_silver_keeps_report_without_location(spark, fixture_root):
    silver = jobs.silver_cases(spark, fixture_root)
    assert silver.filter("iso_code = 'AAA' AND location IS NULL").count() == 1
    first = silver.filter("iso_code = 'AAA' AND date = DATE'2020-12-31'").collect()
    assert [r["record_id"] for r in first] == [1]
