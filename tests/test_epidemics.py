"""Snapshots, nowcast, incidence, waves, the fit within areas, and recovered codes.

Jobs that SQL can state are compared with it; the rest with numpy or a search over all pairs.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks import jobs
from panelworks.plans import history, incidence
from panelworks.plans.forecast import forecast_weekly_cases
from panelworks.plans.area_names import compared_name, compared_pairs, recover_area_codes
from panelworks.plans.within_areas import TERMS, fit_within_areas
from tests.reference import duckdb_rows, normalized

SQL = {
    "gold_as_known": (jobs.gold_as_known, history.GOLD_AS_KNOWN_SQL),
    "nowcast_recent_days": (jobs.nowcast_recent_days, history.NOWCAST_SQL),
    "daily_incidence": (jobs.daily_incidence, incidence.DAILY_INCIDENCE_SQL),
    "reproduction_number": (jobs.reproduction_number, incidence.REPRODUCTION_NUMBER_SQL),
    "epidemic_waves": (jobs.epidemic_waves, incidence.EPIDEMIC_WAVES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = SQL[name]
    root = os.path.join(data_root, folder)
    found = job(spark, root)
    columns, want = duckdb_rows(root, sql)
    got = normalized(found.collect())
    assert found.columns == columns and len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert [x if not isinstance(x, float) else pytest.approx(x, rel=1e-9, abs=2e-6) for x in b] == list(a)


def test_last_snapshot_is_gold(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    known = jobs.gold_as_known(spark, root)
    last = known.agg({"as_of": "max"}).first()[0]
    assert normalized(known.where(known.as_of == last).drop("as_of").collect()) == normalized(jobs.gold_country_year(spark, root).collect())


def test_incidence_keeps_the_reported_sum(spark, data_root):
    for r in jobs.daily_incidence(spark, os.path.join(data_root, "odd")).groupBy("iso_code").agg(
        {"reported_cases": "sum", "cases": "sum"}
    ).collect():
        assert r["sum(cases)"] == pytest.approx(max(0.0, r["sum(reported_cases)"]))


def test_an_empty_source_gives_no_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    reports, life, shots = jobs.read_case_reports(spark, root).limit(0), jobs.silver_life_expectancy(spark, root), jobs.silver_vaccination(spark, root)
    assert history.gold_as_known(reports, life, shots).count() == history.nowcast_recent_days(reports).count() == 0
    cases = jobs.silver_cases(spark, root).limit(0)
    assert incidence.epidemic_waves(incidence.daily_incidence(cases), cases).count() == 0


def least_squares(rows):
    """Coefficients and standard errors with a column for every area and year."""
    areas, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[*r[2:4], *(r[0] == a for a in areas), *(r[1] == y for y in years)] for r in rows], float)
    target = np.array([r[4] for r in rows])
    weights, _, rank, _ = np.linalg.lstsq(design, target, rcond=None)
    variance = ((target - design @ weights) ** 2).sum() / (len(rows) - rank)
    return weights[:2], np.sqrt(variance * np.diag(np.linalg.pinv(design.T @ design))[:2])


def test_fit_within_areas_matches_dummy_variables(spark):
    rng = random.Random(8)
    rows = [
        (f"a{i}", year, rng.gauss(50, 20), rng.gauss(60, 9), rng.gauss(100, 30) + 40 * i)
        for i in range(40) for year in range(2020, 2025) if rng.random() < 0.7
    ]
    schema = "iso_code string, year int, vaccination_rate double, max_stringency_index double, death_rate_per_100k double"
    table = spark.createDataFrame([*rows, ("a1", 2030, None, 1.0, 1.0)], schema)
    found = {r.term: r for r in fit_within_areas(table).collect()}
    weights, errors = least_squares(rows)
    for term, weight, error in zip(TERMS, weights, errors):
        assert found[term].coefficient == pytest.approx(weight, rel=1e-8)
        assert found[term].standard_error == pytest.approx(error, rel=1e-8)
        assert (found[term].observations, found[term].areas) == (len(rows), len({r[0] for r in rows}))
    shifted = spark.createDataFrame([(*r[:4], r[4] + 1000 * (r[0] == "a3")) for r in rows], schema)
    assert [r.coefficient for r in fit_within_areas(shifted).collect()] == pytest.approx([found[t].coefficient for t in TERMS])
    undetermined = [
        [(a, y, v, 2 * v + 7 * y, d) for a, y, v, _, d in rows],
        [(a, y, v, float(len(a)), d) for a, y, v, _, d in rows],
        rows[:2],
        [],
    ]
    for few in undetermined:
        assert all(r.coefficient is None and r.standard_error is None for r in fit_within_areas(spark.createDataFrame(few, schema)).collect())
    exact = [("a", 1, 0.0, 0.0, 1.0), ("a", 2, 1.0, 0.0, 2.0), ("b", 1, 0.0, 0.0, 4.0), ("b", 2, 0.0, 1.0, 7.0), ("c", 1, 0.0, 0.0, 0.0), ("c", 2, 0.0, 0.0, 0.0)]
    assert [(round(r.coefficient, 9), r.standard_error) for r in fit_within_areas(spark.createDataFrame(exact, schema)).collect()] == [(1.0, None), (3.0, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_recovered_codes_match_a_search_over_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choice("abcdé ") for _ in range(n)).strip() or "x" for n in range(1, 41) for _ in range(3)]
    coded = [(name, rng.choice(["AAA", " BBB ", "CCC", "OWID_X", "", "D"])) for name in names for _ in range(2)]
    changed = []
    for name in names + ["", "  ", None, "ÉÀ  b", "zzzzzzzzzz"]:
        letters = list(name or "")
        for _ in range(rng.randrange(4) if name else 0):
            letters[rng.randrange(len(letters))] = rng.choice(["", "q", "ab", "É"])
        changed.append(None if name is None else "".join(letters))
    rows = [(i, n, c) for i, (n, c) in enumerate(coded)] + [(1000 + i, n, None) for i, n in enumerate(changed)]
    reports = spark.createDataFrame(rows[::2], "record_id bigint, location string, iso_code string")
    lines = spark.createDataFrame(rows[1::2], "line_id bigint, country string, iso_code string")
    known = {(compared_name(n), c.strip()) for n, c in coded if c.strip() and compared_name(n)}
    found = recover_area_codes(reports, lines).collect()
    assert sorted(r.row_id for r in found) == list(range(1000, 1000 + len(changed)))
    for r in found:
        name = compared_name(r.name)
        near = [(edits(name, n), c) for n, c in known]
        least = min(d for d, _ in near)
        codes = sorted({c for d, c in near if d == least}) if name and least * 5 <= len(name) else []
        assert (r.distance, r.candidates) == (least if codes else None, codes)
        assert r.iso_code == (codes[0] if len(codes) == 1 else None) and r.name == changed[r.row_id - 1000]


def test_only_unknown_names_are_compared(spark):
    names = spark.createDataFrame([(f"area {n}",) for n in range(100, 200)], "_known string")
    asked = names.selectExpr("_known as name").union(spark.createDataFrame([("arae 150",)], "name string"))
    assert {r.name for r in compared_pairs(asked, names).collect()} == {"arae 150"}


def test_forecasts_beat_carrying_the_last_week_on(spark, data_root):
    """The course of all areas is cut off at several weeks, and what came next is compared."""
    days = jobs.daily_incidence(spark, os.path.join(data_root, "sf0.01")).cache()
    last = days.groupBy("iso_code").agg(F.max("date").alias("end"))
    missed = carried = inside = count = 0
    for cut in (20, 40, 60, 80):
        held = days.join(last, "iso_code").withColumn("ahead", cut - F.floor(F.datediff("end", "date") / 7))
        truth = {(r.iso_code, r.ahead): r.cases for r in held.groupBy("iso_code", "ahead").agg(F.sum("cases").alias("cases")).collect()}
        for r in forecast_weekly_cases(held.where("ahead < 1").select(days.columns)).collect():
            real, before = (np.log1p(truth.get((r.iso_code, n), 0.0)) for n in (r.weeks_ahead, 0))
            assert 0 <= r.low <= r.cases <= r.high and (r.last_day - r.first_day).days == 6
            missed += abs(np.log1p(r.cases) - real)
            carried += abs(before - real)
            inside += np.log1p(r.low) <= real <= np.log1p(r.high)
            count += 1
    assert count >= 200 and missed < carried and inside > 0.7 * count


def test_forecast_without_history_carries_the_last_week_on(spark):
    rows = [("A", f"2021-01-0{d}", 2.0) for d in range(1, 8)]
    days = spark.createDataFrame(rows, "iso_code string, date string, cases double").withColumn("date", F.to_date("date"))
    assert [(r.weeks_ahead, round(r.cases, 9), r.low) for r in forecast_weekly_cases(days).orderBy("weeks_ahead").collect()] == [(h, 14.0, None) for h in range(1, 5)]
    assert forecast_weekly_cases(days.limit(0)).count() == 0
