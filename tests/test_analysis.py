"""The least-squares fit against numpy, and the yearly export against gold."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from panelworks import jobs
from panelworks.plans.analysis import DRIVERS, death_rate_drivers
from panelworks.schemas import GOLD
from panelworks.sinks.files import current_path, read_csv

ROWS = "year int, life_expectancy double, vaccination_rate double, max_stringency_index double, death_rate_per_100k double"


def test_death_rate_drivers_match_least_squares(spark):
    rng = random.Random(4)
    fitted = [(2020, rng.gauss(75, 5), rng.gauss(40, 20), rng.gauss(60, 9), rng.gauss(100, 30)) for _ in range(40)]
    exact = [(2021, float(i), float(i * i), float(i % 3), 7.0) for i in range(6)]
    constant = [(2022, 70.0, *r[2:]) for r in fitted]
    dependent = [(2023, r[1], r[2], 2 * r[1] - r[2], r[4]) for r in fitted]
    few = [(2024, *r[1:]) for r in fitted[:3]] + [(2024, None, *r[2:]) for r in fitted[:9]]
    found = death_rate_drivers(spark.createDataFrame([*fitted, *exact, *constant, *dependent, *few], ROWS)).collect()
    terms = {(r.year, r.term): r for r in found}
    assert len(found) == 20

    values = np.array(fitted)
    design, target = np.column_stack([np.ones(40), values[:, 1:4]]), values[:, 4]
    want, residual, *_ = np.linalg.lstsq(design, target, rcond=None)
    for term, weight in zip(("intercept", *DRIVERS), want):
        assert terms[2020, term].coefficient == pytest.approx(weight, rel=1e-8)
        assert terms[2020, term].r_squared == pytest.approx(1 - residual[0] / ((target - target.mean()) ** 2).sum())
        assert terms[2021, term].coefficient == pytest.approx(7.0 if term == "intercept" else 0.0)
        assert terms[2021, term].r_squared is None
        assert all(terms[year, term].coefficient is None and terms[year, term].r_squared is None for year in (2022, 2023, 2024))
    assert terms[2024, "intercept"].areas == 3


def test_export_by_year_keeps_each_year_apart(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    jobs.export_gold_csv_by_year(spark, root, scratch)
    without_year = T.StructType([f for f in GOLD.fields if f.name != "year"])
    one_year = read_csv(spark, f"{current_path(spark, scratch)}/year=2021", without_year)
    want = jobs.gold_country_year(spark, root).where("year = 2021").drop("year")
    assert sorted(one_year.collect(), key=str) == sorted(want.collect(), key=str) != []
