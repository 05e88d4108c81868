"""How the death rate moves with vaccination and stringency within areas.

A least-squares fit with a constant for every area and every year.  Taking
each area's means away removes the area constants exactly, so that Spark only
adds up products of a few columns, and what is solved has one row and column
per year, whatever the number of areas.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.plans import gold
from panelworks.plans.analysis import one_place

TERMS = ("vaccination_rate", "max_stringency_index")
TARGET = "death_rate_per_100k"
FIT = "term string, coefficient double, standard_error double, observations bigint, areas bigint"
_NOTHING = 1e-9  # below this share of a column's own sum of squares, what is left of it is rounding


def _solved(products: np.ndarray, sizes: np.ndarray, years: int, observations: int, areas: int) -> list[tuple[float | None, float | None]]:
    """(coefficient, standard error) of each term from sums of products of (terms, target, years)."""
    k = len(TERMS)
    scale = np.sqrt(np.where(sizes > 0, sizes, 1.0))
    m = products / np.outer(scale, scale)
    by_year = m[k + 1 :, k + 1 :]
    values, vectors = np.linalg.eigh(by_year) if years else (np.empty(0), np.empty((0, 0)))
    kept = values > _NOTHING
    spread = m[: k + 1, k + 1 :] @ vectors[:, kept] / np.sqrt(values[kept])
    left = m[: k + 1, : k + 1] - spread @ spread.T
    terms, with_target = left[:k, :k], left[:k, k]
    if np.linalg.eigvalsh(terms)[0] <= _NOTHING:
        return [(None, None)] * k
    inverse = np.linalg.inv(terms)
    weights = inverse @ with_target
    free = observations - areas - int(kept.sum()) - k
    residual = max(0.0, left[k, k] - weights @ with_target)
    errors = np.sqrt(residual / free * np.diag(inverse)) if free > 0 else [None] * k
    unit = scale[k] / scale[:k]
    return [(float(w * u), None if e is None else float(e * u)) for w, e, u in zip(weights, errors, unit)]


def fit_within_areas(rates: DataFrame) -> DataFrame:
    """Coefficient and standard error of each of `TERMS`, from one row per `iso_code` and `year`.

    Rows that lack a term or the target are left out.  Both figures are null
    for both terms if the data don't determine the coefficients, and the
    standard error alone if nothing is left to estimate it from.
    """
    columns = [*TERMS, TARGET]
    used = rates.select("iso_code", "year", *columns).dropna()
    years = sorted(r.year for r in used.select("year").distinct().collect())
    dummies = [f"_{y}" for y in years]
    table = used.select("iso_code", *columns, *[(F.col("year") == y).cast("double").alias(n) for y, n in zip(years, dummies)])
    area = Window.partitionBy("iso_code")
    names = columns + dummies
    centred = table.select("iso_code", *names, *[(F.col(c) - F.avg(c).over(area)).alias(f"{c}_") for c in names])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = centred.agg(
        F.count("*"), F.count_distinct("iso_code"),
        *[F.sum(F.col(c) * F.col(c)) for c in names],
        *[F.sum(F.col(f"{names[i]}_") * F.col(f"{names[j]}_")) for i, j in pairs],
    ).first()
    observations, areas, *values = sums
    fitted = [(None, None)] * len(TERMS)
    if observations:
        products = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, values[len(names) :]):
            products[i, j] = products[j, i] = value
        fitted = _solved(products, np.array(values[: len(names)]), len(years), observations, areas)
    return rates.sparkSession.createDataFrame([(t, *f, observations, areas) for t, f in zip(TERMS, fitted)], FIT)


def death_rate_within_areas(silver_cases: DataFrame, silver_vaccination: DataFrame) -> DataFrame:
    """The fit over all areas and years, each area counted once a year."""
    yearly = gold.cases_yearly(one_place(silver_cases))
    joined = yearly.join(gold.vaccination_yearly(silver_vaccination), list(gold.VACCINATION_YEARLY_KEY), "left")
    return fit_within_areas(joined.withColumns(gold.per_capita_columns()))
