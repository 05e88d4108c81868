"""Silver to gold: yearly roll-ups, enrichment joins and per-capita rates.

Every input is reduced to its join grain before joining (cases to
area-year-location, vaccination to area-year, life expectancy to area), so
the joins only see aggregated rows.  Join strategies are left to Spark:
with adaptive execution a side is broadcast only when its measured size is
under the broadcast threshold, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions import rate_per_capita
from panelworks.operators import first_non_null, last_non_null, sum_or_zero
from panelworks.schemas import CASES_YEARLY_COLUMNS, GOLD_COLUMNS

CASES_YEARLY_KEY = ("iso_code", "year", "location")
VACCINATION_YEARLY_KEY = ("iso_code", "year")


def cases_yearly_rows(silver_cases: DataFrame) -> DataFrame:
    """Silver case rows that can be grouped: null year or null location are left out."""
    return silver_cases.filter(F.col("year").isNotNull() & F.col("location").isNotNull())


def first_population_per_year(silver_cases: DataFrame) -> DataFrame:
    """Population of each (iso_code, year, location) from its earliest-ingested report having one."""
    return cases_yearly_rows(silver_cases).groupBy(*CASES_YEARLY_KEY).agg(
        first_non_null("population", "record_id").alias("population")
    )


def cases_yearly(silver_cases: DataFrame) -> DataFrame:
    """Yearly totals per (iso_code, year, location spelling).

    Sums of new cases and deaths (negatives included), peak stringency and
    the first non-null population in record order.
    """
    return cases_yearly_rows(silver_cases).groupBy(*CASES_YEARLY_KEY).agg(
        sum_or_zero("new_cases").alias("total_cases_year"),
        sum_or_zero("new_deaths").alias("total_deaths_year"),
        F.max("stringency_index").alias("max_stringency_index"),
        first_non_null("population", "record_id").alias("population"),
    ).select(*CASES_YEARLY_COLUMNS)


def vaccination_yearly(silver_vaccination: DataFrame) -> DataFrame:
    """Yearly maxima of cumulative counts, summed daily doses and most vaccine products."""
    rows = silver_vaccination.filter(F.col("iso_code").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy(*VACCINATION_YEARLY_KEY).agg(
        F.max("total_vaccinations").alias("max_total_vaccinations"),
        F.max("people_vaccinated").alias("max_people_vaccinated"),
        F.max("people_fully_vaccinated").alias("max_people_fully_vaccinated"),
        sum_or_zero("daily_vaccinations").alias("total_daily_vaccinations"),
        F.max("num_vaccine_types").cast("int").alias("num_vaccine_types"),
    )


def latest_life_expectancy(silver_life_expectancy: DataFrame) -> DataFrame:
    """One value per area: the one at its greatest year with a non-null value."""
    return silver_life_expectancy.filter(F.col("iso_code").isNotNull()).groupBy("iso_code").agg(
        last_non_null("life_expectancy", "year").alias("life_expectancy")
    )


def join_cases_life_expectancy(yearly: DataFrame, latest: DataFrame) -> DataFrame:
    """Inner equi-join on iso_code: only areas present in both keep their rows."""
    return yearly.join(latest, "iso_code", "inner").select(*CASES_YEARLY_COLUMNS, "life_expectancy")


def join_vaccination_yearly(left: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Left equi-join on (iso_code, year); unmatched rows keep nulls, not zeros."""
    return left.join(vaccination, list(VACCINATION_YEARLY_KEY), "left").select(
        *left.columns, *[c for c in vaccination.columns if c not in VACCINATION_YEARLY_KEY]
    )


def per_capita_columns() -> dict:
    return {
        "death_rate_per_100k": rate_per_capita("total_deaths_year", "population", 100000),
        "vaccination_rate": rate_per_capita("max_people_vaccinated", "population", 100),
    }


def per_capita_rates(yearly: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Deaths per 100,000 and share vaccinated per (iso_code, year, location)."""
    joined = yearly.join(vaccination, list(VACCINATION_YEARLY_KEY), "left")
    return joined.withColumns(per_capita_columns()).select(
        *CASES_YEARLY_KEY, "death_rate_per_100k", "vaccination_rate"
    )


def gold_from_parts(yearly: DataFrame, latest: DataFrame, vaccination: DataFrame) -> DataFrame:
    joined = join_vaccination_yearly(join_cases_life_expectancy(yearly, latest), vaccination)
    return joined.withColumns(per_capita_columns()).select(*GOLD_COLUMNS)


def gold_country_year(
    silver_cases: DataFrame, silver_life_expectancy: DataFrame, silver_vaccination: DataFrame
) -> DataFrame:
    """The country-year table: yearly cases and deaths, latest life expectancy,
    yearly vaccination maxima, deaths per 100,000 and vaccination rate."""
    return gold_from_parts(
        cases_yearly(silver_cases),
        latest_life_expectancy(silver_life_expectancy),
        vaccination_yearly(silver_vaccination),
    )


# Reference SQL (DuckDB) for the gold steps, over the raw tables.
def _with_silver(body: str) -> str:
    from panelworks.plans.silver import SILVER_CASES_SQL, SILVER_LIFE_EXPECTANCY_SQL, SILVER_VACCINATION_SQL

    return (
        f"WITH silver_cases AS ({SILVER_CASES_SQL}), silver_life_expectancy AS ({SILVER_LIFE_EXPECTANCY_SQL}), "
        f"silver_vaccination AS ({SILVER_VACCINATION_SQL}) {body}"
    )


CASES_YEARLY_BODY_SQL = """
SELECT iso_code, year, location,
       coalesce(sum(new_cases), 0.0) AS total_cases_year,
       coalesce(sum(new_deaths), 0.0) AS total_deaths_year,
       max(stringency_index) AS max_stringency_index,
       arg_min(population, record_id) FILTER (WHERE population IS NOT NULL) AS population
FROM silver_cases WHERE year IS NOT NULL AND location IS NOT NULL
GROUP BY iso_code, year, location
"""
VACCINATION_YEARLY_BODY_SQL = """
SELECT iso_code, year,
       max(total_vaccinations) AS max_total_vaccinations,
       max(people_vaccinated) AS max_people_vaccinated,
       max(people_fully_vaccinated) AS max_people_fully_vaccinated,
       coalesce(sum(daily_vaccinations), 0.0) AS total_daily_vaccinations,
       CAST(max(num_vaccine_types) AS INTEGER) AS num_vaccine_types
FROM silver_vaccination WHERE iso_code IS NOT NULL AND year IS NOT NULL
GROUP BY iso_code, year
"""
LATEST_LIFE_EXPECTANCY_BODY_SQL = """
SELECT iso_code, arg_max(life_expectancy, year) FILTER (WHERE life_expectancy IS NOT NULL) AS life_expectancy
FROM silver_life_expectancy GROUP BY iso_code
"""
JOINED_BODY_SQL = f"""
SELECT c.*, l.life_expectancy, v.max_total_vaccinations, v.max_people_vaccinated,
       v.max_people_fully_vaccinated, v.total_daily_vaccinations, v.num_vaccine_types
FROM ({CASES_YEARLY_BODY_SQL}) c
JOIN ({LATEST_LIFE_EXPECTANCY_BODY_SQL}) l ON c.iso_code = l.iso_code
LEFT JOIN ({VACCINATION_YEARLY_BODY_SQL}) v ON c.iso_code = v.iso_code AND c.year = v.year
"""
GOLD_BODY_SQL = f"""
SELECT *, total_deaths_year / nullif(population, 0) * 100000 AS death_rate_per_100k,
       max_people_vaccinated / nullif(population, 0) * 100 AS vaccination_rate
FROM ({JOINED_BODY_SQL})
"""

CASES_YEARLY_SQL = _with_silver(CASES_YEARLY_BODY_SQL)
VACCINATION_YEARLY_SQL = _with_silver(VACCINATION_YEARLY_BODY_SQL)
LATEST_LIFE_EXPECTANCY_SQL = _with_silver(LATEST_LIFE_EXPECTANCY_BODY_SQL)
GOLD_COUNTRY_YEAR_SQL = _with_silver(GOLD_BODY_SQL)
# Gold as the exported file lists it: 1-based position in key order.
GOLD_POSITIONED_SQL = _with_silver(
    f"SELECT CAST(row_number() OVER (ORDER BY iso_code, year, location) AS INTEGER) AS position, * FROM ({GOLD_BODY_SQL})"
)
