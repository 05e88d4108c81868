"""What was known when: gold as of earlier days, and what recent days will still become.

Reports are published days to months after their date, and later ones can
take the place of earlier ones.  Both jobs follow the publication times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.plans import gold
from panelworks.plans.silver import real_area_reports, silver_cases
from panelworks.schemas import GOLD_COLUMNS
from panelworks.sources.cases import CASE_REPORTS_SQL

_LAST_DAY = dt.date(9999, 12, 31)


def publication_day(published_at: str | Column = "published_at") -> Column:
    """The UTC day of a publication time."""
    return F.to_date(F.to_utc_timestamp(published_at, F.current_timezone()))


def report_spells(reports: DataFrame) -> DataFrame:
    """The report that stands for each area and day, quarter by quarter.

    One row per spell: the report, the last day of the quarter `since` which
    it is the smallest `record_id` published, and that of the quarter in
    which a smaller one takes its place (`until`, exclusive).  Repeated
    reports of a quarter combine before the shuffle.
    """
    quarter = F.last_day(F.add_months(F.trunc(publication_day(), "quarter"), 2))
    row = F.struct("record_id", "location", "new_cases", "new_deaths", "stringency_index", "population")
    known = real_area_reports(reports).where("date is not null").groupBy("iso_code", "date", quarter.alias("since")).agg(
        F.min_by(row, "record_id").alias("_row")
    )
    day = Window.partitionBy("iso_code", "date").orderBy("since")
    earlier = F.min("_row.record_id").over(day.rowsBetween(Window.unboundedPreceding, -1))
    first = known.withColumn("_earlier", earlier).where("_earlier is null or _row.record_id < _earlier")
    until = F.coalesce(F.lead("since").over(day), F.lit(_LAST_DAY))
    return first.select("iso_code", "date", "since", until.alias("until"), "_row.*")


def gold_as_known(
    reports: DataFrame, silver_life_expectancy: DataFrame, silver_vaccination: DataFrame
) -> DataFrame:
    """The gold table as it stood on the last day of each quarter (`as_of`), from the reports published by then.

    Quarters run from the first publication to the last.  Life expectancy and
    vaccination have no publication times and are the same in every snapshot.

    Spells with the same bounds are added up before they are copied to the
    quarters that they span, so that days are never multiplied by quarters.
    """
    first = F.when(F.col("population").isNotNull(), F.struct("record_id", "population"))
    parts = report_spells(reports).where("location is not null").groupBy(
        "iso_code", F.year("date").alias("year"), "location", "since", "until"
    ).agg(
        F.sum(F.coalesce("new_cases", F.lit(0.0))).alias("_cases"),
        F.sum(F.coalesce("new_deaths", F.lit(0.0))).alias("_deaths"),
        F.max("stringency_index").alias("_stringency"),
        F.min(first).alias("_first"),
    )
    last = reports.agg(F.last_day(F.add_months(F.trunc(publication_day(F.max("published_at")), "quarter"), 2))).first()[0]
    before_end = F.least(F.date_sub("until", 1), F.lit(last))
    months = F.sequence(F.trunc("since", "quarter"), before_end, F.expr("interval 3 months"))
    standing = parts.withColumn("as_of", F.explode(F.transform(months, lambda m: F.last_day(F.add_months(m, 2)))))
    yearly = standing.where(F.col("as_of") < F.col("until")).groupBy("as_of", *gold.CASES_YEARLY_KEY).agg(
        F.sum("_cases").alias("total_cases_year"),
        F.sum("_deaths").alias("total_deaths_year"),
        F.max("_stringency").alias("max_stringency_index"),
        F.min("_first")["population"].alias("population"),
    )
    joined = yearly.join(gold.latest_life_expectancy(silver_life_expectancy), "iso_code").join(
        gold.vaccination_yearly(silver_vaccination), list(gold.VACCINATION_YEARLY_KEY), "left"
    )
    return joined.withColumns(gold.per_capita_columns()).select("as_of", *GOLD_COLUMNS)


def nowcast_recent_days(reports: DataFrame) -> DataFrame:
    """Cases and deaths of each day as reported so far, and as they will stand once late reports are in.

    As of the greatest report date, the sum of a day that has been open for n
    days is multiplied by how much older days still grew after n days of
    delay: one factor for each further day, over all areas (the chain-ladder
    method).

    What days at least d old held before delay d is all that came with less
    delay, minus what the days younger than d hold now.  So two tables with
    one row per day give all factors, and no table of days by delays is made.
    """
    as_of = F.lit(reports.agg(F.max("date")).first()[0]).cast("date")
    known = silver_cases(reports.where(publication_day() <= as_of)).where("date is not null")
    delay, age = F.greatest(F.datediff(publication_day(), "date"), F.lit(0)), F.datediff(as_of, "date")
    arrived = known.groupBy("date", delay.alias("delay")).agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
    measures = ("cases", "deaths")
    ways = [
        F.struct(F.col("delay").alias("n"), *measures, *[F.lit(0.0).alias(f"young_{m}") for m in measures], F.lit(None).cast("date").alias("date")),
        F.struct(age.alias("n"), *[F.lit(0.0).alias(m) for m in measures], *[F.col(m).alias(f"young_{m}") for m in measures], "date"),
    ]
    days = arrived.select(F.inline(F.array(*ways))).groupBy("n").agg(
        F.max("date").alias("date"), *[F.sum(c).alias(c) for m in measures for c in (m, f"young_{m}")]
    )
    line = Window.partitionBy(F.lit(0)).orderBy("n")  # one row per day of the panel
    before, later = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(1, Window.unboundedFollowing)
    for m in measures:
        held = F.sum(m).over(before) - F.sum(f"young_{m}").over(before)
        days = days.withColumn(f"_grown_{m}", F.when(held > 0, (held + F.col(m)) / held).otherwise(1.0))
    return days.select(
        "date",
        *[
            c
            for m in measures
            for c in (
                F.col(f"young_{m}").alias(f"reported_{m}"),
                (F.col(f"young_{m}") * F.coalesce(F.product(f"_grown_{m}").over(later), F.lit(1.0))).alias(f"estimated_{m}"),
            )
        ],
    ).where("date is not null")


# Reference SQL (DuckDB), written from the definitions: a snapshot is gold over
# the reports published by its end, and a nowcast is a table of days by delays.
_PUBLISHED = "CAST(published_at AT TIME ZONE 'UTC' AS DATE)"


def _gold_as_known_sql() -> str:
    from panelworks.plans.silver import SILVER_LIFE_EXPECTANCY_SQL, SILVER_VACCINATION_SQL

    return f"""
WITH bounds AS (SELECT date_trunc('quarter', min({_PUBLISHED})) AS a, date_trunc('quarter', max({_PUBLISHED})) AS b FROM case_reports),
ends AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 3 MONTH)) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS as_of FROM bounds),
known AS (
  SELECT as_of, r.*, row_number() OVER (PARTITION BY as_of, iso_code, date ORDER BY record_id) AS rn
  FROM ends JOIN ({CASE_REPORTS_SQL}) r ON {_PUBLISHED} <= as_of
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID_')
),
yearly AS (
  SELECT as_of, iso_code, CAST(year(date) AS INTEGER) AS year, location,
         coalesce(sum(new_cases), 0) AS total_cases_year, coalesce(sum(new_deaths), 0) AS total_deaths_year,
         max(stringency_index) AS max_stringency_index,
         arg_min(population, record_id) FILTER (WHERE population IS NOT NULL) AS population
  FROM known WHERE rn = 1 AND date IS NOT NULL AND location IS NOT NULL GROUP BY ALL
),
life AS (SELECT iso_code, arg_max(life_expectancy, year) FILTER (WHERE life_expectancy IS NOT NULL) AS life_expectancy FROM ({SILVER_LIFE_EXPECTANCY_SQL}) GROUP BY 1),
vaccination AS (
  SELECT iso_code, year, max(total_vaccinations) AS max_total_vaccinations, max(people_vaccinated) AS max_people_vaccinated,
         max(people_fully_vaccinated) AS max_people_fully_vaccinated, sum(daily_vaccinations) AS total_daily_vaccinations,
         max(num_vaccine_types) AS num_vaccine_types
  FROM ({SILVER_VACCINATION_SQL}) GROUP BY 1, 2
)
SELECT y.*, life_expectancy, v.* EXCLUDE (iso_code, year),
       total_deaths_year / nullif(population, 0) * 100000 AS death_rate_per_100k,
       max_people_vaccinated / nullif(population, 0) * 100 AS vaccination_rate
FROM yearly y JOIN life USING (iso_code) LEFT JOIN vaccination v ON y.iso_code = v.iso_code AND y.year = v.year
"""


def _nowcast_sql() -> str:
    def estimate(m: str) -> str:
        return f"""{m} * coalesce((SELECT product(CASE WHEN held_{m} > 0 THEN now_{m} / held_{m} ELSE 1 END) FROM factors f WHERE f.d > age), 1)"""

    return f"""
WITH today AS (SELECT max(CAST(date AS DATE)) AS as_of FROM case_reports),
silver AS (
  SELECT *, greatest({_PUBLISHED} - date, 0) AS delay, row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn
  FROM ({CASE_REPORTS_SQL}), today
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID_') AND {_PUBLISHED} <= as_of
),
came AS (SELECT date, as_of - date AS age, delay, sum(coalesce(new_cases, 0)) AS cases, sum(coalesce(new_deaths, 0)) AS deaths
         FROM silver WHERE rn = 1 AND date IS NOT NULL GROUP BY ALL),
factors AS (
  SELECT d, sum(cases) AS now_cases, sum(deaths) AS now_deaths,
         coalesce(sum(cases) FILTER (WHERE delay < d), 0) AS held_cases, coalesce(sum(deaths) FILTER (WHERE delay < d), 0) AS held_deaths
  FROM (SELECT unnest(generate_series(1, max(delay))) AS d FROM came) JOIN came ON age >= d AND delay <= d GROUP BY d
),
reported AS (SELECT date, age, sum(cases) AS cases, sum(deaths) AS deaths FROM came GROUP BY ALL)
SELECT date, cases AS reported_cases, {estimate("cases")} AS estimated_cases, deaths AS reported_deaths, {estimate("deaths")} AS estimated_deaths
FROM reported
"""


GOLD_AS_KNOWN_SQL = _gold_as_known_sql()
NOWCAST_SQL = _nowcast_sql()
