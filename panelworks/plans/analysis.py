"""Analyses on top of the silver and gold tables.

Gold has a row per location spelling.  Analyses that count each area once a
year first give all case rows the same location (`one_place`).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions import rate_per_capita
from panelworks.operators import first_non_null, sum_or_zero
from panelworks.plans import gold
from panelworks.plans.quality import LIFE_EXPECTANCY_RANGE
from panelworks.plans.silver import real_area_reports
from panelworks.sources.cases import CASE_REPORTS_SQL

WORLD = "World"
FIRST_PANDEMIC_YEAR = 2020
MEASURES = ("life_expectancy", "max_stringency_index", "vaccination_rate", "death_rate_per_100k")
DRIVERS = ("life_expectancy", "vaccination_rate", "max_stringency_index")


def one_place(silver_cases: DataFrame) -> DataFrame:
    """Silver cases with one location for all rows, so that yearly totals have one row per area."""
    return silver_cases.withColumn("location", F.lit("all"))


def daily_country_panel(silver_cases: DataFrame, silver_vaccination: DataFrame) -> DataFrame:
    """Each area's daily cases and deaths, their seven-day means, and its vaccination state as of that day.

    Both tables hold one row per area and day, so the windows over an area
    are bounded by the days of the panel.
    """
    reports = silver_cases.filter(F.col("date").isNotNull()).select(
        "iso_code", "date", "new_cases", "new_deaths", "stringency_index", "population", F.lit(True).alias("_reported")
    )
    states = silver_vaccination.select(
        "iso_code", "date", F.struct("date", "people_vaccinated", "people_fully_vaccinated").alias("_state")
    )
    days = Window.partitionBy("iso_code").orderBy(F.unix_date("date"))
    week, so_far = days.rangeBetween(-6, 0), days.rangeBetween(Window.unboundedPreceding, 0)
    panel = reports.unionByName(states, allowMissingColumns=True).select(
        "*",
        F.avg("new_cases").over(week).alias("cases_7d"),
        F.avg("new_deaths").over(week).alias("deaths_7d"),
        F.last("_state", ignorenulls=True).over(so_far).alias("_latest"),
    )
    return panel.filter("_reported").select(
        "iso_code", "date", "new_cases", "new_deaths", "cases_7d", "deaths_7d", "stringency_index", "population",
        F.col("_latest.date").alias("vaccination_date"),
        "_latest.people_vaccinated",
        "_latest.people_fully_vaccinated",
        rate_per_capita(F.col("_latest.people_vaccinated"), "population", 100).alias("vaccination_rate"),
    )


def region_year_summary(
    silver_cases: DataFrame, silver_life_expectancy: DataFrame, silver_vaccination: DataFrame
) -> DataFrame:
    """Yearly totals and rates per continent and for the world, each area counted once.

    An area's continent is the first one reported.  Areas without one count
    for the world only.  A rate uses the areas that have both its operands.
    """
    continent = F.min(F.when(F.col("continent").isNotNull(), F.struct("record_id", "continent")))
    yearly = silver_cases.groupBy("iso_code", "year").agg(
        sum_or_zero("new_cases").alias("total_cases_year"),
        sum_or_zero("new_deaths").alias("total_deaths_year"),
        first_non_null("population", "record_id").alias("population"),
        continent.alias("_first"),
    )
    yearly = yearly.withColumn("_continent", F.min("_first").over(Window.partitionBy("iso_code"))["continent"])
    areas = (
        yearly.filter(F.col("year").isNotNull())
        .join(gold.vaccination_yearly(silver_vaccination), list(gold.VACCINATION_YEARLY_KEY), "left")
        .join(gold.latest_life_expectancy(silver_life_expectancy), "iso_code", "left")
    )
    regions = F.array_distinct(F.array_compact(F.array("_continent", F.lit(WORLD))))

    def per_person(value: Column, operand: str) -> Column:
        usable = F.col(operand).isNotNull() & (F.col("population") != 0)
        return F.try_divide(F.sum(F.when(usable, value)), F.sum(F.when(usable, F.col("population"))))

    return areas.withColumn("region", F.explode(regions)).groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("total_cases_year").alias("total_cases_year"),
        F.sum("total_deaths_year").alias("total_deaths_year"),
        F.sum("population").alias("population"),
        (per_person(F.col("total_deaths_year"), "total_deaths_year") * 100000).alias("death_rate_per_100k"),
        (per_person(F.col("max_people_vaccinated"), "max_people_vaccinated") * 100).alias("vaccination_rate"),
        per_person(F.col("life_expectancy") * F.col("population"), "life_expectancy").alias("life_expectancy"),
    )


def health_correlations(gold_per_area: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of `MEASURES` across areas, year by year.

    Null where fewer than two areas have both measures or one does not vary.
    """
    pairs = F.array(*[
        F.struct(
            F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"),
            F.when(F.col(y).isNotNull(), F.col(x)).alias("x"), F.when(F.col(x).isNotNull(), F.col(y)).alias("y"),
        )
        for x, y in combinations(MEASURES, 2)
    ])
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    return gold_per_area.select("year", F.inline(pairs)).groupBy("year", "metric_x", "metric_y").agg(
        F.count("x").alias("areas"), F.when(varies, F.try_divide(F.covar_pop("x", "y"), spread)).alias("correlation")
    )


def death_rate_drivers(gold_per_area: DataFrame) -> DataFrame:
    """Least-squares fit of the yearly death rate on the three `DRIVERS`, one row per year and term.

    A year's fit needs only its means and covariances, so areas combine
    map-side.  The normal equations are solved for standardized drivers;
    drivers that determine each other have no unique solution and give nulls.
    """
    target = "death_rate_per_100k"
    complete = F.lit(True)
    for name in (*DRIVERS, target):
        complete = complete & F.col(name).isNotNull()
    rows = gold_per_area.select("year", *[F.when(complete, F.col(c)).alias(c) for c in (*DRIVERS, target)])
    moments = rows.groupBy("year").agg(
        F.count(target).alias("areas"),
        F.min(target).alias("_low"), F.max(target).alias("_high"), F.avg(target).alias("_mean"), F.var_pop(target).alias("_var"),
        *[F.avg(x).alias(f"_mean{i}") for i, x in enumerate(DRIVERS)],
        *[F.when(F.min(x) < F.max(x), F.stddev_pop(x)).alias(f"_sd{i}") for i, x in enumerate(DRIVERS)],
        *[F.covar_pop(x, target).alias(f"_cov{i}") for i, x in enumerate(DRIVERS)],
        *[F.covar_pop(DRIVERS[i], DRIVERS[j]).alias(f"_cov{i}{j}") for i, j in combinations(range(3), 2)],
    )
    r = {(i, j): F.try_divide(F.col(f"_cov{i}{j}"), F.col(f"_sd{i}") * F.col(f"_sd{j}")) for i, j in combinations(range(3), 2)}
    a, b, c = r[0, 1], r[0, 2], r[1, 2]
    inverse = [[1 - c * c, b * c - a, a * c - b], [b * c - a, 1 - b * b, a * b - c], [a * c - b, a * b - c, 1 - a * a]]
    determinant = 1 + 2 * a * b * c - a * a - b * b - c * c
    solvable = moments.withColumn("_det", F.when((F.col("areas") > len(DRIVERS)) & (determinant > 1e-12), determinant))
    weights = [
        sum((inverse[i][j] * F.try_divide(F.col(f"_cov{j}"), F.col(f"_sd{j}")) for j in range(3)), F.lit(0.0))
        / F.col("_det") / F.col(f"_sd{i}")
        for i in range(3)
    ]
    fitted = solvable.withColumns({f"_w{i}": w for i, w in enumerate(weights)})
    explained = sum((F.col(f"_w{i}") * F.col(f"_cov{i}") for i in range(3)), F.lit(0.0))
    intercept = F.col("_mean") - sum((F.col(f"_w{i}") * F.col(f"_mean{i}") for i in range(3)), F.lit(0.0))
    terms = [("intercept", intercept), *((x, F.col(f"_w{i}")) for i, x in enumerate(DRIVERS))]
    return fitted.select(
        "year",
        F.inline(F.array(*[F.struct(F.lit(t).alias("term"), w.alias("coefficient")) for t, w in terms])),
        "areas",
        F.when(F.col("_low") < F.col("_high"), F.try_divide(explained, F.col("_var"))).alias("r_squared"),
    )


def life_expectancy_shift(silver_life_expectancy: DataFrame, silver_cases: DataFrame) -> DataFrame:
    """Life expectancy since 2020 against each area's last earlier value, beside that year's death rate."""
    before = (F.col("year") < FIRST_PANDEMIC_YEAR) & F.col("life_expectancy").isNotNull()
    baseline = F.max(F.when(before, F.struct("year", "life_expectancy"))).over(Window.partitionBy("iso_code"))
    since = silver_life_expectancy.withColumn("_baseline", baseline).filter(
        (F.col("year") >= FIRST_PANDEMIC_YEAR) & F.col("life_expectancy").isNotNull()
    )
    deaths = gold.cases_yearly(one_place(silver_cases)).select("iso_code", "year", "total_deaths_year", "population")
    return since.join(deaths, ["iso_code", "year"], "left").select(
        "iso_code", "year", "life_expectancy",
        F.col("_baseline.year").alias("baseline_year"),
        F.col("_baseline.life_expectancy").alias("baseline"),
        (F.col("life_expectancy") - F.col("_baseline.life_expectancy")).alias("change"),
        rate_per_capita("total_deaths_year", "population", 100000).alias("death_rate_per_100k"),
    )


def report_revisions_yearly(reports: DataFrame) -> DataFrame:
    """Yearly cases and deaths by each day's first report and by its latest revision."""
    counts = F.struct(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("new_cases", "new_deaths")])
    days = real_area_reports(reports).filter(F.col("date").isNotNull()).groupBy("iso_code", "date").agg(
        F.min_by(counts, "record_id").alias("first"),
        F.max_by(counts, F.struct("published_at", "record_id")).alias("latest"),
    )
    return days.groupBy("iso_code", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("first") != F.col("latest")).alias("revised_days"),
        F.sum("first.new_cases").alias("cases_first"),
        F.sum("latest.new_cases").alias("cases_latest"),
        F.sum("first.new_deaths").alias("deaths_first"),
        F.sum("latest.new_deaths").alias("deaths_latest"),
    )


def quality_findings(silver_cases: DataFrame, silver_life_expectancy: DataFrame, silver_vaccination: DataFrame) -> DataFrame:
    """The rows and areas behind the quality metrics that count faults, one row per finding."""
    low, high = LIFE_EXPECTANCY_RANGE
    no_date, no_year, no_value = F.lit(None).cast("date"), F.lit(None).cast("int"), F.lit(None).cast("double")

    def findings(rows: DataFrame, metric: str, date: Column, year: Column, value: Column) -> DataFrame:
        return rows.select(F.lit(metric).alias("metric"), "iso_code", date.alias("date"), year.alias("year"), value.alias("value"))

    totals = silver_cases.groupBy("iso_code").agg(sum_or_zero("new_cases").alias("total"))
    implausible = (F.col("life_expectancy") < low) | (F.col("life_expectancy") > high)
    date, year = F.col("date"), F.col("year")
    return (
        findings(silver_cases.filter("new_cases < 0"), "negative_new_cases", date, year, F.col("new_cases"))
        .unionByName(findings(totals.filter("total = 0"), "zero_case_areas", no_date, no_year, no_value))
        .unionByName(findings(silver_life_expectancy.filter(implausible), "out_of_range", no_date, year, F.col("life_expectancy")))
        .unionByName(findings(silver_vaccination.filter("total_vaccinations is null"), "null_total_vaccinations", date, year, no_value))
    )


def area_directory(silver_cases: DataFrame, silver_vaccination: DataFrame) -> DataFrame:
    """One name, continent and population per area code, with all spellings of its name.

    The name is the commonest location of the case reports, else the
    commonest country of the vaccination reports.
    """
    located = silver_cases.groupBy("iso_code", F.col("location").alias("name")).agg(
        F.lit(1).alias("_source"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(F.col("continent").isNotNull(), F.struct("record_id", "continent"))).alias("_continent"),
        F.max(
            F.when(F.col("date").isNotNull() & F.col("population").isNotNull(), F.struct("date", "population"))
        ).alias("_population"),
    )
    vaccinated = silver_vaccination.groupBy("iso_code", F.col("country").alias("name")).agg(
        F.lit(2).alias("_source"), F.count(F.lit(1)).alias("_rows")
    )
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct("_source", -F.col("_rows"), "name")))
    return located.unionByName(vaccinated, allowMissingColumns=True).groupBy("iso_code").agg(
        commonest["name"].alias("name"),
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.min("_continent")["continent"].alias("continent"),
        F.max("_population")["population"].alias("population"),
    )


def vaccine_rollout_monthly(silver_vaccination: DataFrame) -> DataFrame:
    """Areas that list each vaccine product in a month, and how many list it for the first time.

    An area's months with a product are gathered in one set, which the
    length of the panel bounds.
    """
    pieces = F.transform(F.split("vaccines", ","), lambda piece: F.trim(piece))
    listed = silver_vaccination.select(
        "iso_code", F.trunc("date", "month").alias("month"), F.explode(F.array_distinct(pieces)).alias("product")
    ).filter(F.col("product") != "")
    per_area = listed.groupBy("product", "iso_code").agg(F.collect_set("month").alias("months"), F.min("month").alias("first"))
    return per_area.select("product", "first", F.explode("months").alias("month")).groupBy("product", "month").agg(
        F.count(F.lit(1)).alias("areas"), F.count_if(F.col("month") == F.col("first")).alias("new_areas")
    )


# Reference SQL (DuckDB) for the analyses, over the raw tables.
def _per_area(body: str) -> str:
    """`body` over the silver tables and `one_place`, the silver cases with a single location."""
    return gold._with_silver(f", one_place AS (SELECT * REPLACE ('all' AS location) FROM silver_cases) {body}")


_YEARLY_PER_AREA = gold.CASES_YEARLY_BODY_SQL.replace("silver_cases", "one_place")
_GOLD_PER_AREA = gold.GOLD_BODY_SQL.replace("silver_cases", "one_place")

DAILY_COUNTRY_PANEL_SQL = gold._with_silver("""
SELECT c.iso_code, c.date, new_cases, new_deaths, cases_7d, deaths_7d, stringency_index, population,
       v.date AS vaccination_date, v.people_vaccinated, v.people_fully_vaccinated,
       v.people_vaccinated / nullif(population, 0) * 100 AS vaccination_rate
FROM (SELECT *, avg(new_cases) OVER week AS cases_7d, avg(new_deaths) OVER week AS deaths_7d
      FROM silver_cases WHERE date IS NOT NULL
      WINDOW week AS (PARTITION BY iso_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) c
ASOF LEFT JOIN silver_vaccination v ON c.iso_code = v.iso_code AND c.date >= v.date
""")
REGION_YEAR_SUMMARY_SQL = _per_area(f"""
, areas AS (
  SELECT y.*, v.max_people_vaccinated AS vaccinated, l.life_expectancy AS life, k.continent
  FROM ({_YEARLY_PER_AREA}) y
  LEFT JOIN ({gold.VACCINATION_YEARLY_BODY_SQL}) v ON y.iso_code = v.iso_code AND y.year = v.year
  LEFT JOIN ({gold.LATEST_LIFE_EXPECTANCY_BODY_SQL}) l ON y.iso_code = l.iso_code
  LEFT JOIN (SELECT iso_code, arg_min(continent, record_id) FILTER (WHERE continent IS NOT NULL) AS continent
             FROM silver_cases GROUP BY iso_code) k ON y.iso_code = k.iso_code)
SELECT region, year, count(*) AS areas, sum(total_cases_year) AS total_cases_year, sum(total_deaths_year) AS total_deaths_year,
       sum(population) AS population,
       sum(total_deaths_year) FILTER (WHERE population <> 0) / sum(population) FILTER (WHERE population <> 0) * 100000
           AS death_rate_per_100k,
       sum(vaccinated) FILTER (WHERE population <> 0)
           / sum(population) FILTER (WHERE population <> 0 AND vaccinated IS NOT NULL) * 100 AS vaccination_rate,
       sum(life * population) / sum(population) FILTER (WHERE population <> 0 AND life IS NOT NULL) AS life_expectancy
FROM (SELECT continent AS region, * FROM areas WHERE continent IS NOT NULL UNION ALL SELECT 'World', * FROM areas)
GROUP BY region, year
""")
HEALTH_CORRELATIONS_SQL = _per_area(f", g AS ({_GOLD_PER_AREA}) " + " UNION ALL ".join(
    f"""SELECT year, '{x}' AS metric_x, '{y}' AS metric_y, count({x} + {y}) AS areas,
    CASE WHEN min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL)
          AND min({y}) FILTER (WHERE {x} IS NOT NULL) < max({y}) FILTER (WHERE {x} IS NOT NULL)
         THEN covar_pop({x}, {y}) / (stddev_pop({x}) FILTER (WHERE {y} IS NOT NULL) * stddev_pop({y}) FILTER (WHERE {x} IS NOT NULL))
    END AS correlation FROM g GROUP BY year"""
    for x, y in combinations(MEASURES, 2)
))
LIFE_EXPECTANCY_SHIFT_SQL = _per_area(f"""
SELECT l.iso_code, l.year, l.life_expectancy, b.year AS baseline_year, b.value AS baseline, l.life_expectancy - b.value AS change,
       y.total_deaths_year / nullif(y.population, 0) * 100000 AS death_rate_per_100k
FROM silver_life_expectancy l
LEFT JOIN (SELECT iso_code, max(year) AS year, arg_max(life_expectancy, year) AS value FROM silver_life_expectancy
           WHERE year < 2020 AND life_expectancy IS NOT NULL GROUP BY iso_code) b ON l.iso_code = b.iso_code
LEFT JOIN ({_YEARLY_PER_AREA}) y ON l.iso_code = y.iso_code AND l.year = y.year
WHERE l.year >= 2020 AND l.life_expectancy IS NOT NULL
""")
REPORT_REVISIONS_YEARLY_SQL = gold._with_silver(f"""
, reports AS (
  SELECT iso_code, date, record_id, published_at, coalesce(new_cases, 0) AS c, coalesce(new_deaths, 0) AS d
  FROM ({CASE_REPORTS_SQL}) WHERE date IS NOT NULL AND NOT starts_with(iso_code, 'OWID_')),
days AS (
  SELECT iso_code, date, first(c ORDER BY record_id) AS c1, first(d ORDER BY record_id) AS d1,
         last(c ORDER BY published_at, record_id) AS c2, last(d ORDER BY published_at, record_id) AS d2
  FROM reports GROUP BY iso_code, date)
SELECT iso_code, year(date) AS year, count(*) AS days, count(*) FILTER (WHERE c1 <> c2 OR d1 <> d2) AS revised_days,
       sum(c1) AS cases_first, sum(c2) AS cases_latest, sum(d1) AS deaths_first, sum(d2) AS deaths_latest
FROM days GROUP BY ALL
""")
QUALITY_FINDINGS_SQL = gold._with_silver("""
SELECT 'negative_new_cases' AS metric, iso_code, date, year, new_cases AS value FROM silver_cases WHERE new_cases < 0
UNION ALL SELECT 'zero_case_areas', iso_code, NULL, NULL, NULL FROM silver_cases GROUP BY iso_code HAVING coalesce(sum(new_cases), 0) = 0
UNION ALL SELECT 'out_of_range', iso_code, NULL, year, life_expectancy FROM silver_life_expectancy
          WHERE life_expectancy NOT BETWEEN 30 AND 100
UNION ALL SELECT 'null_total_vaccinations', iso_code, date, year, NULL FROM silver_vaccination WHERE total_vaccinations IS NULL
""")
AREA_DIRECTORY_SQL = gold._with_silver("""
, names AS (
  SELECT iso_code, 1 AS source, location AS name, count(*) AS n FROM silver_cases GROUP BY ALL
  UNION ALL SELECT iso_code, 2, country, count(*) FROM silver_vaccination GROUP BY ALL),
facts AS (
  SELECT iso_code, arg_min(continent, record_id) FILTER (WHERE continent IS NOT NULL) AS continent,
         arg_max(population, date) FILTER (WHERE population IS NOT NULL AND date IS NOT NULL) AS population
  FROM silver_cases GROUP BY iso_code)
SELECT n.iso_code, first(name ORDER BY source, n DESC, name) FILTER (WHERE name IS NOT NULL) AS name,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS spellings,
       any_value(continent) AS continent, any_value(population) AS population
FROM names n LEFT JOIN facts f ON n.iso_code = f.iso_code GROUP BY n.iso_code
""")
VACCINE_ROLLOUT_MONTHLY_SQL = gold._with_silver("""
, listed AS (
  SELECT DISTINCT iso_code, CAST(date_trunc('month', date) AS DATE) AS month, trim(p) AS product
  FROM (SELECT iso_code, date, unnest(string_split(vaccines, ',')) AS p FROM silver_vaccination) WHERE trim(p) <> '')
SELECT product, month, count(*) AS areas, count(*) FILTER (WHERE month = first_month) AS new_areas
FROM (SELECT *, min(month) OVER (PARTITION BY product, iso_code) AS first_month FROM listed) GROUP BY product, month
""")
