"""Data-quality metrics over the silver tables: report, never reject.

Each table is profiled in one pass with two grouping levels: first by its
natural key (which yields duplicate counts with nulls compared equal), then
by area (which yields exact distinct-area counts and per-area sums), then a
final one-row aggregate.  Exact distinct counts thus come from grouping,
which combines map-side, rather than from several COUNT(DISTINCT) in one
aggregate, which would multiply the input rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions import round_half_even
from panelworks.operators import key_membership

SOURCES = ("cases", "life_expectancy", "vaccination")
LIFE_EXPECTANCY_RANGE = (30.0, 100.0)


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def cases_profile(silver_cases: DataFrame) -> DataFrame:
    """One row: row_count, area_count, date_min, date_max, negative_new_cases,
    null_iso_code, duplicate_keys and zero_case_areas of silver cases."""
    per_key = silver_cases.groupBy("iso_code", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("new_cases").alias("cases"),
        F.count_if(F.col("new_cases") < 0).alias("negative"),
    )
    per_area = per_key.groupBy("iso_code").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("cases"), F.lit(0.0)).alias("cases"),
        F.sum("negative").alias("negative"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )
    return per_area.agg(
        _zero(F.sum("n")).alias("row_count"),
        F.count("iso_code").alias("area_count"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        _zero(F.sum("negative")).alias("negative_new_cases"),
        _zero(F.sum(F.when(F.col("iso_code").isNull(), F.col("n")))).alias("null_iso_code"),
        _zero(F.sum(F.col("n") - F.col("keys"))).alias("duplicate_keys"),
        F.count_if(F.col("iso_code").isNotNull() & (F.col("cases") == 0)).alias("zero_case_areas"),
    )


def life_expectancy_profile(silver_life_expectancy: DataFrame) -> DataFrame:
    """One row: row_count, area_count, year_min, year_max, null_iso_code,
    out_of_range and duplicate_keys of silver life expectancy."""
    lo, hi = LIFE_EXPECTANCY_RANGE
    value = F.col("life_expectancy")
    per_key = silver_life_expectancy.groupBy("iso_code", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((value < lo) | (value > hi)).alias("out_of_range"),
    )
    per_area = per_key.groupBy("iso_code").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("out_of_range").alias("out_of_range"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )
    return per_area.agg(
        _zero(F.sum("n")).alias("row_count"),
        F.count("iso_code").alias("area_count"),
        F.min("year_min").alias("year_min"),
        F.max("year_max").alias("year_max"),
        _zero(F.sum(F.when(F.col("iso_code").isNull(), F.col("n")))).alias("null_iso_code"),
        _zero(F.sum("out_of_range")).alias("out_of_range"),
        _zero(F.sum(F.col("n") - F.col("keys"))).alias("duplicate_keys"),
    )


def vaccination_profile(silver_vaccination: DataFrame) -> DataFrame:
    """One row: row_count, area_count, date_min, date_max, null_total_vaccinations,
    null_total_vaccinations_pct, duplicate_keys and mean_max_vaccine_types."""
    per_key = silver_vaccination.groupBy("iso_code", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("total_vaccinations").isNull()).alias("null_total"),
        F.max("num_vaccine_types").alias("max_types"),
    )
    per_area = per_key.groupBy("iso_code").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("null_total").alias("null_total"),
        F.max("max_types").alias("max_types"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )
    profile = per_area.agg(
        _zero(F.sum("n")).alias("row_count"),
        F.count("iso_code").alias("area_count"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        _zero(F.sum("null_total")).alias("null_total_vaccinations"),
        _zero(F.sum(F.col("n") - F.col("keys"))).alias("duplicate_keys"),
        F.avg(F.when(F.col("iso_code").isNotNull(), F.col("max_types"))).alias("mean_max"),
    )
    return profile.select(
        "row_count", "area_count", "date_min", "date_max", "null_total_vaccinations",
        round_half_even(null_share_percent("null_total_vaccinations", "row_count")).alias("null_total_vaccinations_pct"),
        "duplicate_keys",
        round_half_even(F.col("mean_max")).alias("mean_max_vaccine_types"),
    )


def null_share_percent(nulls: str, rows: str) -> Column:
    """(nulls / rows) * 100, null for zero rows."""
    return F.try_divide(F.col(nulls).cast("double"), F.col(rows).cast("double")) * F.lit(100.0)


def coverage_counts(membership: DataFrame) -> DataFrame:
    """Five overlap counts from per-key membership flags of cases (C), life expectancy (L), vaccination (V)."""
    c, l, v = F.col("in_cases"), F.col("in_life_expectancy"), F.col("in_vaccination")
    return membership.agg(
        F.count_if(c & l).alias("cases_and_life"),
        F.count_if(c & l & v).alias("all_three"),
        F.count_if(c & ~l).alias("cases_not_life"),
        F.count_if(l & ~c).alias("life_not_cases"),
        F.count_if(c & ~v).alias("cases_not_vaccination"),
    )


def source_membership(silver: Mapping[str, DataFrame]) -> DataFrame:
    return key_membership({name: silver[name] for name in SOURCES})


# position, section, metric, column in the section's profile, rendered as a date
METRIC_LAYOUT = (
    (1, "cases", "row_count", False), (2, "cases", "area_count", False),
    (3, "cases", "date_min", True), (4, "cases", "date_max", True),
    (5, "cases", "negative_new_cases", False), (6, "cases", "null_iso_code", False),
    (7, "cases", "duplicate_keys", False), (8, "cases", "zero_case_areas", False),
    (9, "life_expectancy", "row_count", False), (10, "life_expectancy", "area_count", False),
    (11, "life_expectancy", "year_min", False), (12, "life_expectancy", "year_max", False),
    (13, "life_expectancy", "null_iso_code", False), (14, "life_expectancy", "out_of_range", False),
    (15, "life_expectancy", "duplicate_keys", False),
    (16, "vaccination", "row_count", False), (17, "vaccination", "area_count", False),
    (18, "vaccination", "date_min", True), (19, "vaccination", "date_max", True),
    (20, "vaccination", "null_total_vaccinations", False),
    (21, "vaccination", "null_total_vaccinations_pct", False),
    (22, "vaccination", "duplicate_keys", False), (23, "vaccination", "mean_max_vaccine_types", False),
    (24, "coverage", "cases_and_life", False), (25, "coverage", "all_three", False),
    (26, "coverage", "cases_not_life", False), (27, "coverage", "life_not_cases", False),
    (28, "coverage", "cases_not_vaccination", False),
)


def _metric_rows(profile: DataFrame, section: str) -> DataFrame:
    entries = [
        F.struct(
            F.lit(pos).cast("int").alias("position"),
            F.lit(sec).alias("section"),
            F.lit(metric).alias("metric"),
            (F.lit(None).cast("double") if is_date else F.col(metric).cast("double")).alias("value_num"),
            (F.date_format(F.col(metric), "yyyy-MM-dd") if is_date else F.lit(None).cast("string")).alias("value_text"),
        )
        for pos, sec, metric, is_date in METRIC_LAYOUT
        if sec == section
    ]
    return profile.select(F.inline(F.array(*entries)))


PROFILES = {"cases": cases_profile, "life_expectancy": life_expectancy_profile, "vaccination": vaccination_profile}


def section_metrics(source: str, silver_table: DataFrame) -> DataFrame:
    """The metric rows of one source's section, from that source's silver table alone."""
    return _metric_rows(PROFILES[source](silver_table), source)


def area_set(silver_table: DataFrame) -> DataFrame:
    """The distinct non-null areas of a silver table (one column, iso_code)."""
    return silver_table.select("iso_code").filter(F.col("iso_code").isNotNull()).distinct()


def coverage_metrics(area_sets: Mapping[str, DataFrame]) -> DataFrame:
    """The coverage section's metric rows from each source's set of areas."""
    return _metric_rows(coverage_counts(key_membership({name: area_sets[name] for name in SOURCES})), "coverage")


def quality_metrics(
    silver_cases: DataFrame,
    silver_life_expectancy: DataFrame,
    silver_vaccination: DataFrame,
    area_rows: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The 28 metric rows (position, section, metric, value_num, value_text).

    Dates go to value_text as YYYY-MM-DD; every other value to value_num.
    `area_rows` may give cheaper tables with the same areas per source, for
    the coverage section.
    """
    silver = area_rows or {
        "cases": silver_cases, "life_expectancy": silver_life_expectancy, "vaccination": silver_vaccination
    }
    parts = [
        _metric_rows(cases_profile(silver_cases), "cases"),
        _metric_rows(life_expectancy_profile(silver_life_expectancy), "life_expectancy"),
        _metric_rows(vaccination_profile(silver_vaccination), "vaccination"),
        _metric_rows(coverage_counts(source_membership(silver)), "coverage"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_lines(metrics: DataFrame) -> DataFrame:
    """Render metric rows as report text lines with an ordering column `line_no`.

    Section banners and values are laid out as labelled lines, one per metric,
    with a note on filling and one on joins; the 28 rows make a fixed-size result.
    """
    value = F.coalesce(
        F.col("value_text"),
        F.when(F.col("value_num") == F.floor(F.col("value_num")), F.format_number(F.col("value_num"), 0))
        .otherwise(F.col("value_num").cast("string")),
        F.lit("n/a"),
    )
    value = F.regexp_replace(value, ",", "")
    first_in_section = F.col("position").isin(1, 9, 16, 24)
    body = metrics.select(
        (F.col("position") * 2 + 1).alias("line_no"),
        F.concat(F.lit("  "), F.col("metric"), F.lit(": "), value).alias("line"),
    )
    headers = metrics.filter(first_in_section).select(
        (F.col("position") * 2).alias("line_no"),
        F.concat(F.lit("[ "), F.col("section"), F.lit(" ]")).alias("line"),
    )
    spark = metrics.sparkSession
    fixed = spark.createDataFrame(
        [
            (0, "=== DATA QUALITY REPORT ==="),
            (44, "Decision: cumulative columns are filled forward per area; days without a report are 0 in daily columns"),
            (58, "Decision: cases and life expectancy are joined inner; vaccination left, to keep areas without vaccination data"),
            (1000, "=== END OF REPORT ==="),
        ],
        "line_no int, line string",
    )
    return body.unionByName(headers).unionByName(fixed)


# Reference SQL (DuckDB) for the profiles, over the silver tables named
# silver_cases, silver_life_expectancy and silver_vaccination.
QUALITY_METRICS_BODY_SQL = """
SELECT * FROM (WITH c AS (
  SELECT count(*) AS row_count, count(DISTINCT iso_code) AS area_count,
         min(date) AS date_min, max(date) AS date_max,
         count(*) FILTER (WHERE new_cases < 0) AS negative_new_cases,
         count(*) FILTER (WHERE iso_code IS NULL) AS null_iso_code,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT iso_code, date FROM silver_cases)) AS duplicate_keys,
         (SELECT count(*) FROM (SELECT iso_code, coalesce(sum(new_cases), 0) s FROM silver_cases
                                WHERE iso_code IS NOT NULL GROUP BY iso_code) WHERE s = 0) AS zero_case_areas
  FROM silver_cases),
l AS (
  SELECT count(*) AS row_count, count(DISTINCT iso_code) AS area_count, min(year) AS year_min, max(year) AS year_max,
         count(*) FILTER (WHERE iso_code IS NULL) AS null_iso_code,
         count(*) FILTER (WHERE life_expectancy < 30 OR life_expectancy > 100) AS out_of_range,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT iso_code, year FROM silver_life_expectancy)) AS duplicate_keys
  FROM silver_life_expectancy),
v AS (
  SELECT count(*) AS row_count, count(DISTINCT iso_code) AS area_count, min(date) AS date_min, max(date) AS date_max,
         count(*) FILTER (WHERE total_vaccinations IS NULL) AS null_total_vaccinations,
         round_even(count(*) FILTER (WHERE total_vaccinations IS NULL) / nullif(count(*), 0) * 100 * 10, 0) / 10
             AS null_total_vaccinations_pct,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT iso_code, date FROM silver_vaccination)) AS duplicate_keys,
         (SELECT round_even(avg(m) * 10, 0) / 10 FROM (SELECT max(num_vaccine_types) m FROM silver_vaccination
                                  WHERE iso_code IS NOT NULL GROUP BY iso_code)) AS mean_max_vaccine_types
  FROM silver_vaccination),
keys AS (
  SELECT iso_code, bool_or(s = 'c') ic, bool_or(s = 'l') il, bool_or(s = 'v') iv FROM (
    SELECT iso_code, 'c' s FROM silver_cases UNION ALL SELECT iso_code, 'l' FROM silver_life_expectancy
    UNION ALL SELECT iso_code, 'v' FROM silver_vaccination) WHERE iso_code IS NOT NULL GROUP BY iso_code),
k AS (
  SELECT count(*) FILTER (WHERE ic AND il) cases_and_life, count(*) FILTER (WHERE ic AND il AND iv) all_three,
         count(*) FILTER (WHERE ic AND NOT il) cases_not_life, count(*) FILTER (WHERE il AND NOT ic) life_not_cases,
         count(*) FILTER (WHERE ic AND NOT iv) cases_not_vaccination FROM keys)
SELECT * FROM (
  SELECT 1 AS position, 'cases' AS section, 'row_count' AS metric, CAST(row_count AS DOUBLE) AS value_num, CAST(NULL AS VARCHAR) AS value_text FROM c
  UNION ALL SELECT 2, 'cases', 'area_count', area_count, NULL FROM c
  UNION ALL SELECT 3, 'cases', 'date_min', NULL, strftime(date_min, '%Y-%m-%d') FROM c
  UNION ALL SELECT 4, 'cases', 'date_max', NULL, strftime(date_max, '%Y-%m-%d') FROM c
  UNION ALL SELECT 5, 'cases', 'negative_new_cases', negative_new_cases, NULL FROM c
  UNION ALL SELECT 6, 'cases', 'null_iso_code', null_iso_code, NULL FROM c
  UNION ALL SELECT 7, 'cases', 'duplicate_keys', duplicate_keys, NULL FROM c
  UNION ALL SELECT 8, 'cases', 'zero_case_areas', zero_case_areas, NULL FROM c
  UNION ALL SELECT 9, 'life_expectancy', 'row_count', row_count, NULL FROM l
  UNION ALL SELECT 10, 'life_expectancy', 'area_count', area_count, NULL FROM l
  UNION ALL SELECT 11, 'life_expectancy', 'year_min', year_min, NULL FROM l
  UNION ALL SELECT 12, 'life_expectancy', 'year_max', year_max, NULL FROM l
  UNION ALL SELECT 13, 'life_expectancy', 'null_iso_code', null_iso_code, NULL FROM l
  UNION ALL SELECT 14, 'life_expectancy', 'out_of_range', out_of_range, NULL FROM l
  UNION ALL SELECT 15, 'life_expectancy', 'duplicate_keys', duplicate_keys, NULL FROM l
  UNION ALL SELECT 16, 'vaccination', 'row_count', row_count, NULL FROM v
  UNION ALL SELECT 17, 'vaccination', 'area_count', area_count, NULL FROM v
  UNION ALL SELECT 18, 'vaccination', 'date_min', NULL, strftime(date_min, '%Y-%m-%d') FROM v
  UNION ALL SELECT 19, 'vaccination', 'date_max', NULL, strftime(date_max, '%Y-%m-%d') FROM v
  UNION ALL SELECT 20, 'vaccination', 'null_total_vaccinations', null_total_vaccinations, NULL FROM v
  UNION ALL SELECT 21, 'vaccination', 'null_total_vaccinations_pct', null_total_vaccinations_pct, NULL FROM v
  UNION ALL SELECT 22, 'vaccination', 'duplicate_keys', duplicate_keys, NULL FROM v
  UNION ALL SELECT 23, 'vaccination', 'mean_max_vaccine_types', mean_max_vaccine_types, NULL FROM v
  UNION ALL SELECT 24, 'coverage', 'cases_and_life', cases_and_life, NULL FROM k
  UNION ALL SELECT 25, 'coverage', 'all_three', all_three, NULL FROM k
  UNION ALL SELECT 26, 'coverage', 'cases_not_life', cases_not_life, NULL FROM k
  UNION ALL SELECT 27, 'coverage', 'life_not_cases', life_not_cases, NULL FROM k
  UNION ALL SELECT 28, 'coverage', 'cases_not_vaccination', cases_not_vaccination, NULL FROM k
))
"""


def _with_silver(body: str) -> str:
    from panelworks.plans.gold import _with_silver as with_silver

    return with_silver(body)


QUALITY_METRICS_SQL = _with_silver(QUALITY_METRICS_BODY_SQL)
