"""Per-source overviews of the cleaned tables: counts, ranges and key sets.

Each function takes the three silver tables as a mapping from source name
('cases', 'life_expectancy', 'vaccination') to DataFrame and returns one
small result.  Exact distinct counts come from grouping by the key, which
combines map-side, not from collecting key sets anywhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions import round_half_even
from panelworks.plans.quality import SOURCES, coverage_counts, null_share_percent, source_membership


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts_per_source(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source: its row count, nulls included (0 for an empty table)."""
    return _union([
        silver[s].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("source"), "rows") for s in SOURCES
    ])


def distinct_areas_per_source(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source and distinct non-null iso_code of its table."""
    return _union([
        silver[s].select(F.lit(s).alias("source"), "iso_code").filter(F.col("iso_code").isNotNull()) for s in SOURCES
    ]).distinct()


def distinct_area_counts(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Exact number of distinct non-null iso_code values per source."""
    return distinct_areas_per_source(silver).groupBy("source").agg(F.count(F.lit(1)).alias("areas")).join(
        _sources_frame(silver), "source", "right"
    ).select("source", F.coalesce(F.col("areas"), F.lit(0)).cast("bigint").alias("areas"))


def approx_distinct_areas(silver: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct areas per source, for cheap monitoring.

    Each source is one aggregate whose sketch combines map-side, so the cost
    is one scan and no shuffle of the keys.  The default 1% relative
    standard deviation keeps estimates well within 5% of the exact count.
    """
    return _union([
        silver[s].agg(F.approx_count_distinct("iso_code", rsd).cast("double").alias("areas"))
        .select(F.lit(s).alias("source"), "areas")
        for s in SOURCES
    ])


def _sources_frame(silver: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(silver.values())).sparkSession
    return spark.createDataFrame([(s,) for s in SOURCES], "source string")


def date_ranges_per_source(silver: Mapping[str, DataFrame]) -> DataFrame:
    """First and last day of cases and vaccination; first and last year of life expectancy."""
    def dates(s):
        return silver[s].agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")).select(
            F.lit(s).alias("source"), "first_date", "last_date",
            F.lit(None).cast("int").alias("first_year"), F.lit(None).cast("int").alias("last_year"),
        )
    years = silver["life_expectancy"].agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")).select(
        F.lit("life_expectancy").alias("source"), F.lit(None).cast("date").alias("first_date"),
        F.lit(None).cast("date").alias("last_date"), F.col("first_year").cast("int"), F.col("last_year").cast("int"),
    )
    return _union([dates("cases"), years, dates("vaccination")])


def shared_area_keys(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Areas in both cases and life expectancy, flagged when vaccination has them too."""
    m = source_membership(silver)
    return m.filter(F.col("in_cases") & F.col("in_life_expectancy")).select(
        "iso_code", F.col("in_vaccination").alias("in_vaccination")
    )


def missing_area_keys(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Areas one source has and another lacks, one row per kind and code."""
    m = source_membership(silver)
    c, l, v = F.col("in_cases"), F.col("in_life_expectancy"), F.col("in_vaccination")
    kinds = F.array(
        F.when(c & ~l, F.lit("cases_not_life")),
        F.when(l & ~c, F.lit("life_not_cases")),
        F.when(c & ~v, F.lit("cases_not_vaccination")),
    )
    return m.select(F.explode(F.array_compact(kinds)).alias("kind"), "iso_code")


def source_coverage(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Five overlap counts of the sources' area sets."""
    return coverage_counts(source_membership(silver))


def mean_max_vaccine_types(silver_vaccination: DataFrame) -> DataFrame:
    """Unweighted mean over areas of each area's largest vaccine-product count."""
    per_area = silver_vaccination.filter(F.col("iso_code").isNotNull()).groupBy("iso_code").agg(
        F.max("num_vaccine_types").alias("m")
    )
    return per_area.agg(F.avg("m").alias("mean_max")).select(
        "mean_max", round_half_even(F.col("mean_max")).alias("mean_max_rounded")
    )


def vaccination_null_share(silver_vaccination: DataFrame) -> DataFrame:
    """Rows still lacking total_vaccinations after the fill, and their share to one decimal."""
    counts = silver_vaccination.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("total_vaccinations").isNull()).alias("null_count")
    )
    return counts.select("rows", "null_count", round_half_even(null_share_percent("null_count", "rows")).alias("null_pct"))


def negative_new_cases(silver_cases: DataFrame) -> DataFrame:
    return silver_cases.agg(F.count_if(F.col("new_cases") < 0).alias("negative_rows"))


def life_expectancy_out_of_range(silver_life_expectancy: DataFrame, lo: float = 30.0, hi: float = 100.0) -> DataFrame:
    value = F.col("life_expectancy")
    return silver_life_expectancy.agg(F.count_if((value < lo) | (value > hi)).alias("out_of_range"))


def zero_case_areas(silver_cases: DataFrame) -> DataFrame:
    """Number of areas whose new cases add up to exactly zero over their whole history."""
    per_area = silver_cases.filter(F.col("iso_code").isNotNull()).groupBy("iso_code").agg(
        F.coalesce(F.sum("new_cases"), F.lit(0.0)).alias("total")
    )
    return per_area.agg(F.count_if(F.col("total") == 0).alias("zero_case_areas"))


# Reference SQL (DuckDB) over silver tables named silver_cases,
# silver_life_expectancy and silver_vaccination.
_SILVER_UNION_SQL = (
    "SELECT 'cases' AS source, iso_code FROM silver_cases UNION ALL "
    "SELECT 'life_expectancy', iso_code FROM silver_life_expectancy UNION ALL "
    "SELECT 'vaccination', iso_code FROM silver_vaccination"
)
ROW_COUNTS_PER_SOURCE_BODY_SQL = f"SELECT source, count(*) AS rows FROM ({_SILVER_UNION_SQL}) GROUP BY source"
DISTINCT_AREAS_PER_SOURCE_BODY_SQL = (
    f"SELECT DISTINCT source, iso_code FROM ({_SILVER_UNION_SQL}) WHERE iso_code IS NOT NULL"
)
DISTINCT_AREA_COUNTS_BODY_SQL = f"SELECT source, count(DISTINCT iso_code) AS areas FROM ({_SILVER_UNION_SQL}) GROUP BY source"
DATE_RANGES_PER_SOURCE_BODY_SQL = """
SELECT 'cases' AS source, min(date) AS first_date, max(date) AS last_date, CAST(NULL AS INTEGER) AS first_year,
       CAST(NULL AS INTEGER) AS last_year FROM silver_cases
UNION ALL SELECT 'life_expectancy', NULL, NULL, min(year), max(year) FROM silver_life_expectancy
UNION ALL SELECT 'vaccination', min(date), max(date), NULL, NULL FROM silver_vaccination
"""
_MEMBERSHIP_SQL = f"""
SELECT iso_code, bool_or(source = 'cases') AS c, bool_or(source = 'life_expectancy') AS l,
       bool_or(source = 'vaccination') AS v
FROM ({_SILVER_UNION_SQL}) WHERE iso_code IS NOT NULL GROUP BY iso_code
"""
SHARED_AREA_KEYS_BODY_SQL = f"SELECT iso_code, v AS in_vaccination FROM ({_MEMBERSHIP_SQL}) WHERE c AND l"
MISSING_AREA_KEYS_BODY_SQL = f"""
SELECT 'cases_not_life' AS kind, iso_code FROM ({_MEMBERSHIP_SQL}) WHERE c AND NOT l
UNION ALL SELECT 'life_not_cases', iso_code FROM ({_MEMBERSHIP_SQL}) WHERE l AND NOT c
UNION ALL SELECT 'cases_not_vaccination', iso_code FROM ({_MEMBERSHIP_SQL}) WHERE c AND NOT v
"""
SOURCE_COVERAGE_BODY_SQL = f"""
SELECT count(*) FILTER (WHERE c AND l) AS cases_and_life, count(*) FILTER (WHERE c AND l AND v) AS all_three,
       count(*) FILTER (WHERE c AND NOT l) AS cases_not_life, count(*) FILTER (WHERE l AND NOT c) AS life_not_cases,
       count(*) FILTER (WHERE c AND NOT v) AS cases_not_vaccination
FROM ({_MEMBERSHIP_SQL})
"""
MEAN_MAX_VACCINE_TYPES_BODY_SQL = """
SELECT avg(m) AS mean_max, round_even(avg(m) * 10, 0) / 10 AS mean_max_rounded
FROM (SELECT max(num_vaccine_types) AS m FROM silver_vaccination WHERE iso_code IS NOT NULL GROUP BY iso_code)
"""
VACCINATION_NULL_SHARE_BODY_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE total_vaccinations IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE total_vaccinations IS NULL) / nullif(count(*), 0) * 100 * 10, 0) / 10 AS null_pct
FROM silver_vaccination
"""
NEGATIVE_NEW_CASES_BODY_SQL = "SELECT count(*) FILTER (WHERE new_cases < 0) AS negative_rows FROM silver_cases"
LIFE_EXPECTANCY_OUT_OF_RANGE_BODY_SQL = (
    "SELECT count(*) FILTER (WHERE life_expectancy < 30 OR life_expectancy > 100) AS out_of_range "
    "FROM silver_life_expectancy"
)
ZERO_CASE_AREAS_BODY_SQL = """
SELECT count(*) FILTER (WHERE s = 0) AS zero_case_areas
FROM (SELECT iso_code, coalesce(sum(new_cases), 0) AS s FROM silver_cases WHERE iso_code IS NOT NULL GROUP BY iso_code)
"""


def _sql_over_raw() -> dict[str, str]:
    from panelworks.plans.gold import _with_silver

    return {
        name[: -len("_BODY_SQL")]: _with_silver(body)
        for name, body in globals().items()
        if name.endswith("_BODY_SQL")
    }


_RAW = _sql_over_raw()
ROW_COUNTS_PER_SOURCE_SQL = _RAW["ROW_COUNTS_PER_SOURCE"]
DISTINCT_AREAS_PER_SOURCE_SQL = _RAW["DISTINCT_AREAS_PER_SOURCE"]
DISTINCT_AREA_COUNTS_SQL = _RAW["DISTINCT_AREA_COUNTS"]
DATE_RANGES_PER_SOURCE_SQL = _RAW["DATE_RANGES_PER_SOURCE"]
SHARED_AREA_KEYS_SQL = _RAW["SHARED_AREA_KEYS"]
MISSING_AREA_KEYS_SQL = _RAW["MISSING_AREA_KEYS"]
SOURCE_COVERAGE_SQL = _RAW["SOURCE_COVERAGE"]
MEAN_MAX_VACCINE_TYPES_SQL = _RAW["MEAN_MAX_VACCINE_TYPES"]
VACCINATION_NULL_SHARE_SQL = _RAW["VACCINATION_NULL_SHARE"]
NEGATIVE_NEW_CASES_SQL = _RAW["NEGATIVE_NEW_CASES"]
LIFE_EXPECTANCY_OUT_OF_RANGE_SQL = _RAW["LIFE_EXPECTANCY_OUT_OF_RANGE"]
ZERO_CASE_AREAS_SQL = _RAW["ZERO_CASE_AREAS"]
