"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from panelworks import jobs
from panelworks.plans import analysis, gold, overview, quality, silver
from panelworks.sources import cases, indicator, vaccination
from tests.reference import assert_matches_sql

ROW = jobs.ROW_LEVEL_SQL

CASES = {
    "read_case_reports": (jobs.read_case_reports, cases.CASE_REPORTS_SQL),
    "read_vaccination_csv": (jobs.read_vaccination_csv, vaccination.VACCINATION_REPORTS_SQL),
    "fetch_indicator_responses": (jobs.fetch_indicator_responses, indicator.SUCCESSFUL_RESPONSES_SQL),
    "flatten_indicator_feed": (jobs.flatten_indicator_feed, indicator.FLATTENED_FEED_SQL),
    "indicator_feed_failures": (jobs.indicator_feed_failures, indicator.FEED_FAILURES_SQL),
    "parse_report_dates": (jobs.parse_report_dates, ROW["parse_report_dates"]),
    "count_vaccine_items": (jobs.count_vaccine_items, ROW["count_vaccine_items"]),
    "cases_zero_fill": (jobs.cases_zero_fill, ROW["cases_zero_fill"]),
    "vaccination_daily_zero_fill": (jobs.vaccination_daily_zero_fill, ROW["vaccination_daily_zero_fill"]),
    "dedup_case_reports": (jobs.dedup_case_reports, ROW["dedup_case_reports"]),
    "dedup_vaccination_reports": (jobs.dedup_vaccination_reports, ROW["dedup_vaccination_reports"]),
    "drop_null_case_keys": (jobs.drop_null_case_keys, ROW["drop_null_case_keys"]),
    "exclude_aggregate_areas": (jobs.exclude_aggregate_areas, ROW["exclude_aggregate_areas"]),
    "indicator_country_both_sexes": (jobs.indicator_country_both_sexes, ROW["indicator_country_both_sexes"]),
    "indicator_rename_select": (jobs.indicator_rename_select, ROW["indicator_rename_select"]),
    "vaccination_drop_source_columns": (jobs.vaccination_drop_source_columns, ROW["vaccination_drop_source_columns"]),
    "forward_fill_vaccination": (jobs.forward_fill_vaccination, ROW["forward_fill_vaccination"]),
    "silver_cases": (jobs.silver_cases, silver.SILVER_CASES_SQL),
    "silver_life_expectancy": (jobs.silver_life_expectancy, silver.SILVER_LIFE_EXPECTANCY_SQL),
    "silver_vaccination": (jobs.silver_vaccination, silver.SILVER_VACCINATION_SQL),
    "cases_yearly": (jobs.cases_yearly, gold.CASES_YEARLY_SQL),
    "vaccination_yearly": (jobs.vaccination_yearly, gold.VACCINATION_YEARLY_SQL),
    "first_population_per_year": (jobs.first_population_per_year, ROW["first_population_per_year"]),
    "latest_life_expectancy": (jobs.latest_life_expectancy, gold.LATEST_LIFE_EXPECTANCY_SQL),
    "join_cases_life_expectancy": (jobs.join_cases_life_expectancy, ROW["join_cases_life_expectancy"]),
    "join_vaccination_yearly": (jobs.join_vaccination_yearly, ROW["join_vaccination_yearly"]),
    "per_capita_rates": (jobs.per_capita_rates, ROW["per_capita_rates"]),
    "gold_country_year": (jobs.gold_country_year, gold.GOLD_COUNTRY_YEAR_SQL),
    "quality_metrics": (jobs.quality_metrics, quality.QUALITY_METRICS_SQL),
    "row_counts_per_source": (jobs.row_counts_per_source, overview.ROW_COUNTS_PER_SOURCE_SQL),
    "distinct_areas_per_source": (jobs.distinct_areas_per_source, overview.DISTINCT_AREAS_PER_SOURCE_SQL),
    "distinct_area_counts": (jobs.distinct_area_counts, overview.DISTINCT_AREA_COUNTS_SQL),
    "date_ranges_per_source": (jobs.date_ranges_per_source, overview.DATE_RANGES_PER_SOURCE_SQL),
    "shared_area_keys": (jobs.shared_area_keys, overview.SHARED_AREA_KEYS_SQL),
    "missing_area_keys": (jobs.missing_area_keys, overview.MISSING_AREA_KEYS_SQL),
    "source_coverage": (jobs.source_coverage, overview.SOURCE_COVERAGE_SQL),
    "mean_max_vaccine_types": (jobs.mean_max_vaccine_types, overview.MEAN_MAX_VACCINE_TYPES_SQL),
    "vaccination_null_share": (jobs.vaccination_null_share, overview.VACCINATION_NULL_SHARE_SQL),
    "negative_new_cases": (jobs.negative_new_cases, overview.NEGATIVE_NEW_CASES_SQL),
    "life_expectancy_out_of_range": (jobs.life_expectancy_out_of_range, overview.LIFE_EXPECTANCY_OUT_OF_RANGE_SQL),
    "zero_case_areas": (jobs.zero_case_areas, overview.ZERO_CASE_AREAS_SQL),
    "null_counts_per_column": (jobs.null_counts_per_column, ROW["null_counts_per_column"]),
    "duplicate_key_counts": (jobs.duplicate_key_counts, ROW["duplicate_key_counts"]),
    "daily_country_panel": (jobs.daily_country_panel, analysis.DAILY_COUNTRY_PANEL_SQL),
    "region_year_summary": (jobs.region_year_summary, analysis.REGION_YEAR_SUMMARY_SQL),
    "health_correlations": (jobs.health_correlations, analysis.HEALTH_CORRELATIONS_SQL),
    "life_expectancy_shift": (jobs.life_expectancy_shift, analysis.LIFE_EXPECTANCY_SHIFT_SQL),
    "report_revisions_yearly": (jobs.report_revisions_yearly, analysis.REPORT_REVISIONS_YEARLY_SQL),
    "quality_findings": (jobs.quality_findings, analysis.QUALITY_FINDINGS_SQL),
    "area_directory": (jobs.area_directory, analysis.AREA_DIRECTORY_SQL),
    "vaccine_rollout_monthly": (jobs.vaccine_rollout_monthly, analysis.VACCINE_ROLLOUT_MONTHLY_SQL),
    "export_gold_csv_by_year": (jobs.export_gold_csv_by_year, gold.GOLD_COUNTRY_YEAR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    root = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, root), root, sql)
