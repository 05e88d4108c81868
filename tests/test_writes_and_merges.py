"""Jobs that write: exports, landing, refreshes and batch merges.

Each is checked against the reference SQL of the table it must equal, or by
a brute-force count over the same input, on the small and the odd tables.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from panelworks import jobs
from panelworks.plans import gold, overview, refresh, silver
from panelworks.sinks.files import read_published
from panelworks.sources import indicator, vaccination
from tests.reference import assert_matches_sql, duckdb_rows, normalized

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_gold_csv_reads_back_in_key_order(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    assert_matches_sql(jobs.export_gold_csv(spark, root, f"{scratch}/gold"), root, gold.GOLD_POSITIONED_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sort_gold_rows_numbers_rows_in_key_order(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_matches_sql(jobs.sort_gold_rows(spark, root), root, gold.GOLD_POSITIONED_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_silver_cases_csv_round_trip(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    assert_matches_sql(jobs.export_silver_cases_csv(spark, root, f"{scratch}/cases"), root, silver.SILVER_CASES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_indicator_feed_equals_flattened_feed(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    landed = jobs.land_indicator_feed(spark, root, f"{scratch}/landing")
    assert_matches_sql(landed, root, indicator.FLATTENED_FEED_SQL)


def test_read_vaccination_optional_present_and_absent(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    assert_matches_sql(jobs.read_vaccination_optional(spark, root), root, vaccination.VACCINATION_REPORTS_SQL)
    absent = jobs.read_vaccination_optional(spark, f"{scratch}/nothing-here")
    assert absent.count() == 0
    assert absent.columns == jobs.read_vaccination_optional(spark, root).columns


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_sources_counts(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    got = {r["source"]: r["rows_read"] for r in jobs.extract_sources(spark, root, f"{scratch}/extract").collect()}
    _, cases = duckdb_rows(root, "SELECT count(*) FROM case_reports")
    _, lines = duckdb_rows(root, "SELECT count(*) FROM vaccination_reports")
    _, records = duckdb_rows(root, f"SELECT count(*) FROM ({indicator.FLATTENED_FEED_SQL})")
    assert got == {"cases": cases[0][0], "vaccination": lines[0][0], "indicator": records[0][0]}


def test_extract_sources_reports_absent_source(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = jobs.extract.extract_sources(
        spark,
        f"{root}/case_reports.parquet",
        f"{scratch}/no-vaccination.parquet",
        f"{root}/indicator_feed.parquet",
        f"{scratch}/records",
        f"{scratch}/failures",
    )
    got = {r["source"]: r["rows_read"] for r in out.collect()}
    assert got["vaccination"] is None
    assert got["cases"] is not None


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_audit_accounts_for_every_row(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    rows = {(r["table_name"], r["step"]): r["rows"] for r in jobs.row_audit(spark, root, f"{scratch}/audit").collect()}
    sqls = {
        "cases": silver.SILVER_CASES_SQL,
        "vaccination": silver.SILVER_VACCINATION_SQL,
        "life_expectancy": silver.SILVER_LIFE_EXPECTANCY_SQL,
    }
    for table, sql in sqls.items():
        removed = sum(v for (t, step), v in rows.items() if t == table and step.endswith("_removed"))
        assert rows[(table, "read")] - removed == rows[(table, "written")]
        _, written = duckdb_rows(root, f"SELECT count(*) FROM ({sql})")
        assert rows[(table, "written")] == written[0][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_areas_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    _, exact = duckdb_rows(root, overview.DISTINCT_AREA_COUNTS_SQL)
    estimate = {r["source"]: r["areas"] for r in jobs.approx_distinct_areas(spark, root).collect()}
    assert set(estimate) == {s for s, _ in exact}
    for source, count in exact:
        assert abs(estimate[source] - count) <= 0.05 * count


def test_full_refresh_outputs_and_rerun(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = f"{scratch}/refresh"
    assert_matches_sql(jobs.full_refresh(spark, root, out), root, gold.GOLD_COUNTRY_YEAR_SQL)
    first = {name: normalized(df.collect()) for name, df in refresh.read_outputs(spark, out).items()}
    jobs.full_refresh(spark, root, out)
    second = {name: normalized(df.collect()) for name, df in refresh.read_outputs(spark, out).items()}
    assert first == second
    assert set(first) == set(refresh.OUTPUTS)


def test_full_refresh_rerun_after_stop_ignores_leftovers(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = f"{scratch}/refresh"

    class Stop(Exception):
        pass

    def stop_after_metrics(name):
        if name == "quality_metrics":
            raise Stop

    with pytest.raises(Stop):
        refresh.full_refresh(spark, root, out, after_output=stop_after_metrics)
    # A cut-off write: files where a gold version would go, never published.
    spark.range(3).write.parquet(f"{out}/gold_country_year/versions/000000000000001-unpublished")
    assert_matches_sql(refresh.full_refresh(spark, root, out), root, gold.GOLD_COUNTRY_YEAR_SQL)
    assert_matches_sql(read_published(spark, f"{out}/silver_cases"), root, silver.SILVER_CASES_SQL)


def test_merge_case_batches_equals_silver(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    assert_matches_sql(jobs.merge_case_batches(spark, root, f"{scratch}/m"), root, silver.SILVER_CASES_SQL)


def test_merge_vaccination_batches_equals_silver(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    merged = jobs.merge_vaccination_batches(spark, root, f"{scratch}/m")
    assert_matches_sql(merged, root, silver.SILVER_VACCINATION_SQL)


def test_merge_vaccination_batch_twice_changes_nothing(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    lines = jobs.read_vaccination_csv(spark, root)
    for _ in range(2):
        jobs.incremental.merge_vaccination_batch(spark, f"{scratch}/lines", f"{scratch}/silver", lines)
    merged = jobs.incremental.read_silver_vaccination(spark, f"{scratch}/silver")
    assert_matches_sql(merged, root, silver.SILVER_VACCINATION_SQL)


def test_incremental_gold_refresh_equals_full_build(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    assert_matches_sql(jobs.incremental_gold_refresh(spark, root, f"{scratch}/g"), root, gold.GOLD_COUNTRY_YEAR_SQL)


def test_month_batches_cover_every_report_once(spark, data_root, scratch):
    reports = jobs.read_case_reports(spark, os.path.join(data_root, "odd"))
    staged = jobs.stage_by_month(spark, reports, f"{scratch}/months")
    months = jobs.publication_months(staged)
    assert months == sorted(months)
    assert sum(jobs.month_batch(staged, m).count() for m in months) == reports.count()
    assert jobs.month_batch(staged, months[0]).columns == reports.columns


def test_line_ranges_cover_every_line_once(spark, data_root, scratch):
    lines = jobs.read_vaccination_csv(spark, os.path.join(data_root, "odd"))
    ranges = jobs.line_id_batches(lines, 10)
    staged = jobs.stage_by_line_range(spark, lines, ranges, f"{scratch}/ranges")
    counts = [staged.filter(staged[jobs.LINE_BATCH] == i).count() for i in range(len(ranges))]
    assert sum(counts) == lines.count()


def test_duckdb_is_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_report_renders_every_metric(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    metrics = jobs.quality_metrics(spark, root).orderBy("position").collect()
    lines = [r["line"] for r in jobs.quality_report(spark, root).orderBy("line_no").collect()]
    assert lines[0] == "=== DATA QUALITY REPORT ==="
    assert lines[-1].strip() == "=== END OF REPORT ==="
    body = [line for line in lines if line.startswith("  ")]
    assert len(body) == len(metrics) == 28
    for row, line in zip(metrics, body):
        label, value = line[2:].split(": ", 1)
        assert label == row["metric"]
        if row["value_text"] is not None:
            assert value == row["value_text"]
        elif row["value_num"] is None:
            assert value == "n/a"
        else:
            assert float(value) == pytest.approx(row["value_num"])
    notes = [i for i, line in enumerate(lines) if line.startswith("Decision: ")]
    assert [lines[i - 1].split(":")[0].strip() for i in notes] == ["null_total_vaccinations_pct", "cases_not_vaccination"]
    sections = [line.strip() for line in lines if line.strip().startswith("[ ")]
    assert sections == [f"[ {s} ]" for s in dict.fromkeys(r["section"] for r in metrics)]
