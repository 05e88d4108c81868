"""Jobs that can be run again into the folder of an earlier run."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelworks import jobs
from panelworks.plans import gold, silver
from panelworks.sources import indicator
from tests.reference import assert_matches_sql


@pytest.fixture()
def recent(data_root, scratch):
    """The raw tables with only the case reports published in the last weeks, so that there are few batches."""
    source = os.path.join(data_root, "sf0.001")
    for name in ("case_reports", "vaccination_reports", "indicator_feed"):
        table = pq.read_table(f"{source}/{name}.parquet")
        if name == "case_reports":
            last = pc.max(table["published_at"]).as_py()
            table = table.filter(pc.greater(table["published_at"], last - timedelta(days=40)))
        pq.write_table(table, f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.merge_case_batches, silver.SILVER_CASES_SQL),
        (lambda *args: jobs.merge_vaccination_batches(*args, batches=2), silver.SILVER_VACCINATION_SQL),
        (jobs.incremental_gold_refresh, gold.GOLD_COUNTRY_YEAR_SQL),
        (jobs.indicator_feed_failures, indicator.FEED_FAILURES_SQL),
    ],
    ids=["cases", "vaccination", "gold", "failures"],
)
def test_second_run_into_the_same_folder_changes_nothing(spark, recent, job, sql):
    for _ in range(2):
        assert_matches_sql(job(spark, recent, f"{recent}/out"), recent, sql)
