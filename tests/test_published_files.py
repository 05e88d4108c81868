"""Files and pages as publishers offer them, made up for the tests: CSV in any split, pages that fail or hang, odd JSON."""

from __future__ import annotations

import csv
import os
import random
import time

import pytest

from panelworks import jobs
from panelworks.plans import refresh
from panelworks.sinks.files import read_published, write_csv
from panelworks.sources import flatten_feed_records
from panelworks.sources.csv_files import read_csv_in_order
from panelworks.sources.indicator import classify_feed_responses
from panelworks.sources.tables import read_table
from tests.reference import normalized

TEXTS = ["a", " b ", "x,y", 'say "hi"', "two\nlines", "\n\n", 'é\r\n"q"\n', "", "NA", '"', "tail\n", "\rcr", "1.5"]


@pytest.fixture()
def split_size(spark):
    """Sets the size of file splits for one test."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}

    def set_to(size: int) -> None:
        for name, value in zip(names, (size, 0)):
            spark.conf.set(name, str(value))

    yield set_to
    for name, value in before.items():
        spark.conf.set(name, value)


def test_csv_rows_keep_their_order_and_text_in_any_split(spark, scratch, split_size):
    rng = random.Random(1)
    rows = [[str(i), *(rng.choice(TEXTS) for _ in range(3))] for i in range(2000)]
    for name, end, part in (("a.csv", "\n", rows[:1500]), ("b.csv", "\r\n", rows[1500:])):
        with open(os.path.join(scratch, name), "w", newline="") as file:
            csv.writer(file, lineterminator=end).writerows([["n", "A b", "c", "d"], *part])
    for size in (100, 3000, 1 << 27):
        split_size(size)
        found = read_csv_in_order(spark, scratch)
        assert found.columns == ["place", "n", "A b", "c", "d"]
        assert [tuple(r)[1:] for r in sorted(found.collect())] == [tuple(x or None for x in r) for r in rows]


@pytest.mark.parametrize("size", [20_000, 1 << 27])
def test_refresh_from_files_equals_gold(spark, data_root, scratch, split_size, size):
    root = os.path.join(data_root, "odd")
    cases = read_table(spark, root, "case_reports").orderBy("record_id").drop("record_id", "published_at")
    write_csv(cases.select(*reversed(cases.columns)), f"{scratch}/cases")
    write_csv(read_table(spark, root, "vaccination_reports").orderBy("line_id").drop("line_id"), f"{scratch}/vaccination")
    want = normalized(jobs.gold_country_year(spark, root).collect())
    split_size(size)
    feed = read_table(spark, root, "indicator_feed")
    found = refresh.refresh_from_files(spark, f"{scratch}/cases", f"{scratch}/vaccination", feed, f"{scratch}/out")
    assert normalized(found.collect()) == want
    silver = read_published(spark, f"{scratch}/out/silver_cases")
    assert "record_id" not in silver.columns and silver.count() == jobs.silver_cases(spark, root).count()


def test_json_that_repeats_a_member_name_lands_its_records(spark):
    bodies = {
        '{"a": 1, "a": 2, "value": [{"Id": 1, "Id": 2, "Value": "é \\"x\\"", "NumericValue": 71.30}, 5, null]}': None,
        '{"a": {"b": 1, "b": 1}}': "missing_value",
        '[{"a": 1, "a": 2, "value": []}]': "missing_value",
        '{"a": 1, "a": 2, "value": [{"Id": 9': "malformed_body",
        '{"a": 1, "a": 1, "value": []} []': "malformed_body",
    }
    feed = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id bigint, http_status int, body string")
    assert [r.reason for r in classify_feed_responses(feed).orderBy("response_id").collect()] == list(bodies.values())
    records = flatten_feed_records(feed).orderBy("item_index").collect()
    assert [(r.Id, r.Value, r.NumericValue) for r in records] == [(2, 'é "x"', 71.3), (None, None, None), (None, None, None)]
