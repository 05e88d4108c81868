"""Properties of the core operators on generated rows.

Dedup and fill are idempotent and do not depend on the partition count; the
fill never changes a non-null value or carries a value across areas; the
key sets partition the union of keys; item counting matches Python's split.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelworks.functions import count_delimited_items
from panelworks.operators import forward_fill, keep_first, key_membership

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "id long, area string, date date, v double"

areas = st.sampled_from(["A", "B", "C", None])
days = st.one_of(st.none(), st.integers(0, 6).map(lambda d: dt.date(2021, 3, 1) + dt.timedelta(days=d)))
values = st.one_of(st.none(), st.floats(-5, 5, allow_nan=False).map(lambda x: round(x, 2)))
row_lists = st.lists(st.tuples(areas, days, values), min_size=0, max_size=40).map(
    lambda rows: [(i, a, d, v) for i, (a, d, v) in enumerate(rows)]
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=row_lists, parts=st.integers(1, 7))
def test_keep_first_is_idempotent_and_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    once = keep_first(df.repartition(parts), ["area", "date"], ["id"])
    assert _rows(keep_first(once, ["area", "date"], ["id"])) == _rows(once)
    assert _rows(once) == _rows(keep_first(df.coalesce(1), ["area", "date"], ["id"]))
    firsts = {}
    for i, a, d, v in rows:
        firsts.setdefault((a, d), (i, a, d, v))
    assert _rows(once) == sorted(firsts.values(), key=repr)


@SETTINGS
@given(rows=row_lists, parts=st.integers(1, 7))
def test_forward_fill_properties(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    filled = forward_fill(df.repartition(parts), ["area"], "date", "id", ["v"])
    got = {r["id"]: r for r in filled.collect()}
    assert sorted(got) == [r[0] for r in rows]
    for i, a, d, v in rows:
        assert got[i]["area"] == a and got[i]["date"] == d
        if v is not None:
            assert got[i]["v"] == v
        elif got[i]["v"] is not None:
            # The value came from an earlier row of the same area.
            assert any(a2 == a and v2 == got[i]["v"] for _, a2, _, v2 in rows)
    again = forward_fill(filled, ["area"], "date", "id", ["v"])
    assert _rows(again) == _rows(filled)
    assert _rows(filled) == _rows(forward_fill(df.coalesce(1), ["area"], "date", "id", ["v"]))


@SETTINGS
@given(
    left=st.lists(st.sampled_from(["A", "B", "C", "D", None]), max_size=12),
    right=st.lists(st.sampled_from(["B", "C", "E", None]), max_size=12),
)
def test_key_sets_partition_all_keys(spark, left, right):
    a = spark.createDataFrame([(k,) for k in left], "iso_code string")
    b = spark.createDataFrame([(k,) for k in right], "iso_code string")
    m = {r["iso_code"]: (r["in_a"], r["in_b"]) for r in key_membership({"a": a, "b": b}).collect()}
    keys_a, keys_b = {k for k in left if k is not None}, {k for k in right if k is not None}
    assert set(m) == keys_a | keys_b
    assert {k for k, (x, y) in m.items() if x and y} == keys_a & keys_b
    assert {k for k, (x, y) in m.items() if x and not y} == keys_a - keys_b


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="ab, ", max_size=8)), max_size=10))
def test_count_delimited_items_matches_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    got = dict(df.select("id", count_delimited_items("t").alias("n")).collect())
    for i, t in enumerate(texts):
        assert got[i] == (None if t is None else len(t.split(",")))


def test_count_delimited_items_handles_empty_and_repeated(spark):
    df = spark.createDataFrame([("",), ("a,,a",), (",",)], "t string")
    assert [r[0] for r in df.select(count_delimited_items(F.col("t"))).collect()] == [1, 3, 2]
