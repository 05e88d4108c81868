"""Forward fill against a brute-force fill, including one hot area-day of many copies."""

from __future__ import annotations

import datetime as dt

from panelworks.operators import forward_fill


def brute_force(rows, columns):
    """Fill each column from the nearest earlier row of the same entity, in (date nulls last, id) order."""
    ordered = sorted(rows, key=lambda r: (r["area"] is not None, r["area"] or "", r["date"] is None, r["date"] or dt.date.min, r["id"]))
    last, out = {}, {}
    for r in ordered:
        filled = dict(r)
        for c in columns:
            key = (r["area"], c)
            if r[c] is None:
                filled[c] = last.get(key)
            else:
                last[key] = r[c]
        out[r["id"]] = filled
    return out


def test_forward_fill_matches_brute_force_with_a_hot_day(spark):
    day = dt.date(2021, 1, 1)
    rows = []
    # A hot area-day: 3000 copies of one day, most without values.
    for i in range(3000):
        rows.append({"id": i, "area": "AAA", "date": day, "a": float(i) if i % 700 == 0 else None, "b": None})
    # Odd rows: a null area, a null date, leading nulls, values on later days only.
    rows += [
        {"id": 5000, "area": "AAA", "date": dt.date(2020, 12, 31), "a": None, "b": 1.0},
        {"id": 5001, "area": "AAA", "date": dt.date(2021, 1, 2), "a": None, "b": None},
        {"id": 5002, "area": "AAA", "date": None, "a": None, "b": None},
        {"id": 5003, "area": None, "date": day, "a": 7.0, "b": None},
        {"id": 5004, "area": None, "date": dt.date(2021, 1, 5), "a": None, "b": None},
        {"id": 5005, "area": "BBB", "date": day, "a": None, "b": None},
        {"id": 5006, "area": "BBB", "date": dt.date(2021, 1, 3), "a": 2.0, "b": 3.0},
        {"id": 5007, "area": "BBB", "date": dt.date(2021, 1, 4), "a": None, "b": None},
    ]
    df = spark.createDataFrame(rows, "id long, area string, date date, a double, b double").repartition(16)
    got = {r["id"]: r.asDict() for r in forward_fill(df, ["area"], "date", "id", ["a", "b"]).collect()}
    want = brute_force(rows, ["a", "b"])
    assert got == want
