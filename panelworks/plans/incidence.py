"""From reported counts to the course of an epidemic: daily incidence, reproduction numbers, waves.

All of it starts from silver cases, with at most one row per area and day, so
windows over an area are bounded by the days of the panel.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.plans.silver import SILVER_CASES_SQL

FIRST_WEEKLY_TOTAL = dt.date(2023, 1, 8)
SERIAL_DAYS = 14
SERIAL_DECAY = 2.5
EARLIER_DAYS = 20
WAVE = (
    "iso_code string, peak_week date, start_week date, end_week date, cases double, deaths double, max_hosp_patients double"
)


def _without_corrections(total: str) -> tuple[Column, Column]:
    """The running total of a count, and the smallest one on that or any later day, at least 0."""
    area = Window.partitionBy("iso_code").orderBy("date")
    running = F.sum(total).over(area.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lowest = F.min(f"_{total}").over(area.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return running, F.greatest(lowest, F.lit(0.0))


def daily_incidence(silver_cases: DataFrame) -> DataFrame:
    """Cases and deaths of each area and day, without negative corrections or weekly totals.

    A correction lowers the days before it, latest first, until it is used
    up.  A Sunday's figure is spread evenly over its week once areas report
    weekly.  `reported_cases` and `reported_deaths` keep the silver values,
    null on days that only got a share.
    """
    area = Window.partitionBy("iso_code").orderBy("date")
    counts = {"cases": "new_cases", "deaths": "new_deaths"}
    days = silver_cases.where("date is not null").select("iso_code", "date", *counts.values())
    totals = {c: _without_corrections(c) for c in counts.values()}
    days = days.withColumns({f"_{c}": running for c, (running, _) in totals.items()})
    days = days.withColumns({f"_{c}": lowest for c, (_, lowest) in totals.items()})
    risen = days.select("*", *[(F.col(f"_{c}") - F.coalesce(F.lag(f"_{c}").over(area), F.lit(0.0))).alias(n) for n, c in counts.items()])
    weekly = (F.dayofweek("date") == 1) & (F.col("date") >= F.lit(FIRST_WEEKLY_TOTAL))
    week = F.when(weekly, F.sequence(F.date_sub("date", 6), "date", F.expr("interval 1 day"))).otherwise(F.array("date"))
    shares = risen.withColumn("day", F.explode(week)).select(
        "iso_code",
        F.col("day").alias("date"),
        *[F.when(F.col("day") == F.col("date"), F.col(c)).alias(f"reported_{n}") for n, c in counts.items()],
        *[(F.col(n) / F.when(weekly, 7.0).otherwise(1.0)).alias(n) for n in counts],
    )
    return shares.groupBy("iso_code", "date").agg(
        *[F.max(f"reported_{n}").alias(f"reported_{n}") for n in counts], *[F.sum(n).alias(n) for n in counts]
    )


def serial_weights() -> list[float]:
    """How likely a case infects another 1, 2, ... days later; they sum to 1."""
    raw = [s * math.exp(-s / SERIAL_DECAY) for s in range(1, SERIAL_DAYS + 1)]
    return [w / sum(raw) for w in raw]


def reproduction_number(incidence: DataFrame, silver_cases: DataFrame) -> DataFrame:
    """Each area's effective reproduction number (`estimate`) day by day, beside the one it published.

    Cases of seven days are divided by what the cases before each of them
    would cause if every case infected one other.  Days without a row count
    as 0, and an area's first 20 days have too little before them.  Null
    where nothing came before.
    """
    area = Window.partitionBy("iso_code").orderBy("date")
    gap = F.sequence("date", F.coalesce(F.date_sub(F.lead("date").over(area), 1), F.col("date")), F.expr("interval 1 day"))
    days = incidence.select("iso_code", "cases", gap.alias("_days")).select("iso_code", "cases", F.posexplode("_days").alias("_n", "date"))
    days = days.select("iso_code", "date", F.when(F.col("_n") == 0, F.col("cases")).otherwise(0.0).alias("cases"))
    expected = sum((F.lag("cases", s, 0.0).over(area) * w for s, w in enumerate(serial_weights(), 1)), F.lit(0.0))
    week = area.rowsBetween(-6, Window.currentRow)
    estimates = days.select("*", expected.alias("_expected"), F.row_number().over(area).alias("_day")).select(
        "iso_code", "date", "_day", F.try_divide(F.sum("cases").over(week), F.sum("_expected").over(week)).alias("estimate")
    )
    published = silver_cases.where("date is not null").select("iso_code", "date", F.col("reproduction_rate").alias("published"))
    return estimates.where(F.col("_day") > EARLIER_DAYS).drop("_day").join(published, ["iso_code", "date"], "left").select(
        "iso_code", "date", "estimate", "published"
    )


def peaks(levels: np.ndarray) -> list[int]:
    """Weeks whose level is positive and at least twice the lowest on the way to a higher one, on both sides.

    Of equal weeks the first counts.  Towards an end of the series without a
    higher week, the way leads down to 0.
    """
    found = []
    for at, level in enumerate(levels):
        left, right = np.flatnonzero(levels[:at] >= level), np.flatnonzero(levels[at + 1 :] > level)
        low = levels[left[-1] : at].min() if len(left) else 0
        high = levels[at + 1 : at + 2 + right[0]].min() if len(right) else 0
        if level > 0 and level >= 2 * low and level >= 2 * high:
            found.append(at)
    return found


def _area_waves(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week", ignore_index=True)
    levels = weeks["level"].to_numpy()
    tops = peaks(levels)
    ends = [a + 1 + int(levels[a + 1 : b].argmin()) for a, b in zip(tops, tops[1:])] + [len(weeks) - 1] * bool(tops)
    rows = []
    for top, start, end in zip(tops, [0, *[e + 1 for e in ends]], ends):
        wave = weeks.iloc[start : end + 1]
        sums = [float(wave[c].sum()) for c in ("cases", "deaths")]
        rows.append((weeks["iso_code"][0], *(weeks["week"][i] for i in (top, start, end)), *sums, wave["hosp"].max()))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in WAVE.split(", ")])


def epidemic_waves(incidence: DataFrame, silver_cases: DataFrame) -> DataFrame:
    """One row per wave of each area: its peak, first and last week, cases, deaths and most hospital patients.

    Weeks start on Mondays.  A week's level is the number of cases in the
    five weeks around it.  Between two peaks, the lowest week ends the first
    wave; the outer ones reach the ends of the area's series.
    """
    week = F.trunc("date", "week").alias("week")
    sums = incidence.groupBy("iso_code", week).agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    beds = silver_cases.where("date is not null").groupBy("iso_code", week).agg(F.max("hosp_patients").alias("hosp"))
    area = Window.partitionBy("iso_code").orderBy("week")
    gap = F.sequence("week", F.coalesce(F.date_sub(F.lead("week").over(area), 7), F.col("week")), F.expr("interval 7 days"))
    reported = sums.join(beds, ["iso_code", "week"], "left").select("iso_code", "cases", "deaths", "hosp", gap.alias("_weeks"))
    filled = reported.select("iso_code", "cases", "deaths", "hosp", F.posexplode("_weeks").alias("_n", "week"))
    own = F.col("_n") == 0
    weeks = filled.select(
        "iso_code", "week", *[F.when(own, F.col(c)).otherwise(0.0).alias(c) for c in ("cases", "deaths")], F.when(own, F.col("hosp")).alias("hosp")
    )
    level = F.round(F.sum("cases").over(area.rowsBetween(-2, 2)))
    return weeks.withColumn("level", level).groupBy("iso_code").applyInPandas(_area_waves, WAVE)


# Reference SQL (DuckDB), from the definitions.
def _incidence_sql() -> str:
    def corrected(c: str) -> str:
        later = "PARTITION BY iso_code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
        return f"greatest(min({c}) OVER ({later}), 0) AS {c}"

    return f"""
WITH running AS (
  SELECT iso_code, date, new_cases, new_deaths,
         sum(new_cases) OVER (PARTITION BY iso_code ORDER BY date) AS c, sum(new_deaths) OVER (PARTITION BY iso_code ORDER BY date) AS d
  FROM ({SILVER_CASES_SQL}) WHERE date IS NOT NULL
),
lowest AS (SELECT iso_code, date, new_cases, new_deaths, {corrected("c")}, {corrected("d")} FROM running),
own AS (
  SELECT iso_code, date, new_cases, new_deaths, date >= DATE '{FIRST_WEEKLY_TOTAL}' AND dayofweek(date) = 0 AS weekly,
         c - coalesce(lag(c) OVER w, 0) AS cases, d - coalesce(lag(d) OVER w, 0) AS deaths
  FROM lowest WINDOW w AS (PARTITION BY iso_code ORDER BY date)
),
parts AS (
  SELECT iso_code, date, new_cases, new_deaths, if(weekly, 0, cases) AS cases, if(weekly, 0, deaths) AS deaths FROM own
  UNION ALL
  SELECT iso_code, CAST(date - CAST(n AS INTEGER) AS DATE), NULL, NULL, cases / 7, deaths / 7 FROM own, range(7) t(n) WHERE weekly
)
SELECT iso_code, date, max(new_cases) AS reported_cases, max(new_deaths) AS reported_deaths, sum(cases) AS cases, sum(deaths) AS deaths
FROM parts GROUP BY 1, 2
"""


DAILY_INCIDENCE_SQL = _incidence_sql()
REPRODUCTION_NUMBER_SQL = f"""
WITH incidence AS ({DAILY_INCIDENCE_SQL}),
days AS (
  SELECT iso_code, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date, first
  FROM (SELECT iso_code, min(date) AS first, max(date) AS last FROM incidence GROUP BY 1)
),
weights AS (SELECT s, s * exp(-s / {SERIAL_DECAY}) / sum(s * exp(-s / {SERIAL_DECAY})) OVER () AS w FROM range(1, {SERIAL_DAYS + 1}) t(s)),
caused AS (
  SELECT d.iso_code, d.date, sum(w * cases) AS expected
  FROM days d, weights JOIN incidence i ON i.iso_code = d.iso_code AND i.date = d.date - CAST(s AS INTEGER) GROUP BY 1, 2
),
daily AS (
  SELECT d.*, coalesce(cases, 0) AS cases, coalesce(expected, 0) AS expected
  FROM days d LEFT JOIN incidence USING (iso_code, date) LEFT JOIN caused USING (iso_code, date)
)
SELECT e.iso_code, e.date, estimate, s.reproduction_rate AS published
FROM (
  SELECT iso_code, date, first, sum(cases) OVER w / nullif(sum(expected) OVER w, 0) AS estimate
  FROM daily WINDOW w AS (PARTITION BY iso_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) e LEFT JOIN ({SILVER_CASES_SQL}) s ON s.iso_code = e.iso_code AND s.date = e.date
WHERE e.date - first >= {EARLIER_DAYS}
"""
EPIDEMIC_WAVES_SQL = f"""
WITH incidence AS ({DAILY_INCIDENCE_SQL}),
weeks AS (
  SELECT iso_code, CAST(unnest(generate_series(date_trunc('week', a), date_trunc('week', b), INTERVAL 7 DAY)) AS DATE) AS week
  FROM (SELECT iso_code, min(date) AS a, max(date) AS b FROM incidence GROUP BY 1)
),
levels AS (
  SELECT w.iso_code, week, round(coalesce(sum(cases), 0)) AS level
  FROM weeks w LEFT JOIN incidence i ON i.iso_code = w.iso_code AND i.date BETWEEN week - 14 AND week + 20 GROUP BY 1, 2
),
sides AS (
  SELECT *, (SELECT max(e.week) FROM levels e WHERE e.iso_code = l.iso_code AND e.week < l.week AND e.level >= l.level) AS lft,
            (SELECT min(e.week) FROM levels e WHERE e.iso_code = l.iso_code AND e.week > l.week AND e.level > l.level) AS rgt
  FROM levels l
),
tops AS (
  SELECT iso_code, week AS peak_week, lead(week) OVER (PARTITION BY iso_code ORDER BY week) AS next_peak
  FROM sides s WHERE level > 0
    AND (lft IS NULL OR level >= 2 * (SELECT min(level) FROM levels e WHERE e.iso_code = s.iso_code AND e.week BETWEEN lft AND s.week))
    AND (rgt IS NULL OR level >= 2 * (SELECT min(level) FROM levels e WHERE e.iso_code = s.iso_code AND e.week BETWEEN s.week AND rgt))
),
ended AS (
  SELECT *, coalesce((SELECT arg_min(week, (level, week)) FROM levels e WHERE e.iso_code = t.iso_code AND week > peak_week AND week < next_peak),
                     (SELECT max(week) FROM levels e WHERE e.iso_code = t.iso_code)) AS end_week
  FROM tops t
),
waves AS (
  SELECT iso_code, peak_week, end_week,
         coalesce(lag(end_week) OVER (PARTITION BY iso_code ORDER BY peak_week) + 7, (SELECT min(week) FROM levels e WHERE e.iso_code = x.iso_code)) AS start_week
  FROM ended x
)
SELECT w.iso_code, peak_week, CAST(start_week AS DATE) AS start_week, end_week, sum(cases) AS cases, sum(deaths) AS deaths, max(hosp_patients) AS max_hosp_patients
FROM waves w JOIN incidence i ON i.iso_code = w.iso_code AND i.date BETWEEN start_week AND end_week + 6
LEFT JOIN ({SILVER_CASES_SQL}) s ON s.iso_code = i.iso_code AND s.date = i.date
GROUP BY ALL
"""
