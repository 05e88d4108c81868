"""Forecasting weekly cases, one model for all areas.

An area's weeks are counted back from its last report, so that each is whole.
For each week ahead, a linear regression is fitted over the history of all
areas: from the growth of the last weeks, on a logarithmic scale, to the growth
until then.  How waves rise and fall is learned where they have been seen, and
applied where the history is short.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS_AHEAD = 4
WEEKS_BACK = 4
_TENTH = 1.2816  # standard deviations beyond which a tenth of a normal distribution lies


def weeks_back(incidence: DataFrame) -> DataFrame:
    """`iso_code`, `last_date`, `back` (0 for the last seven days) and `cases` of every whole week; 0 without reports."""
    area = Window.partitionBy("iso_code")
    dated = incidence.select("iso_code", "date", "cases", F.max("date").over(area).alias("last_date"), F.min("date").over(area).alias("_first"))
    back = F.floor(F.datediff("last_date", "date") / 7).cast("int")
    sums = dated.groupBy("iso_code", back.alias("back")).agg(F.sum("cases").alias("cases"))
    whole = F.floor((F.datediff(F.max("last_date"), F.min("_first")) + 1) / 7).cast("int")
    spans = dated.groupBy("iso_code").agg(F.max("last_date").alias("last_date"), whole.alias("_weeks")).where("_weeks > 0")
    weeks = spans.select("iso_code", "last_date", F.explode(F.sequence(F.lit(0), F.col("_weeks") - 1)).alias("back"))
    return weeks.join(sums, ["iso_code", "back"], "left").fillna(0.0, ["cases"])


def forecast_weekly_cases(incidence: DataFrame) -> DataFrame:
    """Expected cases of each area in each of the four weeks after its last report.

    `low` and `high` enclose four of five outcomes, judged by how far the
    model misses past weeks.  Growth from before an area's first week counts
    as none.  If no area has a week to learn from,
    the last week is carried on, without bounds.
    """
    area = Window.partitionBy("iso_code").orderBy(F.desc("back"))
    sized = weeks_back(incidence).withColumn("size", F.log1p("cases"))
    grown = sized.withColumn("growth", F.col("size") - F.lag("size", 1).over(area)).fillna(0.0, ["growth"])
    names = [f"growth_{n}" for n in range(WEEKS_BACK)]
    ahead = {h: (F.lead("size", h).over(area) - F.col("size")).alias(f"after_{h}") for h in range(1, WEEKS_AHEAD + 1)}
    known = grown.select("*", *[F.lag("growth", n, 0.0).over(area).alias(name) for n, name in enumerate(names)], *ahead.values())
    table = VectorAssembler(inputCols=names, outputCol="features").transform(known).checkpoint()
    latest, forecasts = table.where("back = 0"), []
    for h in ahead:
        past = table.where(f"after_{h} is not null")
        if past.isEmpty():
            found = latest.withColumns({"_growth": F.lit(0.0), "_error": F.lit(None).cast("double")})
        else:
            model = LinearRegression(labelCol=f"after_{h}", predictionCol="_growth", regParam=1e-6).fit(past)
            found = model.transform(latest).withColumn("_error", F.lit(model.summary.rootMeanSquaredError))
        cases = {n: F.greatest(F.expm1(F.col("size") + F.col("_growth") + s * _TENTH * F.col("_error")), F.lit(0.0)) for n, s in (("low", -1), ("high", 1))}
        forecasts.append(
            found.select(
                "iso_code",
                F.lit(h).alias("weeks_ahead"),
                F.date_add("last_date", 7 * h - 6).alias("first_day"),
                F.date_add("last_date", 7 * h).alias("last_day"),
                F.greatest(F.expm1(F.col("size") + F.col("_growth")), F.lit(0.0)).alias("cases"),
                *[F.when(F.col("_error").isNotNull(), c).alias(n) for n, c in cases.items()],
            )
        )
    result = forecasts[0]
    for more in forecasts[1:]:
        result = result.unionByName(more)
    return result
