"""Allowing and blocking URLs by rules and, where none fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.sampling import hash_sample

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and all paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does.

    `rules` is a list kept by hand: each adds a condition to the plan.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        named = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fitting = F.when(fits, named).otherwise(fitting)
    return fitting


def _characters(text: Column) -> Column:
    """Single characters between marks for start and end, as n-gram input."""
    return F.split(F.concat(F.lit("^"), text, F.lit("$")), "")


def fit_url_classifier(labelled: DataFrame, sizes: Sequence[int] = (3, 4), buckets: int = 1 << 14) -> PipelineModel | None:
    """Fit the classifier to a small table of `host`, `path` and `verdict`.

    Returns None unless both verdicts occur.
    """
    rows = labelled.select("host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label")).coalesce(1).cache()
    if rows.select("label").distinct().count() < 2:
        rows.unpersist()
        return None
    stages, vectors = [], []
    for part in ("host", "path"):
        for n in sizes:
            grams, vector = f"{part}_{n}_grams", f"{part}_{n}"
            stages += [
                NGram(n=n, inputCol=f"{part}_chars", outputCol=grams),
                HashingTF(numFeatures=buckets, binary=True, inputCol=grams, outputCol=vector),
            ]
            vectors.append(vector)
    stages += [
        VectorAssembler(inputCols=vectors, outputCol="features"),
        LogisticRegression(maxIter=20, regParam=0.01, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(_with_characters(rows))
    rows.unpersist()
    return model


def _with_characters(urls: DataFrame) -> DataFrame:
    return urls.withColumns({f"{part}_chars": _characters(F.col(part)) for part in ("host", "path")})


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_labelled: int = 5000) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `p_block` for every page.

    URLs that a rule decides are the labelled examples: at most
    `max_labelled` distinct ones, half of them for each verdict and chosen by
    a hash, train the classifier that judges the rest.  If the rules decide no URL or give a single verdict,
    there is nothing to learn, and the rest are allowed with a null
    `p_block`.  Columns other than `page_id` and `url` are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = urls.withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("_match is not null").select("host", "path", F.col("_match.verdict").alias("verdict")).distinct()
    named = labelled.withColumns({"doc_id": F.concat_ws(" ", "host", "path"), "text": F.col("verdict")})
    model = fit_url_classifier(hash_sample(named, max_labelled // 2, F.col("verdict")))
    if model is None:
        scored = ruled.withColumn("p_block", F.lit(None).cast("double"))
    else:
        scored = model.transform(_with_characters(ruled)).withColumn("p_block", vector_to_array("probability")[1])
    learned = F.when(F.col("p_block") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", learned).alias("verdict"),
        "p_block",
    )
