"""From raw documents to a training mixture: the corpus operators run one after another.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written and read back as the next stage's documents.  All but the last return
the columns of `documents`.  Rows are judged one by one, also those that share
a `doc_id` or have none, and further columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm.decontamination import benchmark_hits
from panelworks.llm.language import UNDETERMINED, detect_languages, fit_language_model, training_sample
from panelworks.llm.lines import dedup_lines
from panelworks.llm.mixing import mixing_order
from panelworks.llm.simhash import one_of_each_group
from panelworks.session import fresh_dir
from panelworks.sources.tables import read_table

MIN_LANGUAGE_SHARE = 0.3
WHOLE = ("text", "_rest")


def _packed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, `source`, and all other columns in `_rest`, where no operator's own names can clash with them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", "source", F.struct(*rest).alias("_rest"))


def _unpacked(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of `docs`, taken from a packed row; `changed` replaces some."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), **changed}
    return [own.get(f.name, F.col("_rest")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language reaches `MIN_LANGUAGE_SHARE`.

    If no document has a labelled language to learn from, all with letters stay.
    """
    model = fit_language_model(training_sample(docs, F.lit(True)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = detect_languages(_packed(docs), model, kept=WHOLE)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)).select(*_unpacked(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat earlier ones; documents left without text go."""
    changed = F.col("n_removed") > 0
    kept = dedup_lines(_packed(docs).drop("source")).where(~changed | F.col("text").rlike(r"(?U)\S"))
    return kept.select(*_unpacked(docs, n_chars=F.when(changed, F.length("text")).otherwise(F.col("_rest.n_chars"))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return one_of_each_group(_packed(docs), shingle=3, max_distance=3, kept=WHOLE).select(*_unpacked(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    hits = benchmark_hits(_packed(docs), read_table(spark, sf_dir, "benchmark"), window=10, kept=WHOLE)
    return hits.where("n_hit = 0").select(*_unpacked(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their places in the mixture; reading by `slot` and `start` gives its order.

    Columns of `docs` that are named like one of the places are replaced.
    """
    places = ["block", "start", "slot", "in_target"]
    return mixing_order(_packed(docs), kept=WHOLE).select(*_unpacked(docs.drop(*places)), *places)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`, writing each result to the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
