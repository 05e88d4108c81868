"""The operators of this package applied to the tables under a source root.

Each function reads whole tables, runs one operator with production
parameters, and reduces its output to one comparable row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm.decontamination import benchmark_hits
from panelworks.llm.language import detect_languages, fit_language_model, training_sample
from panelworks.llm.licences import licence_spans
from panelworks.llm.lines import dedup_lines
from panelworks.llm.mixing import mixing_order
from panelworks.llm.neighbours import nearest_neighbours
from panelworks.llm.personal_data import PATTERN_KINDS, fit_mention_model, personal_data, training_texts
from panelworks.llm.search import ranked_search
from panelworks.llm.simhash import near_duplicates
from panelworks.llm.substrings import remove_repeated_passages
from panelworks.llm.urls import ALLOW, BLOCK, Rule, judge_urls
from panelworks.sources.tables import read_table

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licence_spans(read_table(spark, root, "documents"))
    starts = F.col("phrases.start")
    notices = F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", notices)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.cover"), F.lit(0.0))).alias("score"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of its sources."""
    return mixing_order(read_table(spark, root, "documents"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 50-word passages of earlier ones, and what stays."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of every document repeat earlier ones, and what stays."""
    kept = dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = personal_data(docs, fit_mention_model(training_texts(docs)))
    by_pattern = F.filter("spans", lambda s: s["pattern"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, PATTERN_KINDS),
        _sha256(written(by_pattern)).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["kind"] == "secret")).cast("bigint").alias("n_secret"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are held out from training."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(training_sample(docs, ~_held_out()))
    return detect_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
