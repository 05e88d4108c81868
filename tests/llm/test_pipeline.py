"""Every stage of the corpus pipeline on rows made up for the test: repeated and missing ids, clashing names, nulls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from panelworks.llm.lines import dedup_lines

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block string, n_lines string, score string, `_rest` string"
LEAK = "which of these seven old rivers runs through the quiet northern town"
SENTENCES = {
    "en": "the {} people of this town were walking home with their dogs and the evening was warm",
    "de": "die {} leute der stadt gingen mit ihren hunden nach hause und der abend war sehr warm",
}


@pytest.fixture(scope="module")
def docs(spark):
    words = "old young tired happy quiet loud rich poor tall small brave shy kind proud wise busy calm early late lucky".split()
    rows = [
        (i, "\n".join(SENTENCES[lang].format(f"{a} {b}") + f" {a}{i}" * 3 for a in words[i % 20 :] + words[: i % 20] for b in (words[i % 7],))[: 400 + i], lang)
        for i, lang in enumerate(["en", "de"] * 40)
    ]
    rows += [(3, "123 456", "en"), (None, "some people were walking home in the warm evening of the day", None), (None, None, None), (5, "", "de")]
    rows += [(7, f"{rows[8][1]}", "en"), (9, f"so {LEAK} today", "en"), (11, "so the people of the town were walking home today", "en")]
    return spark.createDataFrame([(i, t, lang, "web" if (i or 0) % 3 else None, len(t or ""), "b", "n", "s", f"r{n}") for n, (i, t, lang) in enumerate(rows)], SCHEMA).repartition(3).checkpoint()


def rest(table):
    return sorted(r["_rest"] for r in table.collect())


def test_languages_judge_each_row(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema == docs.schema
    gone = docs.join(kept, "_rest", "left_anti")
    assert {r.text for r in gone.collect()} == {"123 456", None, ""}
    assert kept.where("doc_id = 3").count() == 1 and kept.where("doc_id is null").count() == 1


def test_lines_keep_each_row_with_its_own_columns(spark, docs):
    kept = pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    before = {r["_rest"]: r for r in docs.collect()}
    found = {r["_rest"]: r for r in kept.collect()}
    assert kept.count() == len(found)
    alone = {r["_rest"]: r.text for r in dedup_lines(docs).collect()}
    for key, row in before.items():
        assert (key in found) == (alone[key] == row.text or bool(alone[key].strip()))
        if key in found:
            new = found[key]
            assert (new.doc_id, new.lang, new.source, new.block, new.n_lines) == (row.doc_id, row.lang, row.source, "b", "n")
            assert new.text == alone[key] and new.n_chars == len(new.text or "")


def test_one_of_each_group_stays(spark, docs):
    copies = docs.union(docs.withColumns({"doc_id": F.col("doc_id") + 1000, "_rest": F.concat("_rest", F.lit("x"))})).union(docs)
    kept = pipeline.keep_one_of_each_group(spark, copies, "")
    assert kept.columns == docs.columns
    assert rest(kept) == rest(pipeline.keep_one_of_each_group(spark, docs, ""))
    assert kept.where(F.coalesce("text", F.lit("")) == "").count() == 1


def test_leaks_go_row_by_row(spark, docs, scratch):
    spark.createDataFrame([("q", LEAK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.schema == docs.schema
    assert [r.text for r in docs.join(kept, "_rest", "left_anti").collect()] == [f"so {LEAK} today"]


def test_mixing_keeps_every_row_once(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert rest(mixed) == rest(docs)
    assert mixed.columns == [c for c in docs.columns if c != "block"] + ["block", "start", "slot", "in_target"]


def test_all_stages_in_a_row(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", LEAK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = pipeline.run(spark, scratch)
    assert 0 < result.count() == result.select("_rest").distinct().count() < docs.count()
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{scratch}/none").count() == 0
