"""Removing lines that repeat an earlier line of the corpus, exactly or up to one word.

Exact repeats share a 128-bit key.  Near repeats are found by their deletion
neighbourhoods: a line is indexed under itself and under every variant with
one word left out, all as hashed keys.  Two lines one word apart share such a
key; the edit distance is then verified on their words, and the earliest line
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _words(line: Column) -> Column:
    return F.split(F.trim(line), " ")


def _half_keys(words: Column) -> dict[str, Column]:
    """Hashes of the first and of the last words of a line, up to half of it.

    A single edit leaves one of the two untouched.  Their length is a multiple
    of four where it can be, so that lines of like length agree on it; the
    keys for a line shorter by one word are the same except at the steps.
    """
    keys = {}
    for shorter in (0, 1):
        half = F.floor((F.size(words) - shorter) / 2).cast("int")
        length = F.when(half < 4, half).otherwise(half - half % 4)
        keys[f"first_{shorter}"] = F.xxhash64(F.lit(1), F.slice(words, 1, length))
        keys[f"last_{shorter}"] = F.xxhash64(F.lit(2), F.slice(words, -length, length))
    return keys


def _place(doc_id: Column, pos: Column) -> Column:
    """One number that orders lines by document, then place."""
    return (doc_id.cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + pos).cast("decimal(38,0)")


def _lines(docs: DataFrame) -> DataFrame:
    """`doc_id`, `pos` and `words` of every line that is not blank."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "_line"))
    return lines.where(F.col("_line").rlike(r"(?U)\S")).select("doc_id", "pos", _words(F.col("_line")).alias("words"))


def _line_key(words: Column) -> list[Column]:
    """128 bits that name a line by its words."""
    return [F.xxhash64(words).alias("line"), F.xxhash64(F.lit(1), words).alias("check")]


def _line_hash(words: Column) -> Column:
    """Exclusive or of the hashes of all words, each taken with its place."""
    return F.aggregate(F.transform(words, lambda w, i: F.xxhash64(w, i)), F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h))


def _variants(lines: DataFrame) -> DataFrame:
    """`place`, `out` and `variant`: the hash of each line with its word `out` left out.

    Words after the gap move up by one place, so a variant equals the
    `_line_hash` of the line that it spells.
    """
    line = Window.partitionBy("doc_id", "pos")
    so_far = line.orderBy("out").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = lines.select("doc_id", "pos", "place", F.posexplode("words").alias("out", "word"))
    hashed = words.withColumns({"own": F.xxhash64("word", "out"), "moved": F.xxhash64("word", F.col("out") - 1)}).drop("word")
    before = F.bit_xor("own").over(so_far).bitwiseXOR(F.col("own"))
    after = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(so_far))
    return hashed.select("place", "out", before.bitwiseXOR(after).alias("variant"))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word replaced, added or left out."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def rest(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.size(words) + 1)

    return (
        F.when(differ == 0, True)
        .when(F.size(a) == F.size(b), rest(a, differ + 1) == rest(b, differ + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, differ + 1) == rest(b, differ))
        .when(F.size(b) == F.size(a) + 1, rest(a, differ) == rest(b, differ + 1))
        .otherwise(False)
    )


def _near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """`place` of the first occurrence of each line that has an earlier line one word apart."""
    halves = distinct.where("first_0 is not null").select("line", F.explode(F.array_distinct(F.array("first_0", "last_0", "first_1", "last_1"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("half")
    wanted = distinct.join(halves.join(shared, "half").select("line").distinct(), "line", "left_semi")
    by_doc = wanted.groupBy(F.col("doc_id").alias("_lines_of")).agg(F.collect_list(F.struct("pos", "place")).alias("_wanted"))
    # An outer join, like the one that takes lines out, so that both read the same shuffle of the texts.
    texts = (
        docs.join(by_doc, F.col("doc_id") == F.col("_lines_of"), "left")
        .select("doc_id", F.split("text", "\n").alias("_lines"), F.explode_outer("_wanted").alias("_one"))
        .select("doc_id", "_one.pos", "_one.place", _words(F.get("_lines", F.col("_one.pos"))).alias("words"))
        .where("place is not null")
    )
    variants = _variants(texts)
    replaced = variants.groupBy("variant", "out").agg(F.min("place").alias("other"), F.count("*").alias("n")).where("n > 1")
    same_variant = variants.join(replaced, ["variant", "out"]).select("place", "other")
    whole = texts.select(_line_hash(F.col("words")).alias("variant"), F.col("place").alias("other"))
    one_longer = variants.join(whole, "variant").select("place", "other")
    pairs = same_variant.union(one_longer).select(F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other"))
    others = texts.select(F.col("place").alias("other"), F.col("words").alias("other_words"))
    return (
        pairs.where("other < place")
        .distinct()
        .join(texts.select("place", "words"), "place")
        .join(others, "other")
        .where(one_edit_apart(F.col("words"), F.col("other_words")))
        .select("place")
        .distinct()
    )


def dedup_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """`docs` without repeated lines, plus `n_lines` and `n_removed`.

    A line goes if an earlier one (by `doc_id`, then place) has the same words
    or is one word apart, also when that one goes too.  Words are separated
    by single spaces.  Lines of fewer than `min_words` words go only if they
    repeat exactly: with five words, one edit leaves a similarity of 0.8.
    Blank lines always stay.

    A null text stays null with 0 lines; a text whose lines all go becomes
    empty.  Rows without `doc_id` have no place in the order and stay as they
    are.  Rows that share a `doc_id` lose a line place if any of them does.
    Other columns pass through; any named `n_lines` or `n_removed` are replaced.
    """
    rows = docs.select("doc_id", "text")
    lines = _lines(rows)
    halves = {n: F.when(F.size("words") >= min_words, k).alias(n) for n, k in _half_keys(F.col("words")).items()}
    keyed = lines.select(*_line_key(F.col("words")), _place(F.col("doc_id"), F.col("pos")).alias("place"), *halves.values())
    per_line = F.lit(1 << 31).cast("decimal(10,0)")
    distinct = (
        keyed.groupBy("line", "check")
        .agg(F.min("place").alias("place"), F.count("*").alias("n"), *(F.first(n).alias(n) for n in halves))
        .where("n > 1 or first_0 is not null")
        .withColumn("doc_id", F.floor(F.col("place") / per_line).cast("bigint"))
        .withColumn("pos", (F.col("place") - F.col("doc_id").cast("decimal(20,0)") * per_line).cast("int"))
        .drop("place")
        .checkpoint()
        .withColumn("place", _place(F.col("doc_id"), F.col("pos")))
    )
    near = _near_repeats(rows, distinct).select("place", F.lit(True).alias("near"))
    repeated = distinct.select("line", "check", "place", "n").join(near, "place", "left").where("n > 1 or near").drop("n")
    removed = (
        lines.select("doc_id", "pos", *_line_key(F.col("words")))
        .join(repeated, ["line", "check"])
        .where((_place(F.col("doc_id"), F.col("pos")) != F.col("place")) | F.col("near"))
        .groupBy(F.col("doc_id").alias("_lines_of"))
        .agg(F.collect_set("pos").alias("_lines_gone"))
    )
    split = F.split("text", "\n")
    gone = F.coalesce("_lines_gone", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(split, lambda line, i: ~F.array_contains(gone, i)), "\n")
    counted = rows.join(removed, F.col("doc_id") == F.col("_lines_of"), "left").select(
        "doc_id",
        F.when(F.col("_lines_gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("bigint").alias("n_lines"),
        F.size(gone).cast("bigint").alias("n_removed"),
        F.xxhash64("text").alias("_was"),
    )
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    if not others:
        return counted.drop("_was")
    # Texts are shuffled once, without the other columns.  These come back by id and, where rows share one, by text.
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("_was")).alias("_copy")
    beside = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_was"), F.struct(*others).alias("_others"))
    beside = beside.select("_id", "_others", F.row_number().over(Window.partitionBy("_id").orderBy("_was")).alias("_nth"))
    joined = counted.select("*", copy).join(beside, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_copy") == F.col("_nth")))
    own = {"doc_id", "text"}
    columns = [F.col(c) if c in own else F.col("_others")[c].alias(c) for c in docs.columns if c in own or c in others]
    return joined.select(*columns, "n_lines", "n_removed")
