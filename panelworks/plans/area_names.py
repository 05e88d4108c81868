"""Finding area codes by area names, spelling mistakes included."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTERS_PER_MISTAKE = 5


def compared_name(name: str | None) -> str:
    """A name in lower case without accents, outer white space and repeated white space; empty for null."""
    letters = unicodedata.normalize("NFD", (name or "").lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(T.StringType())
def _compared(names: pd.Series) -> pd.Series:
    return names.map(compared_name, na_action=None)


def _pieces(name: str, mistakes: Column) -> Column:
    """`mistakes` + 1 pieces of a name with their places: one of them survives so many mistakes."""
    size, parts = F.length(name), mistakes + 1
    return F.transform(
        F.sequence(F.lit(0), mistakes),
        lambda i: F.struct(
            F.floor(i * size / parts).cast("int").alias("at"),
            F.substring(name, F.floor(i * size / parts).cast("int") + 1, (F.floor((i + 1) * size / parts) - F.floor(i * size / parts)).cast("int")).alias("piece"),
        ),
    )


def _all_pieces(name: str) -> Column:
    """All parts of a name of up to `LETTERS_PER_MISTAKE` characters, with their places."""
    starts = F.sequence(F.lit(0), F.length(name) - 1)
    sizes = F.sequence(F.lit(1), F.lit(LETTERS_PER_MISTAKE))
    found = F.flatten(F.transform(starts, lambda at: F.transform(sizes, lambda n: F.struct(at.alias("at"), F.substring(name, at + 1, n).alias("piece")))))
    return F.array_distinct(found)


def compared_pairs(asked: DataFrame, names: DataFrame) -> DataFrame:
    """`name`, `_most` and `_known`: the pairs of an asked `name` and a `_known` one that may differ in few characters.

    A name that is known itself needs no comparison.  Another is compared
    only with names that have one of its pieces at about the same place, so
    the work doesn't grow with all pairs of names.  Piece and place together
    are the key of the join: pieces alone are few and would gather most
    pairs in a few tasks.
    """
    unknown = asked.join(names, F.col("name") == F.col("_known"), "left_anti")
    unknown = unknown.withColumn("_most", F.floor(F.length("name") / LETTERS_PER_MISTAKE).cast("int"))
    pieces = unknown.select("name", "_most", F.inline(_pieces("name", F.col("_most"))).alias("at", "piece"))
    pieces = pieces.select("name", "_most", "piece", F.explode(F.sequence(F.col("at") - F.col("_most"), F.col("at") + F.col("_most"))).alias("at"))
    parts = names.select("_known", F.inline(_all_pieces("_known")).alias("at", "piece"))
    near = F.abs(F.length("name") - F.length("_known")) <= F.col("_most")
    return pieces.join(parts, ["piece", "at"]).where(near).select("name", "_most", "_known").distinct()


def matching_codes(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """`name`, `distance` and `candidates` for each wanted `name` that is close to a known one.

    `known` has names with their `iso_code`.  A name may differ in a fifth of
    its characters.
    """
    asked = wanted.select("name").where("name <> ''").distinct()
    names = known.select(F.col("name").alias("_known")).where("_known <> ''").distinct()
    same = asked.join(names, F.col("name") == F.col("_known")).select("name", "_known", F.lit(0).alias("distance"))
    pairs = compared_pairs(asked, names).withColumn("distance", F.levenshtein("name", "_known"))
    close = same.unionByName(pairs.where(F.col("distance") <= F.col("_most")).drop("_most"))
    codes = close.join(known.select(F.col("name").alias("_known"), "iso_code"), "_known")
    best = codes.groupBy("name", "distance").agg(F.array_sort(F.collect_set("iso_code")).alias("candidates"))
    return best.groupBy("name").agg(F.min(F.struct("distance", "candidates")).alias("_best")).select("name", "_best.*")


def recover_area_codes(reports: DataFrame, vaccination: DataFrame) -> DataFrame:
    """One row per report without an area code: the codes whose names are closest, and the code if there is only one.

    Names and codes are learned from the rows of both sources that have a
    code.  `distance` counts single-character changes between the names as
    compared; without a close name it is null and `candidates` is empty.
    """
    both = reports.select(F.lit("cases").alias("source"), F.col("record_id").alias("row_id"), F.col("location").alias("name"), "iso_code").unionByName(
        vaccination.select(F.lit("vaccination").alias("source"), F.col("line_id").alias("row_id"), F.col("country").alias("name"), "iso_code")
    )
    code = F.regexp_replace("iso_code", r"(?U)^\s+|\s+$", "")
    known = both.select("name", code.alias("iso_code")).where("iso_code <> '' and name is not null").distinct()
    known = known.select(_compared("name").alias("name"), "iso_code").distinct()
    lost = both.where("iso_code is null").select("source", "row_id", "name", _compared("name").alias("_name"))
    found = matching_codes(lost.select(F.col("_name").alias("name")), known).withColumnRenamed("name", "_name")
    only = F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0)))
    return lost.join(found, "_name", "left").select(
        "source", "row_id", "name", "distance", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"), only.alias("iso_code")
    )
