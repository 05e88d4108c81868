"""Vaccination lines landed as CSV text: token mapping, typing, optional loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions import MISSING_TOKENS, missing_to_null, parse_date_strict, parse_double_strict
from panelworks.schemas import (
    VACCINATION_COUNT_COLUMNS,
    VACCINATION_REPORTS,
    VACCINATION_REPORTS_TEXT,
    VACCINATION_SOURCE_COLUMNS,
)
from panelworks.sources.tables import read_table_optional


def normalize_vaccination_text(text: DataFrame) -> DataFrame:
    """Type vaccination text rows, binding columns by name.

    In every text column, null, empty text and the missing-value tokens
    become null.  The nine count and rate columns become doubles (decimal or
    exponent text) and date becomes a date; invalid number or date text fails
    the job.  Other texts keep their exact characters.  One row per line.
    A source without the publisher columns, which no later step needs, gets them as null.
    """
    cols = []
    for field in VACCINATION_REPORTS.fields:
        name = field.name
        if name == "line_id":
            cols.append(F.col(name).cast("bigint").alias(name))
            continue
        if name in VACCINATION_SOURCE_COLUMNS and name not in text.columns:
            cols.append(F.lit(None).cast("string").alias(name))
            continue
        c = missing_to_null(F.col(name).cast("string"))
        if name == "date":
            c = parse_date_strict(c, "date")
        elif name in VACCINATION_COUNT_COLUMNS:
            c = parse_double_strict(c, name)
        cols.append(c.alias(name))
    return text.select(*cols)


def scan_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header as all-text columns, bound by header name.

    Quotes are escaped by doubling, as standard CSV writers do.  Embedded line
    breaks need `multi_line=True`, which stops Spark from splitting a file
    across tasks, so it is off unless asked for.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_vaccination_csv(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read vaccination lines from `path` (text Parquet or CSV files) and type them."""
    text = scan_csv_text(spark, path) if fmt == "csv" else spark.read.parquet(path)
    return normalize_vaccination_text(text)


def read_vaccination_optional(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Like read_vaccination_csv, but a missing source logs an error and gives zero rows."""
    reader = (lambda p: scan_csv_text(spark, p)) if fmt == "csv" else (lambda p: spark.read.parquet(p))
    text, found = read_table_optional(spark, path, VACCINATION_REPORTS_TEXT, reader)
    if not found:
        return spark.createDataFrame([], VACCINATION_REPORTS)
    return normalize_vaccination_text(text)



def _token_null_sql(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in ("",) + MISSING_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _typed_sql(name: str) -> str:
    if name == "line_id":
        return "line_id"
    if name == "date":
        return f"CAST({_token_null_sql(name)} AS DATE) AS date"
    if name in VACCINATION_COUNT_COLUMNS:
        return f"CAST({_token_null_sql(name)} AS DOUBLE) AS {name}"
    return f"{_token_null_sql(name)} AS {name}"


# Reference SQL (DuckDB) for the typed vaccination lines, used to test the reader.
VACCINATION_REPORTS_SQL = (
    "SELECT " + ", ".join(_typed_sql(f.name) for f in VACCINATION_REPORTS.fields) + " FROM vaccination_reports"
)
