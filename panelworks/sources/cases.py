"""Daily case reports: typing and missing-value normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions import missing_to_null, nan_to_null, parse_date_strict, parse_double_strict
from panelworks.schemas import CASE_REPORTS


def normalize_case_reports(raw: DataFrame) -> DataFrame:
    """Bind the case-report columns by name and give them their types.

    NaN in any double column becomes null (NaN and null both mean missing);
    date text `YYYY-MM-DD` becomes a date, null stays null and invalid text
    fails the job.  Strings keep their exact characters.  One row per input
    row.
    """
    cols = []
    for field in CASE_REPORTS.fields:
        c = F.col(field.name)
        if field.name == "date":
            c = parse_date_strict(c.cast("string"), "date") if dict(raw.dtypes)["date"] == "string" else c.cast("date")
        elif field.dataType.typeName() == "double":
            c = nan_to_null(c.cast("double"))
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def case_reports_from_text(text: DataFrame, order: str) -> DataFrame:
    """Case reports from a CSV's text columns, with the column `order` as `record_id`.

    Empty texts and the missing-value tokens are null in every column, and
    invalid numbers or dates fail the job.  Published files have no
    publication time, so `published_at` is null.
    """
    cols = []
    for field in CASE_REPORTS.fields:
        if field.name == "record_id":
            c = F.col(order)
        elif field.name == "published_at":
            c = F.lit(None)
        else:
            c = missing_to_null(F.col(field.name))
            c = parse_double_strict(c, field.name) if field.dataType.typeName() == "double" else c
        cols.append(c.cast("string" if field.name == "date" else field.dataType).alias(field.name))
    return normalize_case_reports(text.select(*cols))


def read_case_reports(spark, path: str) -> DataFrame:
    """Read the case-report table at `path` (Parquet) and normalise it."""
    return normalize_case_reports(spark.read.parquet(path))


def _nan_null_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Reference SQL (DuckDB) for the typed case reports, used to test the reader.
CASE_REPORTS_SQL = (
    "SELECT record_id, iso_code, continent, location, CAST(date AS DATE) AS date, "
    + ", ".join(
        _nan_null_sql(f.name) if f.dataType.typeName() == "double" else f.name
        for f in CASE_REPORTS.fields
        if f.name not in ("record_id", "iso_code", "continent", "location", "date")
    )
    + " FROM case_reports"
)
