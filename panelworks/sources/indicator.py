"""The life-expectancy indicator feed: classifying responses and flattening records.

Each feed row is one HTTP response.  A response is successful when its status
is 200 and its body is a JSON object whose `value` member is an array
(possibly empty).  Bodies are parsed once into Spark's VARIANT type, which
tells invalid JSON (null) apart from valid JSON of the wrong shape, and the
records are exploded and typed field by field with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.schemas import INDICATOR_RECORD_FIELDS

REASON_HTTP_STATUS = "http_status"
REASON_MALFORMED_BODY = "malformed_body"
REASON_MISSING_VALUE = "missing_value"


def _whole_text(body: Column) -> Column:
    """The body as the first of two array elements: text after its end breaks that array."""
    return F.concat(F.lit("["), body, F.lit("\n,0]"))


def _single_names(body: Column) -> Column:
    """An object's `value` records with each member name once, the last fitting value counting; `{}` for anything else."""
    fields = ", ".join(f"`{name}` string" for name, _ in INDICATOR_RECORD_FIELDS)
    elements = F.when(body.rlike(r"^\s*\{"), F.from_json(body, "value array<string>")["value"])
    return F.to_json(F.struct(F.transform(elements, lambda e: F.from_json(e, fields)).alias("value")))


def _body_document(body: Column) -> Column:
    """The body as a VARIANT; null unless the whole text is one JSON value.

    A VARIANT cannot hold an object that repeats a member name, though such
    text is valid JSON.  Only these bodies go through `_single_names`.
    """
    pair = F.try_variant_get(F.try_parse_json(_whole_text(body)), "$", "array<variant>")
    repeating = F.size(F.from_json(_whole_text(body), "array<string>")) == 2
    return F.when(F.size(pair) == 2, F.get(pair, F.lit(0))).when(repeating, F.try_parse_json(_single_names(body)))


def _records_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.value", "array<variant>")


def spread_responses(feed: DataFrame) -> DataFrame:
    """The same responses, spread over the cores before their bodies are parsed.

    Bodies compress so well that one file of hundreds of responses is read by
    a single task, while parsing them takes far longer than moving them.
    """
    return feed.repartition("response_id")


def classify_feed_responses(feed: DataFrame) -> DataFrame:
    """Add `reason` (null for a successful response) and `records` (its value array)."""
    parsed = feed.withColumn("_doc", _body_document(F.col("body")))
    records = _records_array(F.col("_doc"))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(REASON_HTTP_STATUS))
        .when(F.col("body").isNull() | F.col("_doc").isNull(), F.lit(REASON_MALFORMED_BODY))
        .when(records.isNull(), F.lit(REASON_MISSING_VALUE))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "records", F.when(F.col("reason").isNull(), records)
    ).drop("_doc")


def successful_responses(feed: DataFrame) -> DataFrame:
    """One row per successful response, its columns unchanged."""
    return (
        classify_feed_responses(feed)
        .filter(F.col("reason").isNull())
        .select("response_id", "indicator_code", "fetched_at", "body")
    )


def feed_failures(feed: DataFrame) -> DataFrame:
    """One row per response that yields no records, with the reason why."""
    return (
        classify_feed_responses(feed)
        .filter(F.col("reason").isNotNull())
        .select("response_id", "http_status", "reason")
    )


def _record_field(element: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(element, f"$['{name}']", dtype).alias(name)


def flatten_feed_records(feed: DataFrame) -> DataFrame:
    """One row per element of each successful response's value array.

    Columns: response_id, item_index (0-based position) and every record
    field under its own name and type.  A field absent from an element, or
    JSON null, is null.  Failed responses produce no rows and never fail the
    job; repeated pages produce repeated rows.
    """
    doc = _body_document(F.col("body"))
    records = F.when(F.col("http_status") == 200, _records_array(doc))
    exploded = feed.select("response_id", F.posexplode(records).alias("item_index", "_element"))
    return exploded.select(
        "response_id",
        F.col("item_index").cast("int").alias("item_index"),
        *[_record_field(F.col("_element"), name, dtype) for name, dtype in INDICATOR_RECORD_FIELDS],
    )


def _json_field_sql(name: str, dtype: str) -> str:
    cast = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}[dtype]
    return f"CAST(json_extract_string(element, '$.\"{name}\"') AS {cast}) AS \"{name}\""


# Reference SQL (DuckDB) for the feed: response classification, successful
# bodies, and one row per record of each successful response.
FEED_CLASSIFIED_SQL = """
SELECT response_id, indicator_code, fetched_at, http_status, body,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed_body'
            WHEN json_type(body, '$.value') IS DISTINCT FROM 'ARRAY' THEN 'missing_value'
       END AS reason
FROM indicator_feed
"""

FEED_FAILURES_SQL = f"""
SELECT response_id, http_status, reason FROM ({FEED_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

SUCCESSFUL_RESPONSES_SQL = f"""
SELECT response_id, indicator_code, fetched_at, body FROM ({FEED_CLASSIFIED_SQL}) WHERE reason IS NULL
"""

FLATTENED_FEED_SQL = f"""
WITH ok AS (SELECT response_id, body FROM ({FEED_CLASSIFIED_SQL}) WHERE reason IS NULL),
items AS (
  SELECT response_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_index, unnest(arr) AS element
  FROM (SELECT response_id, CAST(json_extract(body, '$.value') AS JSON[]) AS arr FROM ok)
)
SELECT response_id, item_index, {", ".join(_json_field_sql(n, t) for n, t in INDICATOR_RECORD_FIELDS)}
FROM items
"""
