"""Reading large CSV files in parallel without losing the order of their rows.

Spark can split a CSV file only where no quoted text holds a line break, and
it keeps no line numbers.  Here the lines are read as text, in splits of any
size.  Counting quotation marks tells which lines begin a row and which
continue a quoted text, across splits too, and each row gets its place in the
files as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE = "place"
_FILE_BITS = 44  # places leave room for files of up to 16 TB
_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def _placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """`file`, `split`, `place`, `line` and `quotes` of every line.

    A line's place is its file's rank by name, then the byte at which its
    split starts plus the lines before it there.  Every line has a byte of
    its own, so places ascend through the file without a count of all lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("_read"),
        F.col("value").alias("line"),
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    number = F.row_number().over(Window.partitionBy("file", "split").orderBy("_read")) - 1
    return lines.select("file", "split", (F.col("split") + number).alias("place"), "line", quotes.alias("quotes"))


def _rows(lines: DataFrame) -> DataFrame:
    """`file`, `place` and `text` of every row, put together from the lines that it spans.

    Windows over a split are bounded by its size, windows over a file run
    over one line per split.  Those few rows are sent to the lines, which stay
    where they are.
    """
    here = Window.partitionBy("file", "split").orderBy("place")
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    split_order = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("_before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
    # In a split, lines after an even number of quotes begin a row if quotes before the split are even too, else the others do.
    ends = lines.groupBy("file", "split").agg(F.sum("quotes").alias("_quotes"))
    opened = ends.select(
        F.col("file").alias("_file"), F.col("split").alias("_split"), (F.coalesce(F.sum("_quotes").over(split_order), F.lit(0)) % 2).alias("_open")
    )
    marked = counted.join(F.broadcast(opened), (F.col("file") == F.col("_file")) & (F.col("split") == F.col("_split"))).select(
        "file", "split", "place", "line", "quotes", ((F.col("_before") + F.col("_open")) % 2 == 0).alias("_begins")
    )
    whole = marked.where(F.col("_begins") & (F.col("quotes") % 2 == 0)).select("file", "place", F.col("line").alias("text"))
    # Lines of rows with line breaks: those that begin one, and all that continue one.
    pieces = marked.where(~F.col("_begins") | (F.col("quotes") % 2 == 1))
    starts = pieces.withColumn("_start", F.last(F.when(F.col("_begins"), F.col("place")), ignorenulls=True).over(here))
    last_starts = pieces.groupBy("file", "split").agg(F.max(F.when(F.col("_begins"), F.col("place"))).alias("_last"))
    carried = last_starts.select(
        F.col("file").alias("_file"), F.col("split").alias("_split"), F.last("_last", ignorenulls=True).over(split_order).alias("_carried")
    )
    joined = starts.join(F.broadcast(carried), (F.col("file") == F.col("_file")) & (F.col("split") == F.col("_split")))
    texts = F.array_sort(F.collect_list(F.struct("place", "line")))
    broken = joined.groupBy("file", F.coalesce("_start", "_carried").alias("_row")).agg(F.array_join(texts["line"], "\n").alias("text"))
    return whole.union(broken.select("file", "_row", "text"))


def read_csv_in_order(spark: SparkSession, path: str, empty: str | None = None) -> DataFrame:
    """All columns of CSV files as text, by header name, and `place`, which ascends from row to row.

    Files follow one another by name; each has a header line, and all have
    the same.  Quotes inside quoted text are doubled.  Texts keep line breaks
    and outer spaces; an empty field is null, and so is a quoted empty one
    unless `empty` names a text to stand for it.  Blank lines are no rows.  A
    row that doesn't fit the header fails the job.
    """
    options = _OPTIONS | ({} if empty is None else {"emptyValue": empty})
    header = spark.read.options(**_OPTIONS).option("header", "true").csv(path).columns
    rows = _rows(_placed_lines(spark, path)).withColumn("text", F.regexp_replace("text", "\r$", ""))
    files = rows.groupBy("file").agg(F.min("place").alias("_header")).withColumn("_rank", F.row_number().over(Window.orderBy("file")) - 1)
    body = rows.join(F.broadcast(files), "file").where((F.col("place") > F.col("_header")) & (F.col("text") != ""))
    fields = ", ".join(f"`{name}` string" for name in header)
    place = F.shiftleft(F.col("_rank").cast("bigint"), _FILE_BITS) + F.col("place")
    return body.select(place.alias(PLACE), F.from_csv("text", fields, options).alias("_row")).select(PLACE, "_row.*")
