"""Writers for CSV exports, text reports and atomically published tables.

CSV options are chosen so that a written folder reads back to the same
rows: quotes are escaped by doubling, surrounding spaces are kept, an empty
string is written quoted while null is written as nothing, and timestamps
keep microseconds and their offset.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.sources.csv_files import PLACE, read_csv_in_order

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# What the CSV reader gives for a quoted empty value, to tell it from null.
_EMPTY_TEXT = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a CSV folder with one header line per file, replacing `path`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by write_csv, binding columns by header name.

    multiLine lets quoted values hold line breaks; FAILFAST turns a line that
    does not fit the schema into an error instead of a silent null.
    """
    table = (
        spark.read.options(**CSV_OPTIONS | {"emptyValue": _EMPTY_TEXT})
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return table.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def read_written_order(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like `read_csv`, with each row's `place` in the files; places ascend but are not consecutive."""
    text = read_csv_in_order(spark, path, empty=_EMPTY_TEXT)
    typed = [F.when(F.col(f.name) == _EMPTY_TEXT, "").otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return text.select(PLACE, *typed)


# Atomic publishing ------------------------------------------------------------
#
# An output location holds complete versions under `versions/<id>` and one
# empty marker file per published version under `published/<id>`.  A version
# is written whole by Spark's committer first; only then is its marker
# created.  Readers take the version of the greatest marker, so they see the
# previous complete version or the new complete one, never a partial write.
# Version ids start with a zero-padded clock reading, so names sort by time.


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def new_version_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def version_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/versions/{version}"


def publish(spark: SparkSession, location: str, version: str) -> None:
    """Mark `version` of `location` as the current one."""
    fs, _, jvm = _fs(spark, location)
    marker = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/published/{version}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, location: str) -> str | None:
    """The most recently published version of `location`, or None."""
    fs, _, jvm = _fs(spark, location)
    markers = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/published")
    if not fs.exists(markers):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(markers)]
    names = [n for n in names if not n.startswith((".", "_"))]
    return max(names) if names else None


def current_path(spark: SparkSession, location: str) -> str:
    version = current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"nothing published at {location}")
    return version_path(location, version)


def write_published(df: DataFrame, location: str, fmt: str = "parquet", partition_cols: list[str] | None = None, **options) -> str:
    """Write `df` as a new version of `location` and publish it; returns its path."""
    spark = df.sparkSession
    version = new_version_id()
    path = version_path(location, version)
    df.write.mode("errorifexists").options(**options).format(fmt).partitionBy(*partition_cols or []).save(path)
    publish(spark, location, version)
    return path


def read_published(spark: SparkSession, location: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    reader = spark.read.options(**options).format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current_path(spark, location))


# Paths and partition replacement -------------------------------------------------


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (scratch output)."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


# Overwriting deletes the old files before it moves the new ones in.  So that a
# stop in between loses nothing, the new rows are first written whole to
# `<location>_pending/versions/<id>`; a marker under `<location>_pending/published`
# says that they have arrived in the table.


def _move_in(spark: SparkSession, location: str, version: str, schema: T.StructType, partition_cols: list[str]) -> None:
    rows = spark.read.schema(schema).parquet(version_path(f"{location}_pending", version))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if partition_cols else "static")
    writer.partitionBy(*partition_cols).parquet(location)
    publish(spark, f"{location}_pending", version)


def append_rows(df: DataFrame, location: str, partition_cols: list[str], gathered: bool = False) -> None:
    """Add the rows of `df` to their partitions; the files already there stay as they are.

    `gathered` says that `df` already has the rows of a partition together,
    so that they need not be moved to end up in few files.
    """
    rows = df if gathered else df.hint("rebalance", *map(F.col, partition_cols))
    rows.write.mode("append").partitionBy(*partition_cols).parquet(location)


def replace_rows(df: DataFrame, location: str, partition_cols: list[str] | None = None) -> None:
    """Replace the partitions that `df` has rows for, or without `partition_cols` the whole table.

    `df` may read `location` itself.  After a stop, `finish_replacement`
    completes what was begun.
    """
    spark, version, columns = df.sparkSession, new_version_id(), partition_cols or []
    staged = version_path(f"{location}_pending", version)
    # Rebalancing gathers a partition's rows in few files and still splits a large one.
    rows = df.hint("rebalance", *map(F.col, columns)) if columns else df
    rows.write.mode("errorifexists").partitionBy(*columns).parquet(staged)
    _move_in(spark, location, version, df.schema, columns)
    remove_own(spark, staged)


def finish_replacement(spark: SparkSession, location: str, schema: T.StructType, partition_cols: list[str] | None = None) -> None:
    """Move in the rows that a stopped `replace_rows` had written whole but not yet moved.

    Call it before reading a table that is to be merged.  The staged folder
    of the stopped run stays.
    """
    fs, versions, _ = _fs(spark, f"{location}_pending/versions")
    if not fs.exists(versions):
        return
    for version in sorted(s.getPath().getName() for s in fs.listStatus(versions)):
        written = path_exists(spark, f"{version_path(f'{location}_pending', version)}/_SUCCESS")
        if written and not path_exists(spark, f"{location}_pending/published/{version}"):
            _move_in(spark, location, version, schema, partition_cols or [])
