"""Locating and loading the Parquet tables a source root holds."""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a source root (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def is_path_not_found(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def read_table_optional(
    spark: SparkSession, path: str, schema: T.StructType, reader=None
) -> tuple[DataFrame, bool]:
    """Load `path` if it exists; otherwise log an error and return an empty frame.

    Only a missing location is tolerated.  Any other failure (an unreadable
    or corrupt file) propagates.  Returns the frame and whether it was found.
    """
    reader = reader or (lambda p: spark.read.parquet(p))
    try:
        return reader(path), True
    except AnalysisException as err:
        if not is_path_not_found(err):
            raise
        log.error("source not found, continuing without it: %s", path)
        return spark.createDataFrame([], schema), False
