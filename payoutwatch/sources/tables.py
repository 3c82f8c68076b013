"""Where the input tables live.

Jobs take their inputs as ``tables_dir``: a folder with one Parquet dataset per table, or
a mapping from table name to its own location, a path or a catalog table name.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet dataset of a table: ``<tables_dir>/<name>.parquet`` (a file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str | Mapping[str, str], name: str) -> DataFrame:
    """A table by name; in a mapping, a location with a slash is a path, others are catalog names."""
    if isinstance(tables_dir, str):
        return spark.read.parquet(table_path(tables_dir, name))
    location = tables_dir[name]
    return spark.read.parquet(location) if "/" in location else spark.table(location)
