"""The patron directory: customer number and legal name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.sources.tables import read_table


def patron_directory(patrons: DataFrame) -> DataFrame:
    """(patron_id, customer_name), one row per directory row, values as stored."""
    return patrons.select(
        F.col("customernumber").alias("patron_id"), F.col("customername").alias("customer_name")
    )


def patron_directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patron_directory(read_table(spark, tables_dir, "patrons"))


def resolved_names(directory: DataFrame) -> DataFrame:
    """One name per patron: the smallest non-NULL name as stored, NULL if there is none.

    This is the name the case row keeps when the directory lists a number twice.
    """
    return directory.groupBy("patron_id").agg(F.min("customer_name").alias("customer_name"))
