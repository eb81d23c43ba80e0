"""Readers for the input tables, each with its fixed schema.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with the
declared schema skips inference, and Catalyst prunes columns and pushes filters
into the scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow import schemas
from newsflow.session import ensure_settings


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema."""
    ensure_settings(spark)
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    # Parquet files keep their own nullability; select by name in schema order
    # so callers see the declared column order whatever the file layout.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def site_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_rules")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def task_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_log")


def article_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_store")


def worker_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "worker_outcomes")


def article_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_archive")
