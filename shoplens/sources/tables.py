"""Access to the shop's tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet carries its schema, and projections and filters applied later are
    pushed into the scan by the optimizer.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_events")


def review_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_events")


def delivery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_records")


def blocklist_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocklist_log")


def catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_items")


def rating_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_exports")


def spam_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spam_corpus")


def message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_lines")
