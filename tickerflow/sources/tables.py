"""Reading the landed tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import API_PAGE_SCHEMA, HISTORY_SCHEMA, NORMALIZED_SCHEMA

SCHEMAS = {
    "price_history": HISTORY_SCHEMA,
    "normalized_quotes": NORMALIZED_SCHEMA,
    "api_pages": API_PAGE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_history")


def read_normalized_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "normalized_quotes")


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")
