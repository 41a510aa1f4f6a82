"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.schema import LINE_SCHEMA, conform


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored invoice lines (nine columns) of a data folder."""
    return conform(spark.read.parquet(table_path(data_dir, "invoice_lines")), LINE_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
