"""CSV audience lists and parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ranking import dense_positions


def numbered(df: DataFrame, order, name: str = "row_number") -> DataFrame:
    """Add a 0-based ``row_number`` in the given total order, without a one-task window."""
    return dense_positions(df, order, "_pos").withColumn(name, (F.col("_pos") - F.lit(1)).cast("long")).drop("_pos")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row, replacing whatever was at ``path``.

    An empty result still produces a file holding the header.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
