"""Profiles of a table: shapes, types, missing values, summary statistics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from basketlens.operators.cleaning import stage_counts
from basketlens.operators.outliers import stacked
from basketlens.operators.quantiles import exact_quantiles

QUARTILES = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)]


def _missing(df: DataFrame, name: str):
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def shape_by_stage(lines: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage (one pass) and the column count."""
    counts = stage_counts(lines)
    width = len(lines.columns)
    stages = ["raw", "complete", "not_cancelled", "positive_quantity"]
    pairs = ", ".join(f"'{s}', `{s}`" for s in stages)
    return counts.select(F.expr(f"stack({len(stages)}, {pairs}) AS (stage, rows)")).select(
        "stage", F.col("rows").cast("long").alias("rows"), F.lit(width).cast("int").alias("columns")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Position, Spark SQL type and count of present (not null, not NaN) values per column."""
    aggs = [F.count_if(~_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    row_expr = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(df.schema.fields)
    )
    return df.agg(*aggs).select(F.expr(f"stack({len(df.columns)}, {row_expr}) AS (position, column_name, data_type, non_null)")).select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("non_null").cast("long")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a float column) per column."""
    aggs = [F.count_if(_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    row_expr = ", ".join(f"'{f.name}', c{i}" for i, f in enumerate(df.schema.fields))
    return df.agg(*aggs).select(F.expr(f"stack({len(df.columns)}, {row_expr}) AS (column_name, missing)")).select(
        "column_name", F.col("missing").cast("long")
    )


def describe(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    All columns are stacked into (column_name, value) so one scan feeds both
    the moments and the exact quartiles. Null and NaN values are ignored.
    """
    long_form = stacked(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long_form.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long_form, "value", QUARTILES, group_cols=["column_name"], names=["p25", "p50", "p75"]).drop("n")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    # Every column gets a row, even one with no values (count 0, statistics null).
    out = names.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )
