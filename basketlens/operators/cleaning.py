"""Cleaning recipes for invoice lines.

Two recipes are in use. RFM scoring drops incomplete and cancelled lines and
keeps everything else; value modelling also drops lines without a positive
quantity and clamps quantity and price to outlier limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.cleaning import is_cancelled, is_complete, line_total, quality_reason
from basketlens.functions.dates import as_of_literal
from basketlens.schema import LINE_COLUMNS, SOURCE_COLUMNS


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop a line when any of the eight source columns is null or NaN."""
    return lines.where(is_complete())


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Drop lines whose invoice number contains an upper-case ``C``."""
    return lines.where(~is_cancelled())


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("quantity") > 0)


def lines_until(lines: DataFrame, as_of=None) -> DataFrame:
    """Lines dated at or before the analysis date."""
    return lines.where(F.col("invoice_date") <= as_of_literal(as_of))


def keep_country(lines: DataFrame, country: str | None) -> DataFrame:
    """Lines of one country (exact text); ``None`` keeps every country."""
    return lines if country is None else lines.where(F.col("country") == F.lit(country))


def with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_price", line_total())


def clean_for_rfm(lines: DataFrame) -> DataFrame:
    """Complete, not cancelled lines with ``total_price``; repeated rows stay."""
    return with_line_total(drop_cancelled(drop_incomplete(lines)).select(*SOURCE_COLUMNS))


def clean_for_value_model(lines: DataFrame) -> DataFrame:
    """Complete, not cancelled lines with a positive quantity (before clamping)."""
    return keep_positive_quantity(drop_cancelled(drop_incomplete(lines))).select(*SOURCE_COLUMNS)


def split_by_quality(lines: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first failed value-model check, or null."""
    return lines.select(*LINE_COLUMNS, quality_reason().alias("reason"))


def stage_counts(lines: DataFrame, group_cols=()) -> DataFrame:
    """Rows left after each cleaning step, in one pass (optionally per group)."""
    complete = is_complete()
    kept = complete & ~is_cancelled()
    positive = kept & (F.col("quantity") > 0)
    return lines.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("complete"),
        F.count_if(kept).alias("not_cancelled"),
        F.count_if(positive).alias("positive_quantity"),
    )
