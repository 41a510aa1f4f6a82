"""Value-model lines and the per-customer lifetime summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.cleaning import exact_sum
from basketlens.functions.dates import as_of_literal, elapsed_whole_days
from basketlens.operators.cleaning import clean_for_value_model, keep_country, with_line_total
from basketlens.operators.outliers import cap_outliers, outlier_limits


def value_model_lines(lines: DataFrame, country: str | None = None, limits: dict | None = None):
    """Clean, clamp and total the lines for value modelling, then keep one country.

    The limits come from the cleaned lines of every country, before the
    country filter. Returns ``(lines, limits)``.
    """
    cleaned = clean_for_value_model(lines)
    if limits is None:
        limits = outlier_limits(cleaned)
    capped = with_line_total(cap_outliers(cleaned, limits))
    return keep_country(capped, country), limits


def lifetime_summary(lines: DataFrame, as_of=None, group_cols=()) -> DataFrame:
    """Per customer, in weeks: first-to-last span ``recency``, age ``T``,
    distinct invoices ``frequency`` and mean spend per invoice ``monetary``.

    Keeps customers with positive mean spend and at least two invoices.
    """
    keys = [*group_cols, "customer_id"]
    seven = F.lit(7.0)
    per_customer = lines.groupBy(*keys).agg(
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("_freq"),
        exact_sum(F.col("total_price")).alias("_total"),
    )
    out = per_customer.select(
        *keys,
        (elapsed_whole_days(F.col("_first"), F.col("_last")) / seven).alias("recency"),
        (elapsed_whole_days(F.col("_first"), as_of_literal(as_of)) / seven).alias("T"),
        F.col("_freq").cast("long").alias("frequency"),
        (F.col("_total") / F.col("_freq")).alias("monetary"),
    )
    return out.where((F.col("monetary") > 0) & (F.col("frequency") > 1))
