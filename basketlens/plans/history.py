"""How customers change over time: cohorts, segment history and moves between segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.cleaning import exact_sum
from basketlens.functions.dates import as_of_literal
from basketlens.operators.cleaning import clean_for_rfm, clean_for_value_model, lines_until, with_line_total
from basketlens.operators.rfm import keep_positive_monetary, rfm_metrics, score_rfm
from basketlens.plans.materialize import reliable
from basketlens.plans.rfm import segment_customers

WINDOW_MONTHS = 12


def _month(date) -> Column:
    return F.trunc(date, "month")


def _months_between(first, last) -> Column:
    return (12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)).cast("int")


def cohort_retention(lines: DataFrame, as_of=None) -> DataFrame:
    """Customers and revenue per first-purchase month and months since then.

    Lines are first summed per customer and month, so the window over a
    customer's months is small however many lines the customer has.
    """
    kept = with_line_total(clean_for_value_model(lines_until(lines, as_of)))
    months = kept.groupBy("customer_id", _month("invoice_date").alias("_month")).agg(exact_sum(F.col("total_price")).alias("_revenue"))
    months = months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    since = _months_between("cohort_month", "_month").alias("months_since")
    cells = months.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"), exact_sum(F.col("_revenue")).alias("revenue"))
    # Everybody of a cohort bought in its first month.
    everybody = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", "customers", (F.col("customers") / everybody).alias("retention"), "revenue")


def segment_migration(lines: DataFrame, earlier_as_of="2011-06-11 00:00:00", as_of=None) -> DataFrame:
    """Customers per pair of segments at two dates, each scored on the lines up to its date."""
    before, now = (
        segment_customers(lines_until(lines, date), date).select("customer_id", F.col("segment").alias(name))
        for date, name in ((earlier_as_of, "segment_before"), (as_of, "segment_now"))
    )
    return before.join(now, "customer_id", "full_outer").groupBy("segment_before", "segment_now").agg(F.count(F.lit(1)).alias("customers"))


def rolling_segments(lines: DataFrame, as_of=None, months: int = WINDOW_MONTHS) -> DataFrame:
    """Segments at each month end up to ``as_of``, from the ``months`` months before it.

    Lines are summed per customer, invoice and month before each of these rows
    is repeated for the windows it lies in.
    """
    keys = ["customer_id", "invoice", _month("invoice_date").alias("_month")]
    invoices = clean_for_rfm(lines).groupBy(*keys).agg(F.max("invoice_date").alias("invoice_date"), exact_sum(F.col("total_price")).alias("total_price"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.date_sub(F.add_months("_month", i), 1))
    windows = invoices.withColumn("month_end", F.explode(ends))
    midnight = F.date_add("month_end", 1).cast("timestamp_ntz")
    metrics = rfm_metrics(windows.where(midnight <= as_of_literal(as_of)), midnight, ["month_end"])
    return score_rfm(reliable(keep_positive_monetary(metrics)), ["month_end"])
