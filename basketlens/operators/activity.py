"""Who was active when, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the size of the sketches: an estimate is off by about 0.6 % of the union.
SKETCH_BITS = 15


def daily_customers(lines: DataFrame) -> DataFrame:
    """(day, customers): a theta sketch of the customers of each day of ``lines`` (customer_id, invoice_date).

    Sketches of any days can be united and intersected later without the lines. A new
    day adds a row; lines that come late for a day give a further row, which counts as well.
    """
    return lines.groupBy(F.to_date("invoice_date").alias("day")).agg(F.theta_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customers_by_period(daily: DataFrame, period) -> DataFrame:
    """(period, customers): the daily sketches united per value of the expression ``period`` of ``day``."""
    return daily.groupBy(period.alias("period")).agg(F.theta_union_agg("customers", F.lit(SKETCH_BITS)).alias("customers"))


def quarter_overlap(daily: DataFrame) -> DataFrame:
    """Estimated customers of each pair of quarters, and of both, from daily sketches.

    Every quarter with a day in ``daily`` meets itself and each later one.
    """
    quarters = customers_by_period(daily, F.trunc("day", "quarter"))
    last = quarters.agg(F.max("period").alias("last"))
    months = F.sequence("period", "last", F.expr("INTERVAL 3 MONTHS"))
    first = quarters.join(F.broadcast(last)).select(F.col("period").alias("quarter_a"), F.col("customers").alias("a"), F.explode(months).alias("quarter_b"))
    pairs = first.join(quarters.select(F.col("period").alias("quarter_b"), F.col("customers").alias("b")), "quarter_b")
    both = F.when(F.col("quarter_a") == F.col("quarter_b"), F.theta_sketch_estimate("a")).otherwise(F.theta_sketch_estimate(F.theta_intersection("a", "b")))
    return pairs.select("quarter_a", "quarter_b", F.theta_sketch_estimate("a").alias("customers_a"), F.theta_sketch_estimate("b").alias("customers_b"), both.alias("customers_both"))
