"""Customer lifetime value: forecasts, min-max scaling and value tiers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.models import (
    WEEKS_PER_MONTH,
    discounted_value_from_forecasts_sql,
    expected_purchases_sql,
    expected_purchases_until,
    expected_spend_sql,
)
from basketlens.functions.segments import value_tier
from basketlens.functions.special import column
from basketlens.operators.quantiles import exact_quantiles, quantile_bin
from basketlens.schema import CLV_COLUMNS
from basketlens.session import ship_package

MONTHS = 6
DISCOUNT_RATE = 0.01
TIER_POINTS = [Fraction(0), Fraction(1, 4), Fraction(1, 2), Fraction(3, 4), Fraction(1)]


def purchase_forecast_sql(weeks, purchase: dict) -> str:
    """E(t) of each summary row for literal or column parameters."""
    return expected_purchases_sql(weeks, "frequency", "recency", "T", purchase["r"], purchase["alpha"], purchase["a"], purchase["b"])


def spend_forecast_sql(spend: dict) -> str:
    return expected_spend_sql("frequency", "monetary", spend["p"], spend["q"], spend["v"])


def purchase_forecasts(summary: DataFrame, weeks: list, purchase: dict) -> Column:
    """Array of E(t) of each summary row for every t of ``weeks``; the series of many rows are summed together."""
    ship_package(summary.sparkSession)
    ends = np.array(weeks, dtype=float)

    def until(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(expected_purchases_until(ends, *columns)))

    params = [F.col(value) if isinstance(value, str) else F.lit(float(value)) for value in (purchase[n] for n in ("r", "alpha", "a", "b"))]
    inputs = [F.col(name).cast("double") for name in ("frequency", "recency", "T")]
    return F.pandas_udf(until, "array<double>")(*inputs, *params)


def horizon_values(summary: DataFrame, purchase: dict, spend: dict, months, discount_rate=DISCOUNT_RATE) -> DataFrame:
    """Add ``expected_average_profit`` and, for each n of ``months``, the value ``clv_n``.

    ``purchase`` holds r, alpha, a, b and ``spend`` p, q, v, each a number or
    the name of a column; ``discount_rate`` likewise. All horizons share the
    expected purchases up to each month end.
    """
    ends = [WEEKS_PER_MONTH * i for i in range(1, max(months) + 1)]
    series = summary.withColumns({"expected_average_profit": column(spend_forecast_sql(spend)), "_ends": purchase_forecasts(summary, ends, purchase)})
    value = lambda n: column(discounted_value_from_forecasts_sql([f"_ends[{i}]" for i in range(n)], "expected_average_profit", discount_rate))
    return series.withColumns({f"clv_{n}": value(n) for n in months}).drop("_ends")


def forecast(summary: DataFrame, purchase: dict, spend: dict, months: int = MONTHS, discount_rate=DISCOUNT_RATE) -> DataFrame:
    """Add the purchase, spend and discounted value forecasts to a lifetime summary.

    Forecasts need no shuffle; they are evaluated where the rows are.
    """
    soon = summary.withColumn("_soon", purchase_forecasts(summary, [1, 4], purchase))
    purchases = soon.withColumns({"expected_purc_1_week": F.col("_soon")[0], "expected_purc_1_month": F.col("_soon")[1]}).drop("_soon")
    return horizon_values(purchases, purchase, spend, [months], discount_rate).withColumnRenamed(f"clv_{months}", "clv")


def upgrade_targets(scored: DataFrame, purchase: dict, spend: dict, months: int = MONTHS, discount_rate=DISCOUNT_RATE) -> DataFrame:
    """Value and tier of each customer, now and had they bought once more today for their usual spend.

    ``scored`` is a table of :func:`forecast` made with the same models. Tiers
    keep the edges of today's values, and each customer is changed alone.
    """
    edges = exact_quantiles(scored, "clv", TIER_POINTS[1:4], names=["e1", "e2", "e3"]).select("e1", "e2", "e3")
    bought = scored.select("customer_id", "clv", (F.col("frequency") + 1).alias("frequency"), F.col("T").alias("recency"), "T", "monetary")
    after = horizon_values(bought, purchase, spend, [months], discount_rate).withColumnRenamed(f"clv_{months}", "clv_after")
    tier = lambda value: value_tier(quantile_bin(F.col(value), [F.col("e1"), F.col("e2"), F.col("e3")]))
    # The edges are one row, so this join adds columns and no rows.
    return after.join(F.broadcast(edges)).select("customer_id", "clv", tier("clv").alias("segment"), "clv_after", tier("clv_after").alias("segment_after"))


def scale_and_tier(values: DataFrame, tier_on: str = "clv", group_cols=(), approx: bool = False) -> DataFrame:
    """Add ``scaled_clv`` (min-max within the group, 0 if constant) and ``segment``.

    The segment is the quartile bin of ``tier_on`` (``clv`` or
    ``scaled_clv``) labelled D, C, B, A with A the highest. Quartile edges are
    exact interpolated quantiles unless ``approx`` asks for sketch values.
    """
    group_cols = list(group_cols)
    keys = group_cols or ["_all"]
    base = values if group_cols else values.withColumn("_all", F.lit(0))
    if approx:
        stats = base.groupBy(*keys).agg(
            F.min("clv").alias("lo"),
            F.max("clv").alias("hi"),
            F.percentile_approx("clv", [0.25, 0.5, 0.75], 10_000).alias("_e"),
        ).select(*keys, "lo", "hi", *[F.col("_e")[i].alias(f"e{i + 1}") for i in range(3)])
    else:
        stats = exact_quantiles(base, "clv", TIER_POINTS, group_cols=keys, names=["lo", "e1", "e2", "e3", "hi"])
    joined = base.join(F.broadcast(stats), keys)
    spread = F.col("hi") - F.col("lo")
    scaled = F.when(spread > 0, (F.col("clv") - F.col("lo")) / spread).otherwise(F.lit(0.0))
    joined = joined.withColumn("scaled_clv", scaled)
    if tier_on == "clv":
        edges = [F.col(f"e{k}") for k in (1, 2, 3)]
    elif tier_on == "scaled_clv":
        edges = [F.when(spread > 0, (F.col(f"e{k}") - F.col("lo")) / spread).otherwise(F.lit(0.0)) for k in (1, 2, 3)]
    else:
        raise ValueError("tier_on must be 'clv' or 'scaled_clv'")
    joined = joined.withColumn("segment", value_tier(quantile_bin(F.col(tier_on), edges)))
    return joined.select(*group_cols, *CLV_COLUMNS)
