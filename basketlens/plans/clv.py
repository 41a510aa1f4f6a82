"""Lifetime value jobs: from invoice lines to a tiered CLV table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.cleaning import exact_sum
from basketlens.functions.dates import DEFAULT_AS_OF, as_of_literal
from basketlens.functions.special import column
from basketlens.operators.cleaning import lines_until
from basketlens.operators.clv import forecast, horizon_values, purchase_forecast_sql, scale_and_tier, spend_forecast_sql, upgrade_targets
from basketlens.operators.fitting import FitResult, fit_bgnbd, fit_gamma_gamma, require_converged
from basketlens.operators.intervals import value_intervals
from basketlens.operators.lifetime import lifetime_summary, value_model_lines
from basketlens.operators.ranking import dense_positions
from basketlens.plans.materialize import reliable

DEFAULT_COUNTRY = "United Kingdom"


@dataclass
class ValueModel:
    """A lifetime summary with the two models fitted to it."""

    summary: DataFrame
    purchase: FitResult
    spend: FitResult
    limits: dict


def summarise_customers(lines: DataFrame, as_of=None, country: str | None = DEFAULT_COUNTRY, group_cols=()) -> tuple[DataFrame, dict]:
    """The stored lifetime summary of the lines up to ``as_of``, and the clamping limits.

    The limits cover all countries; the country is kept afterwards.
    """
    kept, limits = value_model_lines(lines_until(lines, as_of), country)
    return reliable(lifetime_summary(kept, as_of, group_cols)), limits


def fit_value_model(lines: DataFrame, as_of=None, country: str | None = DEFAULT_COUNTRY) -> ValueModel:
    """Summarise the customers at the analysis date and fit both models to them."""
    summary, limits = summarise_customers(lines, as_of, country)
    purchase = require_converged(fit_bgnbd(summary))[()]
    spend = require_converged(fit_gamma_gamma(summary))[()]
    return ValueModel(summary, purchase, spend, limits)


def value_table(model: ValueModel, months: int = 6, tier_on: str = "clv", approx: bool = False) -> DataFrame:
    """The CLV table of a fitted model: forecasts, scaled value and tiers."""
    # Tiering reads the forecasts several times (edges, brackets, labels):
    # the series are summed once and the table written.
    scored = reliable(forecast(model.summary, model.purchase.params, model.spend.params, months))
    return scale_and_tier(scored, tier_on, approx=approx)


def country_forecast(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY, months: int = 6) -> DataFrame:
    """Six-month CLV table with tiers on clv for one country's repeat customers."""
    return value_table(fit_value_model(lines, as_of, country), months)


def any_horizon_forecast(lines: DataFrame, months: int = 3, as_of=None) -> DataFrame:
    """CLV over ``months`` for all given lines (no country filter), tiered on scaled_clv."""
    return value_table(fit_value_model(lines, as_of, None), months, tier_on="scaled_clv")


def top_by(table: DataFrame, metric: str, k: int, columns, tiebreak: str = "customer_id") -> DataFrame:
    """The k rows with the largest ``metric`` (ties by ``tiebreak`` ascending), ranked 1..k.

    A top-k report: Spark plans the ordered limit as a per-partition top-k
    followed by a single merge of at most k rows per partition; the rank
    window then runs over those k rows only.
    """
    top = table.orderBy(F.desc(metric), F.asc(tiebreak)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(metric), F.asc(tiebreak))).cast("int"))
    return ranked.select("rank", *columns)


def horizon_top10(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Top ten customers by CLV at one and at twelve months, side by side.

    The lines are those of the country table after cleaning and clamping;
    the reusable pipeline cleans and clamps them again and fits once.
    """
    country_lines, _ = value_model_lines(lines_until(lines, as_of), country)
    model = fit_value_model(country_lines.drop("total_price"), as_of, None)
    values = reliable(horizon_values(model.summary, model.purchase.params, model.spend.params, [1, 12]))
    one = top_by(values, "clv_1", 10, ["customer_id", "clv_1"]).withColumnsRenamed({"rank": "rank_1_month", "clv_1": "clv_1_month"})
    twelve = top_by(values, "clv_12", 10, ["customer_id", "clv_12"]).withColumnsRenamed({"rank": "rank_12_months", "clv_12": "clv_12_months"})
    return one.join(twelve, "customer_id", "full_outer").select("customer_id", "rank_1_month", "clv_1_month", "rank_12_months", "clv_12_months")


def horizon_rank_shift(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each customer's value rank at one and twelve months under one fit.

    Ranks come from a range-partitioned global sort, not a single-partition window.
    """
    model = fit_value_model(lines, as_of, country)
    values = horizon_values(model.summary, model.purchase.params, model.spend.params, [1, 12])
    table = values.select("customer_id", F.col("clv_1").alias("clv_1_month"), F.col("clv_12").alias("clv_12_months"))
    ranked = dense_positions(table, [F.desc("clv_1_month"), F.asc("customer_id")], "rank_1_month")
    ranked = dense_positions(ranked, [F.desc("clv_12_months"), F.asc("customer_id")], "rank_12_months")
    return ranked.select(
        "customer_id",
        "clv_1_month",
        "clv_12_months",
        F.col("rank_1_month").cast("int").alias("rank_1_month"),
        F.col("rank_12_months").cast("int").alias("rank_12_months"),
        (F.col("rank_1_month") - F.col("rank_12_months")).cast("int").alias("rank_change"),
    )


def value_by_horizon(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY, months=(1, 3, 6, 12)) -> DataFrame:
    """Value of each customer over several horizons under one fit: a row per customer and horizon."""
    model = fit_value_model(lines, as_of, country)
    values = horizon_values(model.summary, model.purchase.params, model.spend.params, months)
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("months"), F.col(f"clv_{n}").alias("clv")) for n in months]))
    return values.select("customer_id", each.alias("_h")).select("customer_id", "_h.*")


def country_intervals(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY, level: float = 0.9, months: int = 6) -> DataFrame:
    """Each repeat customer's value with the interval that chance in the choice of customers leaves it."""
    model = fit_value_model(lines, as_of, country)
    scored = reliable(forecast(model.summary, model.purchase.params, model.spend.params, months))
    return value_intervals(scored, model.purchase, model.spend, months, level)


def tier_upgrades(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY, months: int = 6) -> DataFrame:
    """The value tier of each repeat customer beside the one that a further purchase would lift them to."""
    model = fit_value_model(lines, as_of, country)
    scored = reliable(forecast(model.summary, model.purchase.params, model.spend.params, months))
    return upgrade_targets(scored, model.purchase.params, model.spend.params, months)


def churn_risk(lines: DataFrame, as_of=None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Probability that each repeat customer has left for good, beside their value and tier."""
    model = fit_value_model(lines, as_of, country)
    r, alpha, a, b = (F.lit(float(model.purchase.params[n])) for n in ("r", "alpha", "a", "b"))
    x, idle = F.col("frequency"), (alpha + F.col("T")) / (alpha + F.col("recency"))
    odds = a / (b + x - 1) * F.pow(idle, r + x)
    return value_table(model).select(
        "customer_id", (F.col("T") - F.col("recency")).alias("weeks_since_purchase"), (1 - 1 / (1 + odds)).alias("churn_probability"), "clv", "segment"
    )


def _moment(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(DEFAULT_AS_OF if as_of is None else as_of))


def holdout_check(lines: DataFrame, cutoff="2011-06-11 00:00:00", as_of=None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Forecast from the lines up to ``cutoff`` beside what customers bought until ``as_of``.

    Later lines are clamped to the limits found at the cutoff, so that nothing
    of the later period reaches the forecast or its measure.
    """
    model = fit_value_model(lines, cutoff, country)
    weeks = (_moment(as_of) - _moment(cutoff)) / dt.timedelta(days=7)
    later = lines_until(lines, as_of).where(F.col("invoice_date") > as_of_literal(cutoff))
    bought, _ = value_model_lines(later, country, model.limits)
    actual = bought.groupBy("customer_id").agg(F.count_distinct("invoice").alias("_purchases"), exact_sum(F.col("total_price")).alias("_revenue"))
    expected = model.summary.select(
        "customer_id",
        "frequency",
        column(purchase_forecast_sql(float(weeks), model.purchase.params)).alias("expected_purchases"),
        column(spend_forecast_sql(model.spend.params)).alias("_spend"),
    )
    return expected.join(actual, "customer_id", "left").select(
        "customer_id",
        "frequency",
        "expected_purchases",
        F.coalesce("_purchases", F.lit(0)).cast("long").alias("actual_purchases"),
        (F.col("expected_purchases") * F.col("_spend")).alias("expected_revenue"),
        F.coalesce("_revenue", F.lit(0.0)).alias("actual_revenue"),
    )


def tier_summary(table: DataFrame) -> DataFrame:
    """Count, mean and sum of every forecast column per value tier."""
    cols = ["recency", "T", "frequency", "monetary", "expected_purc_1_week", "expected_purc_1_month", "expected_average_profit", "clv", "scaled_clv"]
    aggs = [F.count(F.lit(1)).alias("customers")]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.sum(c).alias(f"{c}_sum")]
    return table.groupBy("segment").agg(*aggs)
