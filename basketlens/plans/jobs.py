"""One job per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the parquet tables ``invoice_lines``,
``workbooks`` and ``scoring_params``. Each job reads what it needs, runs the
library's operators with their default parameters and returns the result.
Jobs whose work is a write (audience files, database tables, lake tables)
write under the session's shared checkpoint folder and return the rows read
back from what they wrote.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.cleaning import is_cancelled, is_complete
from basketlens.functions.segments import segment_of
from basketlens.functions.special import column
from basketlens.operators import calibration, profiling
from basketlens.operators.activity import daily_customers, quarter_overlap
from basketlens.operators.baskets import product_pairs
from basketlens.operators.cleaning import clean_for_rfm, clean_for_value_model, drop_incomplete, keep_positive_quantity, split_by_quality, stage_counts
from basketlens.operators.clv import forecast, horizon_values, purchase_forecast_sql, scale_and_tier, spend_forecast_sql
from basketlens.operators.fitting import fit_bgnbd, fit_gamma_gamma, require_converged
from basketlens.operators.lifetime import lifetime_summary, value_model_lines
from basketlens.operators.outliers import cap_outliers, outlier_limits, stacked
from basketlens.operators.quantiles import approx_quantile_values, exact_quantiles
from basketlens.operators.rfm import keep_positive_monetary, rfm_metrics as customer_rfm_metrics, score_rfm
from basketlens.plans import campaigns
from basketlens.plans import clv as clv_plans
from basketlens.plans import exports, history, returns
from basketlens.plans import rfm as rfm_plans
from basketlens.plans.fixed import load_param_sets, with_param_sets
from basketlens.plans.materialize import reliable
from basketlens.schema import CLV_SCHEMA, LINE_COLUMNS
from basketlens.session import work_path
from basketlens.sources.tables import read_lines, read_table
from basketlens.sources.workbooks import distinct_contents, ingest_workbooks


def _lines(spark, data_dir):
    return read_lines(spark, data_dir)


# ---------------------------------------------------------------- cleaning


def clean_lines_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaned for RFM scoring, with the line total."""
    return clean_for_rfm(_lines(spark, data_dir))


def clean_lines_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaned for value modelling, quantity and price clamped, with the line total."""
    lines, _ = value_model_lines(_lines(spark, data_dir), None)
    return lines


def line_quantiles(spark: SparkSession, data_dir: str, probabilities=(0.01, 0.99)) -> DataFrame:
    """Exact interpolated quantiles of quantity and price of value-model lines."""
    long_form = stacked(clean_for_value_model(_lines(spark, data_dir)), ["quantity", "price"])
    names = [f"q{i}" for i in range(len(probabilities))]
    q = exact_quantiles(long_form, "value", [Fraction(str(p)) for p in probabilities], group_cols=["column_name"], names=names)
    each = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("probability"), F.col(n).alias("value")) for p, n in zip(probabilities, names)]))
    return q.select("column_name", each.alias("_q")).select("column_name", "_q.*")


def outlier_limits_table(lines: DataFrame) -> DataFrame:
    cleaned = clean_for_value_model(lines)
    limits = outlier_limits(cleaned)
    spark = lines.sparkSession
    counts = cleaned.agg(
        *[F.count_if(F.col(c) < F.lit(limits[c][2])).alias(f"{c}_below") for c in limits],
        *[F.count_if(F.col(c) > F.lit(limits[c][3])).alias(f"{c}_above") for c in limits],
    ).collect()[0]
    rows = [(c, *[float(v) for v in limits[c]], int(counts[f"{c}_below"]), int(counts[f"{c}_above"])) for c in limits]
    return spark.createDataFrame(rows, "column_name string, p01 double, p99 double, low_limit double, up_limit double, below bigint, above bigint")


def outlier_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamping limits of quantity and price and how many lines each clamps."""
    return outlier_limits_table(_lines(spark, data_dir))


def line_quality_split(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every line with the first failed value-model check (null if it passes).

    Passing lines go to a clean table and failing ones, with their reason, to
    a quarantine table; the rows of both are returned.
    """
    base = path or work_path(spark, "line_quality_split")
    return exports.write_quality_split(split_by_quality(_lines(spark, data_dir)), f"{base}/clean", f"{base}/quarantine")


def cleaning_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left by each cleaning step, per stored country text."""
    return stage_counts(_lines(spark, data_dir), ["country"]).select(
        "country", *[F.col(c).cast("long") for c in ("raw", "complete", "not_cancelled", "positive_quantity")]
    )


# ---------------------------------------------------------------- profiling


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shape_by_stage(_lines(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_lines(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_lines(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(_lines(spark, data_dir), ["quantity", "price", "customer_id"])


def profile_describe_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, _ = value_model_lines(_lines(spark, data_dir), None)
    return profiling.describe(lines, ["quantity", "price", "customer_id"])


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_lines(spark, data_dir)).agg(F.count_distinct("stock_code").alias("distinct_products"))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_lines(spark, data_dir)).agg(F.approx_count_distinct("stock_code", 0.01).alias("distinct_products"))


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_lines(spark, data_dir)).groupBy("country").agg(F.approx_count_distinct("customer_id", 0.01).alias("customers"))


def product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_lines(spark, data_dir)).groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_plans.top_by(product_line_counts(spark, data_dir), "lines", 10, ["stock_code", "lines"], tiebreak="stock_code")


def top_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window

    top = drop_incomplete(_lines(spark, data_dir)).select("quantity").orderBy(F.desc("quantity")).limit(5)
    return top.select(F.row_number().over(Window.orderBy(F.desc("quantity"))).cast("int").alias("rank"), "quantity")


def latest_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return lines.where(is_complete() & ~is_cancelled()).agg(F.max("invoice_date").alias("latest_invoice_date"))


def preview_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    order = ["loaded_at", "invoice", "stock_code", "invoice_date", "quantity", "price", "customer_id", "description", "country"]
    return _lines(spark, data_dir).orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n).select(*LINE_COLUMNS)


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_for_value_model(_lines(spark, data_dir))
    rows = []
    for c in ("quantity", "price"):
        for p, v in zip((0.01, 0.99), approx_quantile_values(cleaned, c, [0.01, 0.99])):
            rows.append((c, p, float(v) if v is not None else None))
    return spark.createDataFrame(rows, "column_name string, probability double, value double")


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_for_value_model(_lines(spark, data_dir))
    rows = []
    for c in ("quantity", "price"):
        p01, p99 = approx_quantile_values(cleaned, c, [0.01, 0.99])
        d = p99 - p01
        rows.append((c, float(p01), float(p99), p01 - 1.5 * d, p99 + 1.5 * d))
    return spark.createDataFrame(rows, "column_name string, p01 double, p99 double, low_limit double, up_limit double")


# ---------------------------------------------------------------- RFM


def rfm_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and total spend of every customer (spend of any sign)."""
    return customer_rfm_metrics(clean_for_rfm(_lines(spark, data_dir)), as_of)


def rfm_segmentation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every customer scored into recency/frequency/spend quintiles and named."""
    return rfm_plans.segment_customers(_lines(spark, data_dir), as_of)


def rfm_segmentation_by_country(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return rfm_plans.segment_customers(_lines(spark, data_dir), as_of, ["country"])


def approx_rfm_segmentation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    metrics = reliable(keep_positive_monetary(customer_rfm_metrics(clean_for_rfm(_lines(spark, data_dir)), as_of)))
    probs = [0.2, 0.4, 0.6, 0.8]
    edges = {c: approx_quantile_values(metrics, c, probs) for c in ("recency", "monetary")}
    return score_rfm(metrics, approx_edges=edges)


def rfm_metrics_describe(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return profiling.describe(rfm_segmentation(spark, data_dir, as_of), ["recency", "frequency", "monetary"])


def rfm_segment_means(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return rfm_plans.segment_means(rfm_segmentation(spark, data_dir, as_of))


def rfm_score_grid(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers in each of the 25 recency-by-frequency cells, empty cells included."""
    counts = rfm_segmentation(spark, data_dir, as_of).groupBy("recency_score", "frequency_score").agg(F.count(F.lit(1)).alias("customers"))
    cells = spark.range(25).select((F.col("id") / 5 + 1).cast("int").alias("recency_score"), (F.col("id") % 5 + 1).cast("int").alias("frequency_score"))
    grid = cells.withColumn("segment", segment_of(F.col("recency_score"), F.col("frequency_score")))
    return grid.join(counts, ["recency_score", "frequency_score"], "left").select(
        "recency_score", "frequency_score", "segment", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


# ---------------------------------------------------------------- lifetime value


def lifetime_summary_job(spark: SparkSession, data_dir: str, as_of=None, country: str | None = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """Per-customer recency, age, purchase count and mean spend (weeks)."""
    lines, _ = value_model_lines(_lines(spark, data_dir), country)
    return lifetime_summary(lines, as_of)


def _summary(spark, data_dir, as_of=None, country=clv_plans.DEFAULT_COUNTRY):
    return clv_plans.summarise_customers(_lines(spark, data_dir), as_of, country)[0]


def bgnbd_fit(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    fit = fit_bgnbd(_summary(spark, data_dir, as_of, country))[()]
    p = fit.params
    return spark.createDataFrame(
        [(float(p["r"]), float(p["alpha"]), float(p["a"]), float(p["b"]), int(fit.customers), bool(fit.converged))],
        "r double, alpha double, a double, b double, customers bigint, converged boolean",
    )


def gamma_gamma_fit(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    fit = fit_gamma_gamma(_summary(spark, data_dir, as_of, country))[()]
    p = fit.params
    return spark.createDataFrame(
        [(float(p["p"]), float(p["q"]), float(p["v"]), int(fit.customers), bool(fit.converged))],
        "p double, q double, v double, customers bigint, converged boolean",
    )


def _country_summaries(spark, data_dir, as_of):
    summaries, _ = clv_plans.summarise_customers(_lines(spark, data_dir), as_of, None, ["country"])
    return summaries


def _country_rows(fits: dict, names) -> list:
    return [(k[0], *[float(f.params[n]) if f.converged else None for n in names], int(f.customers)) for k, f in fits.items()]


def bgnbd_fit_by_country(spark: SparkSession, data_dir: str, min_customers: int = 100, as_of=None) -> DataFrame:
    """The purchase model of every country with enough repeat customers; null parameters where they determine none."""
    fits = fit_bgnbd(_country_summaries(spark, data_dir, as_of), group_cols=["country"], min_customers=min_customers)
    rows = _country_rows(fits, ("r", "alpha", "a", "b"))
    return spark.createDataFrame(rows, "country string, r double, alpha double, a double, b double, customers bigint")


def gamma_gamma_fit_by_country(spark: SparkSession, data_dir: str, min_customers: int = 100, as_of=None) -> DataFrame:
    """The spend model of every country with enough repeat customers; null parameters where they determine none."""
    fits = fit_gamma_gamma(_country_summaries(spark, data_dir, as_of), group_cols=["country"], min_customers=min_customers)
    rows = _country_rows(fits, ("p", "q", "v"))
    return spark.createDataFrame(rows, "country string, p double, q double, v double, customers bigint")


def clv_all_countries(spark: SparkSession, data_dir: str, min_customers: int = 100, as_of=None) -> DataFrame:
    """Six-month CLV table with tiers for every country with enough repeat customers.

    Customers of a country that determine no model are listed without a forecast.
    """
    summaries = _country_summaries(spark, data_dir, as_of)
    purchase = fit_bgnbd(summaries, group_cols=["country"], min_customers=min_customers)
    spend = fit_gamma_gamma(summaries, group_cols=["country"], min_customers=min_customers)
    keys = sorted(set(purchase) & set(spend))
    if not keys:
        return spark.createDataFrame([], f"country string, {CLV_SCHEMA}")
    fitted = [k for k in keys if purchase[k].converged and spend[k].converged]
    params = spark.createDataFrame(
        [(k[0], *[float(purchase[k].params[n]) for n in ("r", "alpha", "a", "b")], *[float(spend[k].params[n]) for n in ("p", "q", "v")]) for k in fitted],
        "country string, r double, alpha double, a double, b double, p double, q double, v double",
    )
    joined = summaries.join(params, "country")
    scored = reliable(forecast(joined, _COLS_PARAMS, _SPEND_PARAMS))
    table = scale_and_tier(scored, "clv", group_cols=["country"])
    unfitted = summaries.where(F.col("country").isin([k[0] for k in keys if k not in fitted]))
    return table.unionByName(unfitted, allowMissingColumns=True)


def clv_country_forecast(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY, months: int = 6) -> DataFrame:
    """CLV forecast with value tiers for one country's repeat customers."""
    return clv_plans.country_forecast(_lines(spark, data_dir), as_of, country, months)


def approx_clv_tiers(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    model = clv_plans.fit_value_model(_lines(spark, data_dir), as_of, country)
    return clv_plans.value_table(model, approx=True)


def clv_forecast_any_horizon(spark: SparkSession, data_dir: str, months: int = 3, as_of=None) -> DataFrame:
    return clv_plans.any_horizon_forecast(_lines(spark, data_dir), months, as_of)


def clv_horizon_top10(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    return clv_plans.horizon_top10(_lines(spark, data_dir), as_of, country)


def clv_horizon_rank_shift(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    return clv_plans.horizon_rank_shift(_lines(spark, data_dir), as_of, country)


def clv_tier_summary(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    return clv_plans.tier_summary(clv_country_forecast(spark, data_dir, as_of, country))


def top_customers_by_clv(spark: SparkSession, data_dir: str, k: int = 10, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    return clv_plans.top_by(clv_country_forecast(spark, data_dir, as_of, country), "clv", k, ["customer_id", "clv", "scaled_clv"])


def top_customers_by_purchases(spark: SparkSession, data_dir: str, k: int = 15, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    return clv_plans.top_by(clv_country_forecast(spark, data_dir, as_of, country), "expected_purc_1_week", k, ["customer_id", "expected_purc_1_week", "expected_purc_1_month"])


def top_customers_by_spend_forecast(spark: SparkSession, data_dir: str, k: int = 20, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    return clv_plans.top_by(clv_country_forecast(spark, data_dir, as_of, country), "expected_average_profit", k, ["customer_id", "monetary", "expected_average_profit"])


def tier_upgrade_targets(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """Which customers one more purchase would lift into a higher value tier."""
    return clv_plans.tier_upgrades(_lines(spark, data_dir), as_of, country)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same invoice, to bundle them or show them side by side."""
    return product_pairs(clean_for_value_model(_lines(spark, data_dir)))


def rfm_clv_crosstab(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """Value tiers against RFM segments for the country's repeat customers."""
    table = clv_country_forecast(spark, data_dir, as_of, country).select("customer_id", F.col("segment").alias("clv_tier"), "clv")
    segments = rfm_segmentation(spark, data_dir, as_of).select("customer_id", F.col("segment").alias("rfm_segment"))
    return table.join(segments, "customer_id", "left").groupBy("rfm_segment", "clv_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("clv_sum")
    )


def frequency_calibration(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    summary = _summary(spark, data_dir, as_of, country)
    fit = require_converged(fit_bgnbd(summary))[()]
    return calibration.frequency_calibration(summary, {"fit": fit.params}).drop("param_set")


def clv_intervals(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY, level: float = 0.9) -> DataFrame:
    """Lifetime value of one country's repeat customers with its uncertainty."""
    return clv_plans.country_intervals(_lines(spark, data_dir), as_of, country, level)


def clv_forecast_by_horizon_table(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """Lifetime value at 1, 3, 6 and 12 months from one fit, in long form."""
    return clv_plans.value_by_horizon(_lines(spark, data_dir), as_of, country)


def clv_segment_summary(spark: SparkSession, data_dir: str, as_of=None, months: int = 6) -> DataFrame:
    """Forecast columns summed and averaged per value tier, over all countries together."""
    return clv_plans.tier_summary(clv_forecast_any_horizon(spark, data_dir, months, as_of))


def churn_risk_table(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """How likely each repeat customer has left, beside their value, to choose whom to win back."""
    return clv_plans.churn_risk(_lines(spark, data_dir), as_of, country)


def clv_holdout_check(spark: SparkSession, data_dir: str, cutoff="2011-06-11 00:00:00", as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """The value forecast of an earlier date beside what customers then bought."""
    return clv_plans.holdout_check(_lines(spark, data_dir), cutoff, as_of, country)


# ---------------------------------------------------------------- customers over time


def cohort_retention(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Returning customers and their spend per first-purchase month."""
    return history.cohort_retention(_lines(spark, data_dir), as_of)


def rfm_segment_migration(spark: SparkSession, data_dir: str, earlier_as_of="2011-06-11 00:00:00", as_of=None) -> DataFrame:
    """Customers who moved from each segment to each other one between two dates."""
    return history.segment_migration(_lines(spark, data_dir), earlier_as_of, as_of)


def rfm_segmentation_rolling(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every customer's segment at each month end, from the twelve months before it."""
    return history.rolling_segments(_lines(spark, data_dir), as_of)


def segment_product_affinity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Products that a segment buys more often than customers at large."""
    return campaigns.product_affinity(_lines(spark, data_dir), as_of)


def returns_netted_purchases(spark: SparkSession, data_dir: str, unmatched_path: str | None = None) -> DataFrame:
    """Purchases less the units that cancelled lines took back from them."""
    return returns.net_purchases(_lines(spark, data_dir), unmatched_path or work_path(spark, "unmatched_returns"))


# ---------------------------------------------------------------- fixed parameter sets


def _fixed(spark, data_dir, as_of=None, country=clv_plans.DEFAULT_COUNTRY):
    return _summary(spark, data_dir, as_of, country), read_table(spark, data_dir, "scoring_params")


_COLS_PARAMS = {n: n for n in ("r", "alpha", "a", "b")}
_SPEND_PARAMS = {n: n for n in ("p", "q", "v")}


def expected_purchases_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, sets = _fixed(spark, data_dir)
    paired = with_param_sets(summary, sets)
    return paired.select(
        "param_set",
        "customer_id",
        column(purchase_forecast_sql(1.0, _COLS_PARAMS)).alias("expected_1_week"),
        column(purchase_forecast_sql(4.0, _COLS_PARAMS)).alias("expected_4_weeks"),
    )


def expected_spend_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, sets = _fixed(spark, data_dir)
    return with_param_sets(summary, sets).select("param_set", "customer_id", column(spend_forecast_sql(_SPEND_PARAMS)).alias("expected_spend"))


def clv_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, sets = _fixed(spark, data_dir)
    values = horizon_values(with_param_sets(summary, sets), _COLS_PARAMS, _SPEND_PARAMS, [1, 6, 12], "discount_rate")
    return values.select(
        "param_set", "customer_id", F.col("clv_1").alias("clv_1_month"), F.col("clv_6").alias("clv_6_months"), F.col("clv_12").alias("clv_12_months")
    )


def frequency_calibration_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, sets = _fixed(spark, data_dir)
    return calibration.frequency_calibration(summary, load_param_sets(sets))


def clv_country_forecast_fixed(spark: SparkSession, data_dir: str, param_set: str = "baseline", months: int = 6, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    summary, sets = _fixed(spark, data_dir, as_of, country)
    p = load_param_sets(sets.where(F.col("param_set") == param_set)).get(param_set)
    if p is None:
        raise ValueError(f"no parameter set named {param_set!r}")
    scored = reliable(forecast(summary, {n: p[n] for n in _COLS_PARAMS}, {n: p[n] for n in _SPEND_PARAMS}, months, p["discount_rate"]))
    return scale_and_tier(scored, "clv")


def customer_overlap_by_quarter(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How many customers bought in both of any two quarters, estimated from a stored summary per day.

    The summaries under ``path`` answer any other period without the lines.
    """
    store = path or work_path(spark, "daily_customers")
    daily_customers(keep_positive_quantity(clean_for_rfm(_lines(spark, data_dir)))).write.mode("overwrite").parquet(store)
    return quarter_overlap(spark.read.parquet(store))


# ---------------------------------------------------------------- exports and sources


def rfm_audience_export(spark: SparkSession, data_dir: str, segment: str = "loyal_customers", as_of=None, path: str | None = None) -> DataFrame:
    """Write the numbered customer list of one RFM segment as CSV and return it."""
    return exports.export_segment_audience(rfm_segmentation(spark, data_dir, as_of), path or work_path(spark, "rfm_audience_export"), segment)


def segment_audience_lists(spark: SparkSession, data_dir: str, as_of=None, path: str | None = None) -> DataFrame:
    """Write one numbered CSV list per non-empty RFM segment and return all lists."""
    return exports.export_all_segment_audiences(rfm_segmentation(spark, data_dir, as_of), path or work_path(spark, "segment_audience_lists"))


def clv_tier_audience_export(spark: SparkSession, data_dir: str, tier: str = "A", as_of=None, country: str = clv_plans.DEFAULT_COUNTRY, path: str | None = None) -> DataFrame:
    """Write the customers of one value tier, by clv, as a numbered CSV list and return it."""
    return exports.export_tier_audience(clv_country_forecast(spark, data_dir, as_of, country), path or work_path(spark, "clv_tier_audience_export"), tier)


def campaign_outputs(spark: SparkSession, data_dir: str, as_of=None, country: str = clv_plans.DEFAULT_COUNTRY, months: int = 6, folder: str | None = None) -> DataFrame:
    """Write checked lines, segments, values and audiences under one folder and list them."""
    return campaigns.campaign_datasets(_lines(spark, data_dir), folder or work_path(spark, "campaign_outputs"), as_of, country, months)


EMBEDDED_DATABASE = "jdbc:derby:memory:basketlens;create=true"


def clv_table_export(spark: SparkSession, data_dir: str, table: str = "customer_lifetime_value", as_of=None, country: str = clv_plans.DEFAULT_COUNTRY) -> DataFrame:
    """Publish the country CLV table to a database table (replaced) and return what it holds.

    Runs against an embedded in-memory database of the driver's JVM; pass a
    server URL to :func:`basketlens.plans.exports.publish_clv_table` to
    publish elsewhere.
    """
    return exports.publish_clv_table(clv_country_forecast(spark, data_dir, as_of, country), EMBEDDED_DATABASE, table)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines of every sheet row of the workbook exports; unreadable files are quarantined."""
    result = ingest_workbooks(read_table(spark, data_dir, "workbooks"))
    result.quarantine.write.mode("overwrite").parquet(work_path(spark, "workbook_quarantine"))
    return result.lines


def workbook_rfm_segmentation(spark: SparkSession, data_dir: str, sheet: str = "Year 2010-2011", as_of=None) -> DataFrame:
    """RFM segments of the lines in the exports' 2010-2011 sheets, each distinct file read once."""
    result = ingest_workbooks(distinct_contents(read_table(spark, data_dir, "workbooks")))
    result.quarantine.write.mode("overwrite").parquet(work_path(spark, "workbook_quarantine"))
    lines = result.lines.where(F.col("sheet_name") == F.lit(sheet))
    return rfm_plans.segment_customers(lines, as_of)
