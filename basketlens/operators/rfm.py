"""Recency, frequency and monetary (RFM) metrics, quintile scores and segments."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.cleaning import exact_sum
from basketlens.functions.dates import as_of_literal, elapsed_whole_days
from basketlens.functions.segments import rfm_score_code, segment_of
from basketlens.operators.quantiles import exact_quantiles, quantile_bin
from basketlens.operators.ranking import dense_positions
from basketlens.schema import RFM_COLUMNS

_KS = range(1, 5)
QUINTILES = [Fraction(k, 5) for k in _KS]


def rfm_metrics(clean_lines: DataFrame, as_of=None, group_cols=()) -> DataFrame:
    """Per customer: whole days since the last purchase, distinct invoices, total spend.

    Spark plans the distinct count as a two-level aggregation, first by
    (customer, invoice) and then by customer, each with map-side partial
    aggregation, so a customer holding a large share of all lines is reduced
    to one row per task before its final merge.
    """
    keys = [*group_cols, "customer_id"]
    return clean_lines.groupBy(*keys).agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        exact_sum(F.col("total_price")).alias("monetary"),
    ).select(
        *keys,
        elapsed_whole_days(F.col("_last"), as_of_literal(as_of)).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )


def keep_positive_monetary(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("monetary") > 0)


def _stack(metrics: DataFrame, group_cols, columns) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return metrics.select(*group_cols, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))


def score_edges(metrics: DataFrame, group_cols) -> DataFrame:
    """Quintile edges of recency (r1..r4) and monetary (m1..m4), one row per group."""
    edges = exact_quantiles(
        _stack(metrics, group_cols, ["recency", "monetary"]), "value", QUINTILES, group_cols=[*group_cols, "column_name"], names=["e1", "e2", "e3", "e4"]
    )
    edge = lambda column, k: F.max(F.when(F.col("column_name") == column, F.col(f"e{k}"))).alias(f"{column[0]}{k}")
    return edges.groupBy(*group_cols).agg(*[edge(c, k) for c in ("recency", "monetary") for k in _KS])


def score_rfm(metrics: DataFrame, group_cols=(), approx_edges: dict | None = None) -> DataFrame:
    """Quintile scores, score code and segment for customers with positive spend.

    recency_score = 6 - bin(recency), frequency_score = bin of the rank by
    (frequency, customer_id), monetary_score = bin(monetary); a bin is
    1 + the number of quintile edges strictly below the value, so equal
    values share a bin. ``metrics`` should be materialised (checkpointed)
    since the edges take a few small jobs over it. ``approx_edges`` supplies
    precomputed recency and monetary edges instead of exact ones.
    """
    group_cols = list(group_cols)
    keys = group_cols or ["_all"]
    base = metrics if group_cols else metrics.withColumn("_all", F.lit(0))
    ranked = dense_positions(base, [*keys, "frequency", "customer_id"], "_position")
    groups = ranked.groupBy(*keys).agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    if approx_edges is None:
        groups = groups.join(score_edges(base, keys), keys)
    else:
        groups = groups.select("*", *[F.lit(float(e)).alias(f"{c[0]}{k}") for c in ("recency", "monetary") for k, e in zip(_KS, approx_edges[c])])
    scored = ranked.join(groups, keys)
    # With ranks 1..n, the bin is 1 + the number of quintile edges below the rank.
    frequency_score = F.when(F.col("_n") == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.expr("(5 * (_position - _first) + _n - 2) div (_n - 1)")))
    recency_score = F.lit(6) - quantile_bin(F.col("recency"), [F.col(f"r{k}") for k in _KS])
    monetary_score = quantile_bin(F.col("monetary"), [F.col(f"m{k}") for k in _KS])
    out = scored.select(
        *group_cols,
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        recency_score.cast("int").alias("recency_score"),
        frequency_score.cast("int").alias("frequency_score"),
        monetary_score.cast("int").alias("monetary_score"),
    )
    code = rfm_score_code(F.col("recency_score"), F.col("frequency_score"))
    out = out.withColumn("rfm_score", code).withColumn("segment", segment_of(F.col("recency_score"), F.col("frequency_score")))
    return out.select(*group_cols, *RFM_COLUMNS)
