"""Scoring with given parameter sets instead of fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAM_NAMES = ("r", "alpha", "a", "b", "p", "q", "v", "discount_rate")


def load_param_sets(params: DataFrame) -> dict:
    """``{param_set: {r, alpha, a, b, p, q, v, discount_rate}}`` from a parameter table."""
    return {r["param_set"]: {n: float(r[n]) for n in PARAM_NAMES} for r in params.collect()}


def with_param_sets(summary: DataFrame, params: DataFrame) -> DataFrame:
    """Pair every summary row with every row of a parameter table (columns param_set, r, ...)."""
    return summary.crossJoin(params.select("param_set", *[F.col(n).cast("double").alias(n) for n in PARAM_NAMES]))
