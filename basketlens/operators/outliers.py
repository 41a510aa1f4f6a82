"""Outlier limits from the 1st and 99th percentiles, and clamping."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.quantiles import exact_quantiles

DEFAULT_LOW = Fraction(1, 100)
DEFAULT_HIGH = Fraction(99, 100)
DEFAULT_FACTOR = 1.5


def stacked(df: DataFrame, columns, keep=()) -> DataFrame:
    """Rows of (column_name, value) for the given numeric columns, one pass, after the columns ``keep``."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return df.select(*keep, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))


def outlier_limits(lines: DataFrame, columns=("quantity", "price"), low=DEFAULT_LOW, high=DEFAULT_HIGH, factor=DEFAULT_FACTOR) -> dict:
    """``{column: (p_low, p_high, low_limit, up_limit)}`` for each column.

    With d = p_high - p_low the limits are p_low - factor d and
    p_high + factor d. All columns share one scan and one bracket pass.
    """
    rows = exact_quantiles(stacked(lines, columns), "value", [low, high], group_cols=["column_name"], names=["p_low", "p_high"]).collect()
    found = {r["column_name"]: (r["p_low"], r["p_high"]) for r in rows}
    limits = {}
    for c in columns:
        p_low, p_high = found.get(c, (None, None))
        if p_low is None:
            limits[c] = (None, None, None, None)
            continue
        spread = p_high - p_low
        limits[c] = (p_low, p_high, p_low - factor * spread, p_high + factor * spread)
    return limits


def clamp(col: Column, low, up) -> Column:
    """Clamp to [low, up]; null stays null (``least/greatest`` would not)."""
    out = col
    if low is not None:
        out = F.when(col < F.lit(low), F.lit(float(low))).otherwise(out)
    if up is not None:
        out = F.when(col > F.lit(up), F.lit(float(up))).otherwise(out)
    return out


def cap_outliers(lines: DataFrame, limits: dict) -> DataFrame:
    """Replace each limited column by its clamped value; no rows are dropped."""
    out = lines
    for c, (_, _, low, up) in limits.items():
        out = out.withColumn(c, clamp(F.col(c), low, up))
    return out
