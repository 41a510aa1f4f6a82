"""Exact order statistics and interpolated quantiles without a one-task sort.

``percentile`` keeps every distinct value of a group in one task, which does
not scale to a per-customer spend column over hundreds of millions of
customers. Here equal values are counted first, the counts are range-partitioned
by value, and running counts within each partition plus the totals of the
partitions before it give the sorted position of every value.

The quantile at ``p`` of sorted values v1 <= ... <= vn is linearly
interpolated: with h = 1 + (n - 1) p it is
v[floor(h)] + (h - floor(h)) (v[floor(h) + 1] - v[floor(h)]).
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable


def _fraction(p) -> Fraction:
    f = p if isinstance(p, Fraction) else Fraction(p).limit_denominator(1_000_000)
    if f < 0 or f > 1:
        raise ValueError(f"probability {p} is outside [0, 1]")
    return f


def _not_missing(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def order_statistics(data: DataFrame, group_cols, positions) -> DataFrame:
    """Values at given 1-based sorted positions of ``_v`` within each group.

    ``data`` holds the group columns and a non-null double ``_v``. ``positions``
    maps a group's number of values to a list of position columns. The result
    has the group columns, ``_n`` and ``_s0``, ``_s1``...
    """
    keys = list(group_cols)
    counted = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Partition numbers are fixed once written, so running counts and totals agree.
    ranged = reliable(counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))
    earlier = Window.unboundedPreceding, -1
    totals = ranged.groupBy(*keys, "_part").agg(F.sum("_c").alias("_t"))
    # One row per group and partition.
    group = Window.partitionBy(*keys)
    totals = totals.select(*keys, "_part", F.sum("_t").over(group).alias("_n"), F.coalesce(F.sum("_t").over(group.orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(*earlier)
    placed = ranged.withColumn("_prev", F.coalesce(F.sum("_c").over(within), F.lit(0))).join(totals, [*keys, "_part"])
    first, last = F.col("_before") + F.col("_prev"), F.col("_before") + F.col("_prev") + F.col("_c")
    picks = [F.max(F.when((first < p) & (p <= last), F.col("_v"))).alias(f"_s{i}") for i, p in enumerate(positions(F.col("_n")))]
    return placed.groupBy(*keys).agg(F.first("_n").alias("_n"), *picks)


def _positions(n: Column, frac: Fraction):
    """1-based floor(h) and h - floor(h) for h = 1 + (n - 1) p, in exact integers."""
    scaled = (n - F.lit(1)) * F.lit(frac.numerator)
    lower = F.lit(1) + F.floor(scaled / F.lit(frac.denominator)).cast("long")
    rest = F.pmod(scaled, F.lit(frac.denominator)).cast("double") / F.lit(float(frac.denominator))
    return lower, rest


def exact_quantiles(df: DataFrame, value: str | Column, probabilities, group_cols=(), names=None, interpolate: bool = True, with_lower: bool = False) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    One row per group: the group columns, ``n`` (values counted, nulls and
    NaN ignored) and one double per probability, named ``q0``, ``q1``...
    unless ``names`` is given. With ``interpolate=False`` each column holds
    v[floor(h)] instead; ``with_lower`` adds v[floor(h)] as ``<name>_lower``.
    """
    group_cols = list(group_cols)
    fracs = [_fraction(p) for p in probabilities]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(fracs))]
    col = F.col(value) if isinstance(value, str) else value
    data = df.select(*group_cols, col.cast("double").alias("_v")).where(_not_missing(F.col("_v")))

    def positions(n):
        out = []
        for f in fracs:
            lower, _ = _positions(n, f)
            out += [lower, F.least(lower + F.lit(1), n)]
        return out

    stats = order_statistics(data, group_cols, positions)
    cols = []
    for i, f in enumerate(fracs):
        a, b = F.col(f"_s{2 * i}"), F.col(f"_s{2 * i + 1}")
        _, rest = _positions(F.col("_n"), f)
        cols.append((a + rest * (b - a) if interpolate else a).alias(names[i]))
        if with_lower:
            cols.append(a.alias(f"{names[i]}_lower"))
    return stats.select(*group_cols, F.col("_n").alias("n"), *cols)


def quantile_values(df: DataFrame, value: str | Column, probabilities, interpolate: bool = True) -> list:
    """Exact interpolated quantiles of a whole column as Python floats (None if empty)."""
    rows = exact_quantiles(df, value, probabilities, interpolate=interpolate).collect()
    if not rows:
        return [None] * len(probabilities)
    return [rows[0][f"q{i}"] for i in range(len(probabilities))]


def quantile_bin(value: Column, edges) -> Column:
    """1 + the number of edges strictly below the value (bins closed on the right)."""
    terms = [F.when((e if isinstance(e, Column) else F.lit(e)) < value, F.lit(1)).otherwise(F.lit(0)) for e in edges]
    return reduce(lambda a, b: a + b, terms, F.lit(1))


def approx_quantile_values(df: DataFrame, value: str, probabilities, eps: float = 0.001) -> list:
    """Quantiles whose rank is within ``eps * n`` of ``ceil(p n)``, from one sketch pass."""
    accuracy = max(10_000, int(math.ceil(10 / eps)))
    col = F.col(value).cast("double")
    row = df.where(_not_missing(col)).agg(F.percentile_approx(col, list(probabilities), accuracy).alias("q")).collect()[0]
    return list(row["q"]) if row["q"] is not None else [None] * len(probabilities)
