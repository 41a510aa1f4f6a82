"""Observed against model-expected customers per purchase count (BG/NBD)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.fitting import log_gamma
from basketlens.session import ship_package

#: Tasks that the distinct ages are dealt to.
AGE_PARTS = 16
#: Purchase counts that a task looks at together.
CHUNK = 1 << 16


def _log_beta(x, y) -> np.ndarray:
    return log_gamma(x) + log_gamma(y) - log_gamma(x + y)


def _expected_counts(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Expected customers per purchase count up to ``most``, summed over the ages of each frame.

    Frames have the columns T, _c (customers of that age), param_set, r, alpha, a and b.
    """
    for frame in frames:
        for (name, r, alpha, a, b), ages in frame.groupby(["param_set", "r", "alpha", "a", "b"], sort=False):
            T, customers = ages["T"].to_numpy(float), ages["_c"].to_numpy(float)
            # A customer of age 0 has had no time to buy.
            yield pd.DataFrame({"param_set": [name], "k": [0], "expected": [customers[~(T > 0)].sum()]})
            T, customers = T[T > 0], customers[T > 0]
            log_active, log_bought = np.log(alpha / (alpha + T)), np.log(T / (alpha + T))
            # From here on the probability of k purchases is below what a double can hold.
            ends = np.minimum(most, np.ceil(r * T / alpha + (1000 + (r + 1) * np.log(2 + most)) / np.maximum(-log_bought, 1e-300)) + 1)
            before = np.zeros(len(T))
            for first in range(0, int(ends.max(initial=-1)) + 1, CHUNK):
                k = np.arange(first, min(first + CHUNK, int(ends.max()) + 1))
                log_ways = log_gamma(r + k) - log_gamma(r) - log_gamma(k + 1)
                stays = np.exp(_log_beta(a, b + k) - _log_beta(a, b))
                drops = np.where(k > 0, np.exp(_log_beta(a + 1, b + np.maximum(k, 1) - 1) - _log_beta(a, b)), 0.0)
                expected = np.zeros(len(k))
                for i in np.flatnonzero(ends >= first):
                    n = int(min(ends[i] + 1 - first, len(k)))
                    active = np.exp(log_ways[:n] + r * log_active[i] + k[:n] * log_bought[i])
                    total = np.cumsum(np.r_[before[i], active])
                    expected[:n] += customers[i] * (stays[:n] * active + drops[:n] * (1 - total[:-1]))
                    before[i] = total[-1]
                yield pd.DataFrame({"param_set": name, "k": k, "expected": expected})


def frequency_calibration(summary: DataFrame, param_sets: dict) -> DataFrame:
    """Rows (param_set, k, observed, expected) for k = 0..K+1, K the largest frequency.

    ``param_sets`` maps a name to r, alpha, a, b. The expected count at k is
    the sum over customers of P(X(T) = k | T); customers are grouped by their
    distinct age T first (at most a few hundred values, since T is whole days
    over the data's span). For each (set, T) pair the NBD survival
    1 - sum_{j<k} N(j) is a running sum over k. Tasks add up their ages before
    anything is shuffled, so K may be in the millions. The last row, K+1, holds
    the remaining mass: customers minus the sum over 0..K.
    """
    spark = summary.sparkSession
    stats = summary.agg(F.max("frequency").alias("K"), F.count(F.lit(1)).alias("n")).collect()[0]
    K = int(stats["K"] or 0)
    customers = int(stats["n"] or 0)
    names = list(param_sets)
    ages = summary.groupBy("T").agg(F.count(F.lit(1)).alias("_c")).repartition(AGE_PARTS, "T")
    # Every age pairs with every parameter set: the sets ride along as a
    # literal array (a handful of rows) and are exploded in place.
    pairs = ages.select("T", "_c", F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(["param_set", "r", "alpha", "a", "b"], [n] + [float(param_sets[n][x]) for x in ("r", "alpha", "a", "b")])]) for n in names])).alias("_p")).select(
        "T", "_c", "_p.*"
    )
    ship_package(spark)
    parts = pairs.mapInPandas(lambda frames: _expected_counts(frames, K), "param_set string, k int, expected double")
    expected = parts.groupBy("param_set", "k").agg(F.sum("expected").alias("expected"))
    observed = summary.groupBy(F.col("frequency").cast("int").alias("k")).agg(F.count(F.lit(1)).alias("observed"))
    grid = spark.range(0, K + 1).select(F.col("id").cast("int").alias("k")).select("k", F.explode(F.array(*[F.lit(n) for n in names])).alias("param_set"))
    body = grid.join(observed, "k", "left").join(expected, ["param_set", "k"], "left").select(
        "param_set", "k", F.coalesce("observed", F.lit(0)).cast("long").alias("observed"), F.coalesce("expected", F.lit(0.0)).alias("expected")
    )
    body = reliable_small(body)
    tail = body.groupBy("param_set").agg((F.lit(float(customers)) - F.sum("expected")).alias("expected")).select(
        "param_set", F.lit(K + 1).cast("int").alias("k"), F.lit(0).cast("long").alias("observed"), "expected"
    )
    return body.unionByName(tail)


def reliable_small(df: DataFrame) -> DataFrame:
    from basketlens.plans.materialize import reliable

    return reliable(df)
