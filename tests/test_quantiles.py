import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import quantiles as Q


def numpy_quantile(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    return float(np.quantile(v, p, method="linear")) if len(v) else None


def test_exact_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 3000), ("b", 57), ("c", 1)):
        vals = np.round(rng.lognormal(2, 1.5, n), 1)
        vals[: n // 3] = 5.0
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.01, 0.2, 0.5, 0.8, 0.99, 0.0, 1.0]
    got = {r.g: r for r in Q.exact_quantiles(df, "v", probs, group_cols=["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v in rows if gg == g and v is not None and not np.isnan(v)]
        assert got[g].n == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(numpy_quantile(vals, p), rel=1e-12, abs=1e-12)


def test_quantile_values_of_whole_column(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    assert Q.quantile_values(df, "v", [0.25, 0.5]) == pytest.approx([1.75, 2.5])


def test_bins_share_ties_and_close_on_the_right(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0)], "v double")
    edges = Q.quantile_values(df, "v", [0.25, 0.5, 0.75])
    bins = [r.b for r in df.select(Q.quantile_bin(F.col("v"), edges).alias("b")).collect()]
    assert bins == [1, 1, 1, 1, 2, 2, 3, 3, 4, 4, 4]
