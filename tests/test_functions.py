import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions.cleaning import is_cancelled, is_complete
from basketlens.functions.dates import elapsed_whole_days
from basketlens.functions.models import discounted_value, expected_purchases, expected_purchases_until, expected_spend
from basketlens.functions.segments import segment_of
from basketlens.functions.special import column, log_gamma


def test_whole_days_round_down_both_ways(spark):
    df = spark.createDataFrame([("2011-12-09 12:50:00", "2011-12-11 00:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    row = df.select(elapsed_whole_days(F.col("a"), F.col("b")).alias("f"), elapsed_whole_days(F.col("b"), F.col("a")).alias("r")).first()
    assert (row.f, row.r) == (1, -2)


def test_cancellation_is_upper_case_c_anywhere(spark):
    df = spark.createDataFrame([("536365",), ("C1",), ("1C",), ("c1",), (None,)], "invoice string")
    kept = [r.invoice for r in df.where(~is_cancelled()).collect()]
    assert sorted(kept, key=str) == sorted(["536365", "c1", None], key=str)


def test_nan_counts_as_missing(spark):
    from tests.conftest import hand_lines

    lines = hand_lines(spark).limit(3)
    nan_row = lines.limit(1).withColumn("quantity", F.lit(float("nan")))
    null_row = lines.limit(1).withColumn("price", F.lit(None).cast("double"))
    assert lines.unionByName(nan_row).unionByName(null_row).where(is_complete()).count() == 3


def test_every_cell_of_the_segment_grid(spark):
    codes = spark.range(25).select((F.col("id") / 5 + 1).cast("int").alias("r"), (F.col("id") % 5 + 1).cast("int").alias("f"))
    grid = {(x.r, x.f): x.s for x in codes.select("r", "f", segment_of(F.col("r"), F.col("f")).alias("s")).collect()}
    cells = {
        "hibernating": "11 12 21 22", "at_Risk": "13 14 23 24", "cant_loose": "15 25", "about_to_sleep": "31 32", "need_attention": "33",
        "loyal_customers": "34 35 44 45", "promising": "41", "new_customers": "51", "potential_loyalists": "42 43 52 53", "champions": "54 55",
    }
    assert grid == {(int(c[0]), int(c[1])): name for name, codes in cells.items() for c in codes.split()}


def test_log_gamma_matches_python(spark):
    values = [0.05, 0.243, 0.5, 1.0, 2.5, 7.3, 55.0, 4321.25]
    row = spark.range(1).select(*[column(log_gamma(f"CAST({v!r} AS DOUBLE)")).alias(f"v{i}") for i, v in enumerate(values)]).first()
    for i, v in enumerate(values):
        assert row[f"v{i}"] == pytest.approx(math.lgamma(v), rel=1e-12, abs=1e-12)


FIXED = dict(r=0.243, alpha=4.414, a=0.793, b=2.426)
SPEND = dict(p=6.25, q=3.74, v=15.44)
# (x, tx, T, m) -> E(1), E(4), E(39), spend, CLV at 1, 6 and 12 months (monthly rate 0.01).
CASES = [
    ((2, 30.43, 38.86, 22.35), (0.037448, 0.147334, 1.226028, 24.663714, 3.900875, 20.600636, 36.289211)),
    ((7, 29.43, 38.86, 73.74), (0.106629, 0.417503, 3.337053, 71.469671, 32.014664, 164.541866, 283.532776)),
    ((0, 0.0, 38.86, 0.0), (0.005596, 0.022153, 0.195098, 35.218978, 0.838115, 4.594469, 8.369004)),
    ((2, 0.0, 2 / 7, 50.0), (0.358650, 1.268939, 6.490151, 47.342520, 63.822093, 234.708191, 343.361886)),
    ((200, 53.0, 53.2, 400.0), (3.425096, 13.432164, 108.589502, 399.202149, 5754.150340, 29810.700558, 51648.684609)),
]


def test_forecasts_match_published_parameter_values(spark):
    df = spark.createDataFrame([tuple(float(v) for v in c[0]) for c in CASES], "x double, tx double, T double, m double")
    spend = expected_spend("x", "m", SPEND["p"], SPEND["q"], SPEND["v"])
    cols = [expected_purchases(t, "x", "tx", "T", *FIXED.values()).alias(f"e{t}") for t in (1, 4, 39)]
    cols.append(spend.alias("spend"))
    spend_sql = f"try_divide({SPEND['p']!r}D * ({SPEND['v']!r}D + x * m), {SPEND['p']!r}D * x + {SPEND['q']!r}D - 1D)"
    cols += [discounted_value(n, "x", "tx", "T", *FIXED.values(), spend_sql, 0.01).alias(f"c{n}") for n in (1, 6, 12)]
    rows = df.select(*cols).collect()
    for row, (_, want) in zip(rows, CASES):
        got = (row.e1, row.e4, row.e39, row.spend, row.c1, row.c6, row.c12)
        assert got == pytest.approx(want, abs=1e-6)


def test_forecast_at_unit_a_is_the_limit(spark):
    df = spark.createDataFrame([(3.0, 20.0, 40.0)], "x double, tx double, T double")
    exact = df.select(expected_purchases(4, "x", "tx", "T", 0.9, 25.0, 1.0, 4.0).alias("e")).first().e
    near = df.select(expected_purchases(4, "x", "tx", "T", 0.9, 25.0, 1.0 + 1e-6, 4.0).alias("e")).first().e
    assert math.isfinite(exact) and exact == pytest.approx(near, rel=1e-5)


def test_zero_horizon_and_growth(spark):
    df = spark.createDataFrame([(3.0, 20.0, 40.0)], "x double, tx double, T double")
    row = df.select(*[expected_purchases(t, "x", "tx", "T", *FIXED.values()).alias(f"e{i}") for i, t in enumerate((0, 1, 5, 50))]).first()
    assert row.e0 == 0.0 and 0 < row.e1 < row.e2 < row.e3


def test_forecasts_of_many_rows_equal_those_of_the_expression(spark):
    rows = [(x, tx, T, a) for x in (0.0, 2.0, 40.0) for tx, T in ((0.0, 0.5), (30.0, 53.0)) for a in (0.3, 1.0, 2.5)]
    df = spark.createDataFrame(rows, "x double, tx double, T double, a double")
    weeks = [1.0, 4.0, 52.14]
    want = df.select("x", "tx", "T", "a", *[expected_purchases(t, "x", "tx", "T", 0.9, 5.0, "a", 4.0).alias(f"e{i}") for i, t in enumerate(weeks)]).toPandas()
    fixed = lambda value: [value] * len(want)
    got = expected_purchases_until(np.array(weeks), want.x, want.tx, want["T"], fixed(0.9), fixed(5.0), want.a, fixed(4.0))
    assert got == pytest.approx(want[["e0", "e1", "e2"]].to_numpy(), rel=1e-10)
