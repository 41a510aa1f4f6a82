import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators.clv import forecast
from basketlens.operators.fitting import PurchaseModel, SpendModel, fit_bgnbd, fit_gamma_gamma
from basketlens.operators.intervals import drawn, value_intervals


@pytest.mark.parametrize("model, params", [(PurchaseModel(0.001), [0.5, 0.3, 0.8, 2.5]), (SpendModel(0.01), [3.0, 1.4, 2.0])])
def test_derivatives_equal_differences(model, params):
    rng = np.random.default_rng(1)
    last = rng.random(50)
    rows = {"x": rng.integers(1, 30, 50).astype(float), "tx": last, "T": last + rng.random(50), "m": 1 + 50 * rng.random(50)}
    at = lambda theta: model.objective(model.sums(rows, np.ones(50), np.exp(theta)), theta)
    theta, h = np.log(params), 1e-5
    _, gradient, curvature = at(theta)
    steps = h * np.eye(len(params))
    assert np.allclose(gradient, [(at(theta + s)[0] - at(theta - s)[0]) / (2 * h) for s in steps], rtol=1e-5, atol=1e-7)
    assert np.allclose(curvature, [(at(theta + s)[1] - at(theta - s)[1]) / (2 * h) for s in steps], rtol=1e-5, atol=1e-7)


def test_draws_hold_each_customer_once_on_average():
    counts = drawn(np.arange(2_000, dtype=np.int64), np.arange(200))
    assert abs(counts.mean() - 1) < 0.01 and abs(counts.var() - 1) < 0.02


def _customers(spark, n):
    """Made-up repeat customers with buying and leaving rates of their own."""
    rng = np.random.default_rng(8)
    rows = []
    while len(rows) < n:
        age, rate, leaves = rng.uniform(20, 90), rng.gamma(1.2, 1 / 6), rng.beta(1.5, 6)
        bought, at = 1, 0.0
        while (at + (wait := rng.exponential(1 / rate))) < age:
            at, bought = at + wait, bought + 1
            if rng.random() < leaves:
                break
        if bought > 1:
            rows.append((len(rows), at, age, bought, rng.gamma(4 * bought, 1 / (4 * bought)) * rng.uniform(10, 60)))
    return spark.createDataFrame(rows, "customer_id long, recency double, T double, frequency long, monetary double")


def test_intervals_are_as_wide_as_refits_vary(spark):
    customers = _customers(spark, 400)
    purchase, spend = fit_bgnbd(customers)[()], fit_gamma_gamma(customers)[()]
    values = forecast(customers, purchase.params, spend.params).cache()
    found = value_intervals(values, purchase, spend, 6).toPandas().set_index("customer_id").sort_index()
    assert len(found) == 400 and ((0 <= found.clv_low) & (found.clv_low < found.clv) & (found.clv < found.clv_high)).all()
    wider = value_intervals(values, purchase, spend, 6, level=0.98).toPandas().set_index("customer_id").sort_index()
    assert (wider.clv_high - wider.clv_low > found.clv_high - found.clv_low).all()

    # Independent draws, written out row by row and fitted one after the other.
    rng, refits = np.random.default_rng(5), []
    draws = spark.createDataFrame([(k, int(i)) for k in range(60) for i in rng.integers(0, 400, 400)], "draw long, customer_id long")
    sample = draws.join(customers, "customer_id")
    purchases, spends = fit_bgnbd(sample, group_cols=["draw"]), fit_gamma_gamma(sample, group_cols=["draw"])
    for key in purchases:
        refits.append({**purchases[key].params, **spends[key].params})
    table = spark.createDataFrame([{k: float(v) for k, v in row.items()} for row in refits])
    some = customers.where(F.col("customer_id") % 10 == 0).join(F.broadcast(table))
    columns = lambda text: {name: name for name in text.split()}
    spread = forecast(some, columns("r alpha a b"), columns("p q v")).groupBy("customer_id").agg(F.stddev("clv").alias("sd")).toPandas().set_index("customer_id").sd
    ratio = (found.clv_high - found.clv_low).loc[spread.index] / (3.29 * spread)
    assert 0.75 < ratio.median() < 1.3 and ratio.between(0.5, 2).mean() > 0.9
