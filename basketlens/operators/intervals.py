"""How far a customer's lifetime value depends on whom the models were fitted to.

The models are fitted again to many random draws of the customers, all in the same jobs.
A draw holds each customer as often as a Poisson number says, which follows from
the customer and the number of the draw alone. So every step of a fit sees the same
draws, on whatever machine, and no drawn rows are stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.models import WEEKS_PER_MONTH
from basketlens.operators.clv import DISCOUNT_RATE
from basketlens.operators.fitting import BGNBD_PENALIZER, GAMMA_GAMMA_PENALIZER, FitResult, Model, PurchaseModel, SpendModel, newton
from basketlens.session import ship_package

DRAWS = 300
#: Customers whose values under all draws are worked out at once.
CHUNK = 500
#: Chances of being drawn 0, 1, 2, ... times at most.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 15)]))


def drawn(seeds: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How often each draw (row) holds each customer (column)."""
    z = seeds.view(np.uint64)[None, :] + (draws.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53).astype(float)


def _fitted_to_draws(model: Model, customers: DataFrame, fit: dict, draws: int) -> np.ndarray:
    """Parameters of every draw, a row each. ``customers`` holds the model's inputs and a ``seed``."""
    names = [f"s{i}" for i in range(2 + len(model.names) + len(model.pairs))]

    def evaluate(points: dict) -> dict:
        ids, params = np.array([key[0] for key in points]), np.array(list(points.values())).T[:, :, None]

        def partial(batches):
            import pandas as pd

            total = np.zeros((len(names), len(ids)))
            for batch in batches:
                for start in range(0, len(batch), CHUNK):
                    part = batch.iloc[start : start + CHUNK]
                    rows = {name: part[name].to_numpy(dtype=float) for name in model.inputs}
                    total += np.array(model.sums(rows, drawn(part["seed"].to_numpy(), ids), params))
            yield pd.DataFrame(np.column_stack([ids, total.T]), columns=["draw", *names]).astype({"draw": "int64"})

        sums = customers.mapInPandas(partial, "draw long, " + ", ".join(f"{name} double" for name in names))
        return {(row[0],): list(row[1:]) for row in sums.groupBy("draw").agg(*[F.sum(name) for name in names]).collect()}

    keys = [(i,) for i in range(draws)]
    start = np.log([fit[name] for name in model.names])
    fits = newton(model, evaluate, keys, dict.fromkeys(keys, start))
    return np.array([[fits[key][0][name] for name in model.names] for key in keys])


def _expected_purchases(t: float, x, tx, T, r, alpha, a, b) -> np.ndarray:
    """Expected purchases in the next ``t`` periods; arguments are arrays that broadcast."""
    a = np.where(np.abs(a - 1) < 1e-6, 1 + 1e-6, a)
    z, c = t / (alpha + T + t), a + b + x - 1
    upper, lower = a + b - 1 - r, a - 1
    term = np.ones(np.broadcast_shapes(z.shape, c.shape))
    total, k = term.copy(), 0
    while np.abs(term).max() > 1e-12 and k < 100_000:
        term = term * ((upper + k) * (lower + k) * z / ((c + k) * (k + 1)))
        total += term
        k += 1
    alive = 1 + np.where(x > 0, a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
    return c / lower * (1 - (1 - z) ** lower * total) / alive


def _values(rows: dict, purchase: np.ndarray, spend: np.ndarray, months: int) -> np.ndarray:
    """Lifetime value of each customer (column) under the parameters of each draw (row)."""
    r, alpha, a, b = purchase.T[:, :, None]
    p, q, v = spend.T[:, :, None]
    x, before, total = rows["x"], 0.0, 0.0
    for month in range(1, months + 1):
        until = _expected_purchases(WEEKS_PER_MONTH * month, x, rows["tx"], rows["T"], r, alpha, a, b)
        total, before = total + (until - before) / (1 + DISCOUNT_RATE) ** month, until
    return np.maximum(total * p * (v + x * rows["m"]) / (p * x + q - 1), 0.0)


def value_intervals(values: DataFrame, purchase: FitResult, spend: FitResult, months: int, level: float = 0.9, draws: int = DRAWS) -> DataFrame:
    """customer_id, clv, clv_low and clv_high of each row of ``values``, a lifetime summary with ``clv``.

    ``purchase`` and ``spend`` are the fits to these customers. The bounds leave out
    (1 - ``level``) / 2 of the values under the draws at each end.
    """
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    ship_package(values.sparkSession)
    longest = values.agg(F.max("T")).first()[0]
    if longest is None:
        return values.select("customer_id", "clv", F.col("clv").alias("clv_low"), F.col("clv").alias("clv_high"))
    number = lambda name: F.col(name).cast("double")
    rows = values.select("customer_id", "clv", F.xxhash64("customer_id").alias("seed"), number("frequency").alias("x"), (F.col("recency") / longest).alias("tx"), (F.col("T") / longest).alias("T"), F.col("monetary").alias("m"))
    purchases = _fitted_to_draws(PurchaseModel(BGNBD_PENALIZER), rows, purchase.params | {"alpha": purchase.params["alpha"] / longest}, draws)
    purchases[:, 1] *= longest
    spends = _fitted_to_draws(SpendModel(GAMMA_GAMMA_PENALIZER), rows, spend.params, draws)
    ends = [(1 - level) / 2, (1 + level) / 2]

    def bounds(batches):
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                inputs = {name: part[name].to_numpy(dtype=float) * (longest if name in ("tx", "T") else 1) for name in ("x", "tx", "T", "m")}
                low, high = np.quantile(_values(inputs, purchases, spends, months), ends, axis=0)
                yield part[["customer_id", "clv"]].assign(clv_low=low, clv_high=high)

    return rows.mapInPandas(bounds, "customer_id long, clv double, clv_low double, clv_high double")
