"""Penalised maximum-likelihood fits of the BG/NBD and Gamma-Gamma models.

The summary is compressed to distinct (frequency, recency, T) or (frequency, monetary)
rows with a count. A damped Newton method on the logarithms of the parameters then needs
the log-likelihood, its gradient and its curvature, whose exact formulas each task sums
over its rows with NumPy in one pass. The driver sees only the sums. Groups, for example
countries, are fitted side by side in the same jobs.

The search starts where the fit to a bounded sample of the rows ends. That only saves
steps: the parameters are those at which the gradient over all rows vanishes.

Some customers determine no purchase model. Where many purchases of one fall on a
single day and others are few, the loss keeps falling as alpha goes to 0. Such a
search is given up early, and its result is marked as not converged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.special import LANCZOS_COEFFICIENTS, LANCZOS_G
from basketlens.session import ship_package

BGNBD_PENALIZER = 0.001
GAMMA_GAMMA_PENALIZER = 0.01
START = 0.1
#: Distinct rows, over all groups, that the start of a search is fitted to.
SAMPLE_ROWS = 20_000
_GRAD_TOL = 1e-9
_MAX_ITER = 200
#: A search that takes the logarithm of a parameter beyond this has no minimum to reach.
_FARTHEST = 30.0


class NoFit(ValueError):
    """There are no customers to fit a model to, or they do not determine one."""


@dataclass
class FitResult:
    params: dict
    customers: int
    converged: bool
    iterations: int
    objective: float


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Vectorised log-gamma for positive arguments (Lanczos, g = 7)."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    series = np.full_like(z, LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + c / (z + i)
    t = z + LANCZOS_G + 0.5
    out = 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(series)
    with np.errstate(divide="ignore", invalid="ignore"):
        reflected = np.log(math.pi / np.abs(np.sin(math.pi * x))) - out
    return np.where(small, reflected, out)


def _polygammas(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of log-gamma, from their series at x + 10."""
    x = np.asarray(x, dtype=float)
    first, second = np.zeros_like(x), np.zeros_like(x)
    for k in range(10):
        first, second = first - 1 / (x + k), second + 1 / (x + k) ** 2
    y = 1 / (x + 10)
    z = y * y
    first = first - np.log(y) - y / 2 - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
    second = second + y + z / 2 + y * z * (1 / 6 - z * (1 / 30 - z * (1 / 42 - z * (1 / 30 - z * 5 / 66))))
    return first, second


class Model:
    """``terms`` are the log-likelihood of each row, its derivatives by each parameter and by each pair of them."""

    names: tuple
    inputs: tuple

    def __init__(self, penalizer: float):
        self.penalizer = penalizer

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(itertools.combinations_with_replacement(range(len(self.names)), 2))

    def sums(self, rows: dict, weights: np.ndarray, params) -> list:
        """Number of customers and weighted sums of all terms over the last axis."""
        with np.errstate(all="ignore"):
            return [np.sum(weights, axis=-1), *[np.sum(weights * term, axis=-1) for term in self.terms(rows, *params)]]

    def objective(self, sums, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Penalised mean loss, gradient and curvature by the logarithms of the parameters."""
        params, dim, n = np.exp(theta), len(self.names), sums[0]
        gradient = -np.array(sums[2 : 2 + dim]) / n + 2 * self.penalizer * params
        curvature = 2 * self.penalizer * np.eye(dim)
        for (i, j), value in zip(self.pairs, sums[2 + dim :]):
            curvature[i, j] -= value / n
            curvature[j, i] = curvature[i, j]
        gradient = gradient * params
        return -sums[1] / n + self.penalizer * float(params @ params), gradient, curvature * np.outer(params, params) + np.diag(gradient)


class PurchaseModel(Model):
    names = ("r", "alpha", "a", "b")
    inputs = ("x", "tx", "T")

    @staticmethod
    def terms(rows, r, alpha, a, b):
        x, tx, T = rows["x"], rows["tx"], rows["T"]
        n, to_end, to_last, past = r + x, alpha + T, alpha + tx, np.where(x > 0, b + x - 1, 1.0)
        alive = -n * np.log(to_end)
        gone = np.where(x > 0, np.log(a) - np.log(past) - n * np.log(to_last), -np.inf)
        p = np.where(x > 0, 1 / (1 + np.exp(alive - gone)), 0.0)
        q = 1 - p
        (r1, r2), (n1, n2), (b1, b2), (bx1, bx2), (ab1, ab2), (abx1, abx2) = (_polygammas(v) for v in (r, n, b, b + x, a + b, a + b + x))
        value = log_gamma(n) - log_gamma(r) + r * np.log(alpha) + log_gamma(a + b) + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x) + np.logaddexp(alive, gone)
        # Differences of the derivatives of having left and of being alive.
        d_r, d_alpha, d_a, d_b = np.log(to_end) - np.log(to_last), n / to_end - n / to_last, 1 / a, -1 / past
        return [
            value,
            n1 - r1 + np.log(alpha) - np.log(to_end) + p * d_r,
            r / alpha - n / to_end + p * d_alpha,
            ab1 - abx1 + p * d_a,
            ab1 + bx1 - b1 - abx1 + p * d_b,
            n2 - r2 + p * q * d_r**2,
            1 / alpha - q / to_end - p / to_last + p * q * d_r * d_alpha,
            p * q * d_r * d_a,
            p * q * d_r * d_b,
            -r / alpha**2 + q * n / to_end**2 + p * n / to_last**2 + p * q * d_alpha**2,
            p * q * d_alpha * d_a,
            p * q * d_alpha * d_b,
            ab2 - abx2 - p / a**2 + p * q * d_a**2,
            ab2 - abx2 + p * q * d_a * d_b,
            ab2 + bx2 - b2 - abx2 + p / past**2 + p * q * d_b**2,
        ]


class SpendModel(Model):
    names = ("p", "q", "v")
    inputs = ("x", "m")

    @staticmethod
    def terms(rows, p, q, v):
        x, m = rows["x"], rows["m"]
        px, total = p * x, v + x * m
        (s1, s2), (p1, p2), (q1, q2) = (_polygammas(value) for value in (px + q, px, q))
        return [
            log_gamma(px + q) - log_gamma(px) - log_gamma(q) + q * np.log(v) + (px - 1.0) * np.log(m) + px * np.log(x) - (px + q) * np.log(total),
            x * (s1 - p1 + np.log(m) + np.log(x) - np.log(total)),
            s1 - q1 + np.log(v) - np.log(total),
            q / v - (px + q) / total,
            x**2 * (s2 - p2),
            x * s2,
            -x / total,
            s2 - q2,
            1 / v - 1 / total,
            -q / v**2 + (px + q) / total**2,
        ]


def _by_group(frame, model: Model, key_cols: list) -> Iterator[tuple]:
    """(group key, input arrays, weights) of the rows of a pandas frame."""
    for key, part in frame.groupby(key_cols, sort=False) if key_cols else [((), frame)]:
        key = key if isinstance(key, tuple) else (key,)
        yield key, {c: part[c].to_numpy(dtype=float) for c in model.inputs}, part["w"].to_numpy(dtype=float)


def _summed_in_spark(model: Model, data: DataFrame, key_cols: list):
    """A function of {group key: parameters} that returns the sums over all rows of each group, in one job."""
    ship_package(data.sparkSession)
    names = [f"s{i}" for i in range(2 + len(model.names) + len(model.pairs))]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in data.schema.fields if f.name in key_cols], *[f"{n} double" for n in names]])

    def evaluate(points: dict) -> dict:
        def partial(batches):
            import pandas as pd

            for frame in batches:
                rows = [[*key, *model.sums(columns, weights, points[key])] for key, columns, weights in _by_group(frame, model, key_cols) if len(weights) and key in points]
                yield pd.DataFrame(rows, columns=[*key_cols, *names])

        totals = data.mapInPandas(partial, schema).groupBy(*key_cols).agg(*[F.sum(n).alias(n) for n in names])
        return {tuple(row[c] for c in key_cols): [row[n] for n in names] for row in totals.collect()}

    return evaluate


def newton(model: Model, evaluate, groups: list, start: dict) -> dict:
    """{key: (parameters, converged, steps, objective)} of every group, searched side by side.

    ``evaluate`` returns the sums of a model for {key: parameters}; ``start`` holds
    the logarithms of the first parameters to try.
    """
    state = {key: {"trial": start[key], "theta": start[key], "f": None, "g": None, "H": None, "lam": 1e-3, "done": False, "converged": False, "it": 0} for key in groups}
    for _ in range(_MAX_ITER + 1):
        active = [k for k in groups if not state[k]["done"]]
        if not active:
            break
        sums = evaluate({k: tuple(np.exp(state[k]["trial"]).tolist()) for k in active})
        for key in active:
            st, got = state[key], sums.get(key)
            f, g, H = model.objective(got, st["trial"]) if got and all(v is not None and math.isfinite(v) for v in got) else (math.inf, None, None)
            # Partial sums arrive in any order, so an objective equal to the
            # current one up to rounding counts as no worse.
            noise = 1e-12 * (1.0 + abs(st["f"])) if st["f"] is not None and math.isfinite(st["f"]) else 0.0
            if g is not None and (st["f"] is None or f <= st["f"] + noise):
                st.update(theta=st["trial"], f=f, g=g, H=H)
                st["lam"] = max(st["lam"] / 5.0, 1e-12)
            else:
                st["lam"] *= 10.0
            st["it"] += 1
            if st["g"] is None:
                st["done"] = True
                continue
            if np.max(np.abs(st["theta"])) > _FARTHEST:
                st["done"] = True
                continue
            if np.max(np.abs(st["g"])) < _GRAD_TOL:
                st["done"], st["converged"] = True, True
                continue
            if st["lam"] > 1e10 or st["it"] >= _MAX_ITER:
                st["done"] = True
                continue
            scale = max(1.0, float(np.max(np.abs(np.diag(st["H"])))))
            try:
                step = np.linalg.solve(st["H"] + st["lam"] * scale * np.eye(len(model.names)), -st["g"])
            except np.linalg.LinAlgError:
                step = -st["g"]
            norm = float(np.max(np.abs(step)))
            if norm > 2.0:
                step = step * (2.0 / norm)
            if norm < 1e-13:
                st["done"] = True
                st["converged"] = bool(np.max(np.abs(st["g"])) < 1e-6)
                continue
            st["trial"] = st["theta"] + step
    return {k: (dict(zip(model.names, np.exp(st["theta"]).tolist())), st["converged"], st["it"], st["f"]) for k, st in state.items()}


def _minimise(model: Model, data: DataFrame, group_cols, groups: list) -> dict:
    """Fit every group to ``data`` (group columns, model inputs and weight ``w``), first to a sample and then to all rows."""
    group_cols = list(group_cols)
    sizes = {tuple(row[c] for c in group_cols): row["_n"] for row in data.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).collect()}
    # Each group has its own part of the sample, so that a large one leaves room for the others.
    most = max(SAMPLE_ROWS // len(groups), 1)
    shares = {key: -(-sizes[key] // most) for key in groups}
    if group_cols:
        table = data.sparkSession.createDataFrame([(*key, share) for key, share in shares.items()], [*group_cols, "_share"])
        sample = data.join(F.broadcast(table), group_cols)
    else:
        sample = data.withColumn("_share", F.lit(shares[()]))
    sample = sample.where(F.pmod(F.xxhash64(*model.inputs), "_share") == 0)
    parts = {key: (columns, weights) for key, columns, weights in _by_group(sample.toPandas(), model, group_cols) if len(weights)}
    first = {key: np.log(np.full(len(model.names), START)) for key in groups}
    local = lambda points: {key: [float(v) for v in model.sums(*parts[key], params)] for key, params in points.items()}
    for key, (params, converged, *_) in newton(model, local, [key for key in groups if key in parts], first).items():
        theta = np.log([params[n] for n in model.names])
        # A part of the rows may drive a parameter to where the gradient of all rows vanishes, too.
        if shares[key] == 1 or converged and np.max(np.abs(theta)) < _FARTHEST / 3:
            first[key] = theta
    return newton(model, _summed_in_spark(model, data, group_cols), groups, first)


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def require_converged(fits: dict) -> dict:
    """``fits`` unchanged; raises if any of them stopped short of its optimum."""
    for key, fit in fits.items():
        if not fit.converged:
            raise NoFit(f"the model did not converge for {key or 'the customers'} in {fit.iterations} steps")
    return fits


def fit_bgnbd(summary: DataFrame, penalizer: float = BGNBD_PENALIZER, group_cols=(), min_customers: int = 1) -> dict:
    """Fit r, alpha, a, b to (frequency, recency, T) rows, per group.

    recency and T are divided by the group's largest T during the fit and
    alpha is scaled back afterwards, so the penalty acts on alpha / max(T).
    Returns {group key (tuple, () when ungrouped): FitResult}; groups with
    fewer than ``min_customers`` rows are left out.
    """
    group_cols = list(group_cols)
    checks = summary.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("T").alias("max_T"),
        F.count_if(F.col("recency") > F.col("T")).alias("bad"),
        F.count_if(F.col("frequency") < 0).alias("neg"),
    ).collect()
    if not checks and not group_cols:
        raise NoFit("no customers to fit the purchase model to")
    info = {}
    for r in checks:
        key = tuple(r[c] for c in group_cols)
        if r["n"] == 0:
            if not group_cols:
                raise NoFit("no customers to fit the purchase model to")
            continue
        if r["n"] < min_customers:
            continue
        if r["bad"] or r["neg"]:
            raise ValueError(f"purchase model input has recency > T or negative frequency in group {key}")
        if r["max_T"] is None or r["max_T"] <= 0:
            raise ValueError(f"purchase model input has no positive age in group {key}")
        info[key] = (r["n"], r["max_T"])
    if not info:
        return {}
    if group_cols:
        scales = summary.sparkSession.createDataFrame([tuple(k) + (float(v[1]),) for k, v in info.items()], group_cols + ["_scale"])
        scaled = summary.join(scales, group_cols)
        scale_col = F.col("_scale")
    else:
        scaled = summary
        scale_col = F.lit(float(info[()][1]))
    data = _persisted(
        scaled.groupBy(*group_cols, F.col("frequency").cast("double").alias("x"), (F.col("recency") / scale_col).alias("tx"), (F.col("T") / scale_col).alias("T"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    try:
        fits = _minimise(PurchaseModel(penalizer), data, group_cols, list(info))
    finally:
        data.unpersist()
    out = {}
    for key, (params, converged, iterations, objective) in fits.items():
        params = dict(params)
        params["alpha"] = params["alpha"] * info[key][1]
        out[key] = FitResult(params, info[key][0], converged, iterations, objective)
    return out


def fit_gamma_gamma(summary: DataFrame, penalizer: float = GAMMA_GAMMA_PENALIZER, group_cols=(), min_customers: int = 1) -> dict:
    """Fit p, q, v to (frequency, monetary) rows, per group."""
    group_cols = list(group_cols)
    checks = summary.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("monetary") <= 0) | (F.col("frequency") <= 0) | F.col("monetary").isNull()).alias("bad"),
    ).collect()
    info = {}
    for r in checks:
        key = tuple(r[c] for c in group_cols)
        if r["n"] < max(min_customers, 1):
            continue
        if r["bad"]:
            raise ValueError(f"spend model input needs monetary > 0 and frequency > 0 (group {key})")
        info[key] = r["n"]
    if not info:
        if not group_cols:
            raise NoFit("no customers to fit the spend model to")
        return {}
    data = _persisted(
        summary.groupBy(*group_cols, F.col("frequency").cast("double").alias("x"), F.col("monetary").alias("m")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    try:
        fits = _minimise(SpendModel(penalizer), data, group_cols, list(info))
    finally:
        data.unpersist()
    return {key: FitResult(params, info[key], converged, iterations, objective) for key, (params, converged, iterations, objective) in fits.items()}
