"""BG/NBD and Gamma-Gamma model formulas as Spark SQL expressions.

Notation follows Fader, Hardie and Lee (2005): ``x`` repeat purchases,
``tx`` time of the last purchase, ``T`` age, all in the same time unit, and
``m`` mean spend per purchase. Every argument is SQL text (a column name or
an expression) or a Python number; the ``*_sql`` builders return SQL text
and the plain functions wrap it as a ``Column``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column

from basketlens.functions.special import (
    column,
    hyp2f1,
    hyp2f1_b_derivative,
    series_length,
    sql,
)

# Weeks in one month when a monthly horizon is turned into weeks.
WEEKS_PER_MONTH = 4.345

# |a - 1| below this uses the limit of the purchase forecast at a = 1.
_UNIT_A_TOLERANCE = 1e-9


def _s(*values):
    return [sql(v) for v in values]


def expected_purchases_sql(t, x, tx, T, r, alpha, a, b) -> str:
    """Expected purchases in the next ``t`` periods, given the customer's history.

    Uses Euler's transformation of the hypergeometric term, which converges in
    far fewer terms than the published form, and the limit at ``a = 1``.
    """
    t, x, tx, T, r, alpha, a, b = _s(t, x, tx, T, r, alpha, a, b)
    c = f"({a} + {b} + {x} - 1D)"
    z = f"({t} / ({alpha} + {T} + {t}))"
    big_a = f"({a} + {b} - 1D - {r})"
    big_b = f"({a} - 1D)"
    terms = series_length(z, f"{a} - 1D - {r} - {x}")
    h = f"(power(1D - {z}, {big_b}) * {hyp2f1(big_a, big_b, c, z, terms)})"
    general = f"{c} / {big_b} * (1D - {h})"
    at_unit_a = f"{c} * (0D - ln(1D - {z}) - {hyp2f1_b_derivative(big_a, c, z, terms)})"
    numerator = f"(CASE WHEN abs({big_b}) > {_UNIT_A_TOLERANCE!r}D THEN {general} ELSE {at_unit_a} END)"
    log_ratio = f"(ln({a}) - ln({b} + {x} - 1D) + ({r} + {x}) * (ln({alpha} + {T}) - ln({alpha} + {tx})))"
    denominator = f"(1D + CASE WHEN {x} > 0 THEN exp({log_ratio}) ELSE 0D END)"
    return f"(CASE WHEN {t} <= 0 THEN 0D ELSE {numerator} / {denominator} END)"


def expected_purchases_until(t: np.ndarray, x, tx, T, r, alpha, a, b) -> np.ndarray:
    """The same forecast for many customers (rows) and many ``t`` (columns) at once, as arrays."""
    x, tx, T, r, alpha, a, b = (np.asarray(v, dtype=float)[:, None] for v in (x, tx, T, r, alpha, a, b))
    with np.errstate(all="ignore"):
        c, z = a + b + x - 1, t / (alpha + T + t)
        upper, lower, growth = a + b - 1 - r, a - 1, np.maximum(a - 1 - r - x, 0)
        terms = np.ceil((math.log(1e-17) - growth * np.log(2 + growth)) / np.log(z))
        at_unit_a = np.abs(lower) <= _UNIT_A_TOLERANCE
        term, total = np.ones_like(z), np.ones_like(z)
        ratio, limit = np.ones_like(z), np.zeros_like(z)
        for k in range(int(np.max(terms, initial=0, where=np.isfinite(terms))) + 20):
            step = (upper + k) * z / (c + k)
            term = term * step * ((lower + k) / (k + 1))
            total += term
            if at_unit_a.any():
                ratio = ratio * step
                limit += ratio / (k + 1)
        numerator = np.where(at_unit_a, c * (-np.log1p(-z) - limit), c / lower * (1 - (1 - z) ** lower * total))
        log_ratio = np.log(a) - np.log(b + x - 1) + (r + x) * (np.log(alpha + T) - np.log(alpha + tx))
        return numerator / (1 + np.where(x > 0, np.exp(log_ratio), 0.0))


def expected_spend_sql(x, m, p, q, v) -> str:
    """Expected spend per future purchase (Gamma-Gamma conditional mean)."""
    x, m, p, q, v = _s(x, m, p, q, v)
    return f"try_divide({p} * ({v} + {x} * {m}), {p} * {x} + {q} - 1D)"


def discounted_value_sql(months: int, x, tx, T, r, alpha, a, b, spend, discount_rate, periods_per_month=WEEKS_PER_MONTH) -> str:
    """Discounted expected revenue over ``months`` months.

    spend * sum over i = 1..months of (E(f i) - E(f (i-1))) / (1 + d)^i with
    ``f`` periods per month and E the expected purchases (E(0) = 0).
    """
    if months < 0:
        raise ValueError("months must be non-negative")
    spend, d = sql(spend), sql(discount_rate)
    parts = []
    previous = "0D"
    for i in range(1, months + 1):
        current = expected_purchases_sql(float(periods_per_month * i), x, tx, T, r, alpha, a, b)
        parts.append(f"({current} - {previous}) / power(1D + {d}, {float(i)!r}D)")
        previous = current
    total = " + ".join(parts) if parts else "0D"
    return f"({spend} * ({total}))"


def discounted_value_from_forecasts_sql(forecasts: list, spend, discount_rate) -> str:
    """Discounted value from precomputed E(f i) columns for i = 1..n."""
    spend, d = sql(spend), sql(discount_rate)
    parts, previous = [], "0D"
    for i, current in enumerate(forecasts, start=1):
        parts.append(f"(({current}) - ({previous})) / power(1D + {d}, {float(i)!r}D)")
        previous = current
    return f"({spend} * ({' + '.join(parts) if parts else '0D'}))"


def expected_purchases(*args) -> Column:
    return column(expected_purchases_sql(*args))


def expected_spend(*args) -> Column:
    return column(expected_spend_sql(*args))


def discounted_value(*args, **kwargs) -> Column:
    return column(discounted_value_sql(*args, **kwargs))
