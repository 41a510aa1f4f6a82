"""Special functions as Spark SQL expressions.

Spark SQL has no log-gamma and no hypergeometric function. Both are built here
from plain arithmetic so they run inside the JVM; on literal arguments
Catalyst folds them to constants. The builders return SQL text: a formula is
assembled as one string and handed to Spark once, instead of one Py4J call
per arithmetic node.

Arguments are SQL text (a column name or an expression) or Python numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation of the gamma function with g = 7 and nine
# coefficients (the widely published set); relative error near 1e-15.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]


def sql(value) -> str:
    """SQL text of a number (as a double literal) or of an expression."""
    if isinstance(value, bool):
        raise TypeError("expected a number or SQL text")
    if isinstance(value, (int, float)):
        v = float(value)
        if math.isnan(v) or math.isinf(v):
            return f"CAST('{v}' AS DOUBLE)"
        return f"({v!r}D)"
    return f"({value})"


def column(text: str) -> Column:
    return F.expr(text)


def _lanczos(x: str) -> str:
    """log Gamma(x) for x >= 0.5."""
    y = f"({x} - 1D)"
    series = " + ".join([f"{LANCZOS_COEFFICIENTS[0]!r}D"] + [f"{c!r}D / ({y} + {i}D)" for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1)])
    t = f"({y} + {LANCZOS_G + 0.5!r}D)"
    return f"({0.5 * math.log(2 * math.pi)!r}D + ({y} + 0.5D) * ln({t}) - {t} + ln({series}))"


def log_gamma(x) -> str:
    """Natural log of the gamma function for positive arguments.

    Below 0.5 the reflection formula maps the argument into the range where
    the Lanczos series is accurate. A Python number is evaluated in Python.
    """
    if isinstance(x, (int, float)):
        return sql(math.lgamma(float(x)))
    x = sql(x)
    reflected = f"ln(pi() / abs(sin(pi() * {x}))) - {_lanczos(f'(1D - {x})')}"
    return f"(CASE WHEN {x} < 0.5D THEN {reflected} ELSE {_lanczos(x)} END)"


def series_length(z: str, growth: str | None = None) -> str:
    """Terms needed for a power series in ``z`` to fall below 1e-17, plus 20.

    ``growth`` is the exponent of a polynomial factor that can make early
    terms rise before the geometric decay takes over.
    """
    base = f"ceil({math.log(1e-17)!r}D / ln({z}))"
    if growth is not None:
        g = f"greatest({growth}, 0D)"
        base = f"{base} + ceil({g} * ln(2D + {g}) / (0D - ln({z})))"
    return f"(CAST(coalesce({base}, 1) AS INT) + 20)"


def hyp2f1(a: str, b: str, c: str, z: str, terms: str) -> str:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by its power series.

    Term k+1 is term k times (a+k)(b+k) z / ((c+k)(k+1)); ``terms`` (per row)
    fixes how many are added.
    """
    nxt = f"acc.term * ({a} + k) * ({b} + k) * {z} / (({c} + k) * (k + 1D))"
    return (
        f"aggregate(sequence(0, {terms} - 1), named_struct('term', 1D, 'total', 1D), "
        f"(acc, k) -> named_struct('term', {nxt}, 'total', acc.total + {nxt})).total"
    )


def hyp2f1_b_derivative(a: str, c: str, z: str, terms: str) -> str:
    """The derivative in ``b`` of 2F1(a, b; c; z) at b = 0.

    It is the sum over k >= 1 of (a)_k z^k / ((c)_k k), the limit of
    (1 - 2F1(a, b; c; z)) / b as b tends to 0.
    """
    ratio = f"acc.ratio * ({a} + k) * {z} / ({c} + k)"
    return (
        f"aggregate(sequence(0, {terms} - 1), named_struct('ratio', 1D, 'total', 0D), "
        f"(acc, k) -> named_struct('ratio', {ratio}, 'total', acc.total + {ratio} / (k + 1D))).total"
    )
