"""The value queries beside the models' published formulas, summed term by term in plain Python."""

import math
from collections import Counter

import numpy as np
import pytest

from basketlens.operators.calibration import frequency_calibration
from basketlens.plans import clv as plans
from tests.conftest import hand_lines
from tests.test_functions import FIXED, SPEND


def purchases(t, x, tx, T, r, alpha, a, b):
    """Expected purchases in the next t weeks; the hypergeometric series in its published form."""
    z, term, series, k = t / (alpha + T + t), 1.0, 1.0, 0
    while term > 1e-17 * series:
        term *= (r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z
        series += term
        k += 1
    bought = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * series)
    return bought / (1 + a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x))


def value(months, x, tx, T, m, purchase, spend):
    profit = spend["p"] * (spend["v"] + x * m) / (spend["p"] * x + spend["q"] - 1)
    ends = [0.0] + [purchases(4.345 * i, x, tx, T, **purchase) for i in range(1, months + 1)]
    return profit * sum((later - earlier) / 1.01**i for i, (earlier, later) in enumerate(zip(ends, ends[1:]), 1))


def tier(edges, v):
    return "DCBA"[sum(e < v for e in edges)]


@pytest.fixture(scope="module")
def customers():
    draw = np.random.default_rng(4)
    T = draw.integers(10, 100, 60)
    return [(k, float(draw.integers(0, T[k])), float(T[k]), int(draw.integers(2, 30)), float(draw.integers(5, 500))) for k in range(60)]


@pytest.fixture(scope="module")
def model(spark, customers):
    """A fitted model with known parameters, in place of a fit."""
    summary = spark.createDataFrame(customers, "customer_id long, recency double, T double, frequency long, monetary double")
    fit = lambda params: type("Fit", (), {"params": params})
    return plans.ValueModel(summary, fit(FIXED), fit(SPEND), {})


@pytest.fixture()
def known_model(monkeypatch, model):
    monkeypatch.setattr(plans, "fit_value_model", lambda *args: model)


@pytest.mark.parametrize("months, table", [(6, plans.country_forecast), (3, plans.any_horizon_forecast), (12, plans.any_horizon_forecast)])
def test_forecast_tables(known_model, customers, months, table):
    found = {r.customer_id: r for r in table(None, months=months).collect()}
    want = {k: value(months, x, tx, T, m, FIXED, SPEND) for k, tx, T, x, m in customers}
    low, high = min(want.values()), max(want.values())
    edges = np.quantile(list(want.values()), [0.25, 0.5, 0.75])
    assert found.keys() == want.keys()
    for k, tx, T, x, m in customers:
        row = found[k]
        assert (row.clv, row.scaled_clv) == pytest.approx((want[k], (want[k] - low) / (high - low)), rel=1e-9, abs=1e-12)
        assert (row.expected_purc_1_week, row.expected_purc_1_month) == pytest.approx((purchases(1, x, tx, T, **FIXED), purchases(4, x, tx, T, **FIXED)))
        assert row.segment == tier(edges, want[k])


def test_top_ten_at_two_horizons(spark, known_model, customers):
    found = {r.customer_id: r for r in plans.horizon_top10(hand_lines(spark)).collect()}
    for months, rank, clv in ((1, "rank_1_month", "clv_1_month"), (12, "rank_12_months", "clv_12_months")):
        want = sorted(((-value(months, x, tx, T, m, FIXED, SPEND), k) for k, tx, T, x, m in customers))[:10]
        ranked = sorted((r[rank], k, r[clv]) for k, r in found.items() if r[rank])
        assert [(n, k) for n, k, _ in ranked] == [(n, k) for n, (_, k) in enumerate(want, 1)]
        assert [v for _, _, v in ranked] == pytest.approx([-v for v, _ in want])


def test_tier_summary_and_top_customers(known_model):
    table = plans.country_forecast(None)
    rows = table.collect()
    for r in plans.tier_summary(table).collect():
        held = [x for x in rows if x.segment == r.segment]
        assert (r.customers, r.frequency_sum) == (len(held), sum(x.frequency for x in held))
        assert (r.clv_mean, r.clv_sum, r.T_mean) == pytest.approx((np.mean([x.clv for x in held]), sum(x.clv for x in held), np.mean([x["T"] for x in held])))
    top = plans.top_by(table, "expected_purc_1_week", 5, ["customer_id"]).collect()
    assert [(r["rank"], r.customer_id) for r in top] == list(enumerate([x.customer_id for x in sorted(rows, key=lambda x: (-x.expected_purc_1_week, x.customer_id))[:5]], 1))


def test_one_more_purchase_lifts_the_tier(known_model, customers):
    found = {r.customer_id: r for r in plans.tier_upgrades(None).collect()}
    now = {k: value(6, x, tx, T, m, FIXED, SPEND) for k, tx, T, x, m in customers}
    edges = np.quantile(list(now.values()), [0.25, 0.5, 0.75])
    assert found.keys() == now.keys()
    for k, tx, T, x, m in customers:
        after = value(6, x + 1, T, T, m, FIXED, SPEND)
        assert (found[k].clv, found[k].clv_after) == pytest.approx((now[k], after))
        assert (found[k].segment, found[k].segment_after) == (tier(edges, now[k]), tier(edges, after))
    assert any(r.segment_after < r.segment for r in found.values())


def test_expected_customers_per_purchase_count(model, customers):
    r, alpha, a, b = (FIXED[n] for n in ("r", "alpha", "a", "b"))
    beta = lambda p, q: math.exp(math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q))
    most, counts = max(x for *_, x, _ in customers), Counter(x for *_, x, _ in customers)
    expected = [0.0] * (most + 1)
    for _, _, T, _, _ in customers:
        active = [math.exp(math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1)) * (alpha / (alpha + T)) ** r * (T / (alpha + T)) ** j for j in range(most + 1)]
        for k in range(most + 1):
            left = beta(a + 1, b + k - 1) / beta(a, b) * (1 - sum(active[:k])) if k else 0
            expected[k] += beta(a, b + k) / beta(a, b) * active[k] + left
    found = sorted(frequency_calibration(model.summary, {"known": FIXED}).collect(), key=lambda row: row.k)
    assert [(row.k, row.observed) for row in found] == [(k, counts[k]) for k in range(most + 2)]
    assert [row.expected for row in found] == pytest.approx([*expected, len(customers) - sum(expected)])


def test_expected_customers_beside_very_frequent_ones(spark):
    ages = [float(T) for T in range(1, 400)]
    summary = spark.createDataFrame([(T, 200_000 if T == 399 else 2) for T in ages], "T double, frequency long")
    found = frequency_calibration(summary, {"known": FIXED})
    r, alpha = FIXED["r"], FIXED["alpha"]
    assert found.count() == 200_002
    assert found.where("k = 0").first().expected == pytest.approx(sum((alpha / (alpha + T)) ** r for T in ages))
    assert found.agg({"expected": "sum"}).first()[0] == pytest.approx(len(ages))
