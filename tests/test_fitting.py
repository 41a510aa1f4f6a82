import math

import numpy as np
import pytest

from basketlens.operators import fitting
from basketlens.operators.fitting import fit_bgnbd, fit_gamma_gamma
from basketlens.plans import jobs
from basketlens.operators.lifetime import lifetime_summary, value_model_lines
from basketlens.sources.tables import read_lines

lg = np.vectorize(math.lgamma)


def bg_objective(theta, x, tx, T):
    r, al, a, b = np.exp(theta)
    w = np.where(x > 0, np.log(a) - np.log(b + x - 1) - (r + x) * np.log(al + tx), -np.inf)
    ll = lg(r + x) - lg(r) + r * np.log(al) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x) + np.logaddexp(-(r + x) * np.log(al + T), w)
    return -ll.mean() + 0.001 * (r * r + (al / T.max()) ** 2 + a * a + b * b)


def gg_objective(theta, x, m):
    p, q, v = np.exp(theta)
    ll = lg(p * x + q) - lg(p * x) - lg(q) + q * np.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(v + x * m)
    return -ll.mean() + 0.01 * (p * p + q * q + v * v)


def gradient(f, theta, *args):
    h = 1e-5
    return np.array([(f(theta + h * e, *args) - f(theta - h * e, *args)) / (2 * h) for e in np.eye(len(theta))])


@pytest.fixture(scope="module")
def summary(spark, small_dir):
    lines, _ = value_model_lines(read_lines(spark, small_dir), "United Kingdom")
    return lifetime_summary(lines).cache()


def test_purchase_fit_is_a_minimum(summary):
    fit = fit_bgnbd(summary)[()]
    pdf = summary.toPandas()
    theta = np.log([fit.params[n] for n in ("r", "alpha", "a", "b")])
    g = gradient(bg_objective, theta, pdf.frequency.to_numpy(float), pdf.recency.to_numpy(float), pdf["T"].to_numpy(float))
    assert fit.converged and fit.customers == len(pdf)
    assert np.max(np.abs(g)) < 1e-6
    for e in np.eye(4):
        for s in (-0.01, 0.01):
            assert bg_objective(theta + s * e, pdf.frequency.to_numpy(float), pdf.recency.to_numpy(float), pdf["T"].to_numpy(float)) > bg_objective(
                theta, pdf.frequency.to_numpy(float), pdf.recency.to_numpy(float), pdf["T"].to_numpy(float)
            )


def test_spend_fit_is_a_minimum(summary):
    fit = fit_gamma_gamma(summary)[()]
    pdf = summary.toPandas()
    theta = np.log([fit.params[n] for n in ("p", "q", "v")])
    g = gradient(gg_objective, theta, pdf.frequency.to_numpy(float), pdf.monetary.to_numpy(float))
    assert fit.converged and np.max(np.abs(g)) < 1e-6


def test_fits_refuse_bad_input(spark):
    empty = spark.createDataFrame([], "customer_id long, recency double, T double, frequency long, monetary double")
    with pytest.raises(ValueError):
        fit_bgnbd(empty)
    with pytest.raises(ValueError):
        fit_gamma_gamma(empty)
    later = spark.createDataFrame([(1, 5.0, 3.0, 2, 1.0)], "customer_id long, recency double, T double, frequency long, monetary double")
    with pytest.raises(ValueError):
        fit_bgnbd(later)
    free = spark.createDataFrame([(1, 1.0, 3.0, 2, 0.0)], "customer_id long, recency double, T double, frequency long, monetary double")
    with pytest.raises(ValueError):
        fit_gamma_gamma(free)


def _customers(country, n, heavy=False):
    """Made-up customers of a country; a heavy one bought very often on a single day."""
    rng = np.random.default_rng(n)
    rows = []
    for i in range(n):
        T = float(rng.integers(10, 100))
        rows.append((country, i, float(rng.integers(1, int(T))), T, int(rng.geometric(0.2)) + 1, float(rng.uniform(5, 50))))
    return rows + [(country, n, 0.0, 1 / 7, 5_000, 20.0)] * heavy


SUMMARY = "country string, customer_id long, recency double, T double, frequency long, monetary double"


def test_a_country_without_a_model_leaves_the_others_theirs(spark, monkeypatch):
    summary = spark.createDataFrame(_customers("A", 150) + _customers("B", 110, heavy=True), SUMMARY).cache()
    fits = fit_bgnbd(summary, group_cols=["country"])
    assert fits[("A",)].converged and not fits[("B",)].converged and fits[("B",)].iterations < 60
    monkeypatch.setattr(jobs, "_country_summaries", lambda *_: summary)
    rows = {r.country: r for r in jobs.bgnbd_fit_by_country(spark, None).collect()}
    assert rows["A"].r == fits[("A",)].params["r"] and (rows["B"].r, rows["B"].customers) == (None, 111)
    table = jobs.clv_all_countries(spark, None)
    counts = {r.country: (r["count(1)"], r["count(clv)"], r["count(segment)"]) for r in table.groupBy("country").agg({"*": "count", "clv": "count", "segment": "count"}).collect()}
    assert counts == {"A": (150, 150, 150), "B": (111, 0, 0)}


def test_a_fit_does_not_depend_on_where_its_search_starts(spark, monkeypatch):
    summary = spark.createDataFrame(_customers("A", 1500) + _customers("B", 100) + _customers("C", 120), SUMMARY).cache()
    want = fit_bgnbd(summary, group_cols=["country"])
    for rows in (40, 100, 400):
        monkeypatch.setattr(fitting, "SAMPLE_ROWS", rows)
        found = fit_bgnbd(summary, group_cols=["country"])
        assert all(found[k].converged and found[k].params == pytest.approx(want[k].params, rel=1e-5) for k in want)


def test_small_countries_beside_a_large_one_take_few_steps(spark, monkeypatch):
    summary = spark.createDataFrame(_customers("A", 1500) + _customers("B", 110, heavy=True) + _customers("C", 120), SUMMARY).cache()
    monkeypatch.setattr(fitting, "SAMPLE_ROWS", 1000)
    fits = fit_bgnbd(summary, group_cols=["country"])
    assert [fits[(country,)].converged for country in "ABC"] == [True, False, True]
    assert fits[("A",)].iterations <= 10 and fits[("B",)].iterations <= 2 and fits[("C",)].iterations <= 2
