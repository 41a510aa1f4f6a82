import pytest

from basketlens.operators.clv import forecast, scale_and_tier
from tests.test_functions import CASES, FIXED, SPEND


def _summary(spark):
    rows = [(i, float(c[0][1]), float(c[0][2]), int(c[0][0]), float(c[0][3])) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "customer_id long, recency double, T double, frequency long, monetary double")


@pytest.mark.parametrize("months, index", [(1, 4), (6, 5), (12, 6)])
def test_forecast_table_matches_published_values(spark, months, index):
    got = {r.customer_id: r for r in forecast(_summary(spark), FIXED, SPEND, months).collect()}
    for i, (_, want) in enumerate(CASES):
        row = got[i]
        assert (row.expected_purc_1_week, row.expected_purc_1_month, row.expected_average_profit) == pytest.approx(
            (want[0], want[1], want[3]), abs=1e-6
        )
        assert row.clv == pytest.approx(want[index], abs=1e-6)


def test_tiers_and_scaling(spark):
    table = scale_and_tier(forecast(_summary(spark), FIXED, SPEND, 6)).collect()
    clv = sorted(r.clv for r in table)
    for r in table:
        assert r.scaled_clv == pytest.approx((r.clv - clv[0]) / (clv[-1] - clv[0]))
    top = max(table, key=lambda r: r.clv)
    bottom = min(table, key=lambda r: r.clv)
    assert (top.segment, bottom.segment) == ("A", "D")
