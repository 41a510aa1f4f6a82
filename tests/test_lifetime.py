import pytest
from pyspark.sql import functions as F

from basketlens.operators.lifetime import lifetime_summary, value_model_lines
from basketlens.operators.outliers import cap_outliers, outlier_limits
from tests.conftest import hand_lines


def test_hand_table_summary(spark):
    lines, limits = value_model_lines(hand_lines(spark), "United Kingdom")
    got = {r.customer_id: r for r in lifetime_summary(lines, "2011-12-11 00:00:00").collect()}
    assert set(got) == {1, 4}
    assert (got[1].recency, got[1].T, got[1].frequency, got[1].monetary) == pytest.approx((332 / 7, 334 / 7, 3, 30.0))
    assert (got[4].recency, got[4].T, got[4].frequency, got[4].monetary) == pytest.approx((0.0, 270 / 7, 2, 20.0))


def test_limits_and_clamping(spark):
    values = [-1000.0] + [float(i) for i in range(1, 100)] + [1000.0, None]
    df = spark.createDataFrame([(v,) for v in values], "quantity double")
    limits = outlier_limits(df, columns=("quantity",))
    assert limits["quantity"][2:] == pytest.approx((-146.0, 246.0), abs=1e-9)
    capped = [r.quantity for r in cap_outliers(df, limits).collect()]
    assert capped[0] == pytest.approx(-146.0) and capped[-2] == pytest.approx(246.0) and capped[-1] is None
    assert capped[1:-2] == values[1:-2]
