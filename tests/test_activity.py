from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from basketlens.operators.activity import customers_by_period, daily_customers
from basketlens.plans import jobs
from basketlens.sources.tables import read_lines


def _expected(lines):
    kept = lines.where("quantity > 0").dropna().where(~F.col("invoice").contains("C") & ~F.isnan("price"))
    rows = kept.select(F.trunc("invoice_date", "quarter").alias("quarter"), "customer_id").distinct().collect()
    quarters = {}
    for quarter, customer in rows:
        quarters.setdefault(quarter, set()).add(customer)
    return {(a, b): (quarters[a], quarters[b]) for a, b in combinations_with_replacement(sorted(quarters), 2)}


def test_overlap_is_within_its_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {(r.quarter_a, r.quarter_b): r for r in jobs.customer_overlap_by_quarter(spark, folder).collect()}
    expected = _expected(read_lines(spark, folder))
    assert found.keys() == expected.keys()
    for pair, (a, b) in expected.items():
        row = found[pair]
        assert abs(row.customers_a - len(a)) <= 0.05 * len(a) and abs(row.customers_b - len(b)) <= 0.05 * len(b)
        assert abs(row.customers_both - len(a & b)) <= 0.05 * len(a | b)
        assert pair[0] != pair[1] or row.customers_a == row.customers_b == row.customers_both


def test_days_that_come_in_parts_count_once(spark):
    lines = spark.range(5_000).select((F.col("id") % 1_000).alias("customer_id"), F.expr("timestamp_ntz '2011-01-01' + make_interval(0, 0, 0, int(id % 90))").alias("invoice_date"))
    parts = daily_customers(lines.where("customer_id % 3 = 0")).unionByName(daily_customers(lines.where("customer_id % 2 = 0")))
    total = customers_by_period(parts, F.lit(1)).select(F.theta_sketch_estimate("customers")).first()[0]
    assert total == 667
