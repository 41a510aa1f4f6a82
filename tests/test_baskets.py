from basketlens.operators import baskets


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_LINES", 20)
    lines = spark.createDataFrame([(str(i), f"1000{j}") for i in range(200) for j in range(4)] * 2 + [("0", "POST")], "invoice string, stock_code string")
    products = baskets.basket_products(lines)
    assert products.count() == 800 and products.rdd.getNumPartitions() > 1600 // 20
    pairs = baskets.product_pairs(lines).collect()
    assert len(pairs) == 6 and {(p.baskets, p.support, p.lift) for p in pairs} == {(200, 1.0, 1.0)}
