"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Lines whose baskets one task holds. Its pairs and sorted rows then need a bounded memory.
TASK_LINES = 1_000_000


def basket_products(lines: DataFrame) -> DataFrame:
    """Each product of each invoice once (invoice, stock_code).

    Products have a code that begins with five digits; other codes are services.
    Rows are dealt by invoice, so that joining and grouping by it need no further shuffle.
    """
    products = lines.where(F.col("stock_code").rlike("^[0-9]{5}")).select("invoice", "stock_code")
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), products.count() // TASK_LINES + 1)
    return products.repartition(tasks, "invoice").distinct()


def product_pairs(lines: DataFrame) -> DataFrame:
    """How often each two products share a basket, and how much more often than by chance (``lift``).

    One row per pair that shares a basket, ``product_a`` before ``product_b``.
    Pairs are counted where their basket is before they are shuffled, so the
    shuffle is bounded by the square of the catalogue in each task.
    """
    products = basket_products(lines)
    a = products.withColumnRenamed("stock_code", "product_a")
    b = products.withColumnRenamed("stock_code", "product_b")
    pairs = a.join(b, "invoice").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    sold = products.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n"))
    total = products.agg(F.count_distinct("invoice").alias("_all"))
    counted = pairs.join(sold.toDF("product_a", "_a"), "product_a").join(sold.toDF("product_b", "_b"), "product_b")
    # The total is one row, so this join adds a column and no rows.
    counted = counted.join(F.broadcast(total))
    both = F.col("baskets")
    return counted.select(
        "product_a",
        "product_b",
        "baskets",
        (both / F.col("_all")).alias("support"),
        (both / F.col("_a")).alias("confidence_ab"),
        (both / F.col("_b")).alias("confidence_ba"),
        ((both / F.col("_a")) / (F.col("_b") / F.col("_all"))).alias("lift"),
    )
