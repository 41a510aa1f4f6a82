"""Purchases net of the goods that customers sent back."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.cleaning import exact_sum, is_cancelled, line_total
from basketlens.operators.cleaning import drop_incomplete
from basketlens.plans.materialize import reliable
from basketlens.session import ship_package

PRODUCT = ["customer_id", "stock_code"]
PURCHASE = [*PRODUCT, "invoice", "invoice_date"]
_EVENT_SCHEMA = "customer_id long, stock_code string, invoice string, invoice_date timestamp_ntz, quantity double, total double, returned double"


def take_back(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the returns of each customer and product with its latest earlier purchases.

    ``parts`` hold purchases (with an invoice) and returns (without), sorted by
    customer, product and time; the rows of a product may go on in the next part. The
    result has ``returned``: the units taken back from a purchase, or the units
    of a return that found none.
    """
    held: list[pd.DataFrame] = []
    for part in parts:
        if not len(part):
            continue
        product = lambda frame, i: tuple(frame[PRODUCT].iloc[i])
        if held and product(held[-1], -1) != product(part, 0):
            yield _matched(pd.concat(held))
            held = []
        if product(part, 0) != product(part, -1):
            # The last product may go on in the next part.
            open_rows = (part["customer_id"] == part["customer_id"].iloc[-1]) & (part["stock_code"] == part["stock_code"].iloc[-1])
            yield _matched(pd.concat([*held, part[~open_rows]]))
            held, part = [], part[open_rows]
        held.append(part)
    if held:
        yield _matched(pd.concat(held))


def _matched(events: pd.DataFrame) -> pd.DataFrame:
    """``events`` of whole products with their returned units."""
    left, returned, stack, product = events["quantity"].tolist(), [0.0] * len(events), [], None
    for i, (customer, code, back) in enumerate(zip(events["customer_id"].tolist(), events["stock_code"].tolist(), events["invoice"].isna().tolist())):
        if product != (customer, code):
            product, stack = (customer, code), []
        if not back:
            stack.append(i)
            continue
        while left[i] > 0 and stack:
            taken = min(left[i], left[stack[-1]])
            left[i] -= taken
            left[stack[-1]] -= taken
            returned[stack[-1]] += taken
            if left[stack[-1]] <= 0:
                stack.pop()
        returned[i] = left[i]
    return events.assign(returned=returned)


def net_purchases(lines: DataFrame, unmatched_path: str) -> DataFrame:
    """One row per purchase with its returned units and what is left of it.

    Returns are summed per customer, product and time first, and only products
    that a customer has returned leave the JVM. Returned units that no purchase
    covers are written to ``unmatched_path`` per customer and product.
    """
    ship_package(lines.sparkSession)
    complete = drop_incomplete(lines)
    bought = complete.where(~is_cancelled() & (F.col("quantity") > 0)).groupBy(*PURCHASE)
    bought = bought.agg(F.sum("quantity").alias("quantity"), exact_sum(line_total()).alias("total"))
    back = complete.where(is_cancelled() & (F.col("quantity") < 0)).groupBy(*PRODUCT, "invoice_date").agg((-F.sum("quantity")).alias("quantity"))
    back = reliable(back.select(*PRODUCT, F.lit(None).cast("string").alias("invoice"), "invoice_date", "quantity", F.lit(0.0).alias("total")))
    products = back.select(*PRODUCT).distinct()
    events = bought.join(products, PRODUCT, "semi").unionByName(back)
    # At the same time purchases come first, so that a return can reach them; invoices ascend.
    ordered = events.repartition(*PRODUCT).sortWithinPartitions(*PRODUCT, "invoice_date", F.asc_nulls_last("invoice"))
    matched = reliable(ordered.mapInPandas(take_back, _EVENT_SCHEMA))
    unmatched = matched.where("invoice IS NULL AND returned > 0").groupBy(*PRODUCT).agg(F.sum("returned").alias("unmatched_quantity"))
    unmatched.write.mode("overwrite").parquet(unmatched_path)

    purchases = bought.join(products, PRODUCT, "anti").withColumn("returned", F.lit(0.0)).unionByName(matched.where("invoice IS NOT NULL"))
    net = F.col("quantity") - F.col("returned")
    return purchases.select(*PURCHASE, "quantity", F.col("returned").alias("returned_quantity"), net.alias("net_quantity"), (F.col("total") * net / F.col("quantity")).alias("net_total"))
