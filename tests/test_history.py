"""Segment history, moves between segments, returns and campaign datasets."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pandas as pd
from basketlens.plans.history import rolling_segments, segment_migration
from basketlens.plans.returns import net_purchases, take_back


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _brute_force_returns(lines):
    """Take every returned unit from the latest earlier purchase that has one left."""
    bought, unmatched = defaultdict(int), Counter()
    for invoice, code, quantity, day, customer in lines:
        if "C" not in invoice:
            bought[customer, code, invoice, day] += int(quantity)
    left = dict(bought)
    for _, code, quantity, day, customer in sorted((x for x in lines if "C" in x[0]), key=lambda x: x[3]):
        for _ in range(int(-quantity)):
            open_ones = [k for k, n in left.items() if k[:2] == (customer, code) and k[3] <= day and n]
            if open_ones:
                left[max(open_ones, key=lambda k: (k[3], k[2]))] -= 1
            else:
                unmatched[customer, code] += 1
    return {k: (n, n - left[k]) for k, n in bought.items()}, unmatched


def test_returns_reduce_the_latest_earlier_purchases(spark, tmp_path):
    # Made-up lines: few products and days, so that many returns compete for the same purchases.
    rng = random.Random(5)
    lines = []
    for i in range(300):
        back = rng.random() < 0.35
        day = dt.datetime(2011, 1, rng.randint(1, 9))
        lines.append((f"{'C' if back else ''}{rng.randint(100, 130)}", rng.choice("AB"), float(rng.randint(1, 6) * (-1 if back else 1)), day, rng.randint(1, 4)))
    rows = [(i, c, "mug", q, d, 2.0, k, "France", d) for i, c, q, d, k in lines]
    schema = "invoice string, stock_code string, description string, quantity double, invoice_date timestamp_ntz, price double, customer_id long, country string, loaded_at timestamp"
    path = str(tmp_path / "unmatched")
    got = net_purchases(spark.createDataFrame(rows, schema), path).collect()
    want, unmatched = _brute_force_returns(lines)
    assert {(r.customer_id, r.stock_code, r.invoice, r.invoice_date): (r.quantity, r.returned_quantity) for r in got} == want
    assert len(got) == len(want)
    assert all(r.net_quantity == r.quantity - r.returned_quantity and abs(r.net_total - 2 * r.net_quantity) < 1e-9 for r in got)
    assert {(r[0], r[1]): r[2] for r in spark.read.parquet(path).collect()} == unmatched


def test_returns_are_matched_however_the_rows_are_cut():
    # Made-up purchases (with an invoice) and returns (without) of three products.
    events = pd.DataFrame(
        [(1, "A", "i1", 5.0), (1, "A", "i2", 3.0), (1, "A", None, 4.0), (1, "B", None, 2.0), (2, "B", "i3", 2.0), (2, "B", None, 1.0)],
        columns=["customer_id", "stock_code", "invoice", "quantity"],
    )
    for size in range(1, 7):
        parts = [events[start : start + size] for start in range(0, 6, size)]
        assert pd.concat(take_back(iter(parts)))["returned"].tolist() == [1.0, 3.0, 0.0, 2.0, 1.0, 0.0]
