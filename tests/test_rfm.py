import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens.operators.rfm import keep_positive_monetary, rfm_metrics, score_rfm
from tests.conftest import hand_lines

AS_OF = "2011-12-11 00:00:00"


def test_rank_quintiles_on_seven_customers(spark):
    metrics = spark.createDataFrame([(i, 10, 1, float(i)) for i in range(1, 8)], "customer_id long, recency long, frequency long, monetary double")
    scores = [r.frequency_score for r in score_rfm(metrics).orderBy("customer_id").collect()]
    assert scores == [1, 1, 2, 3, 4, 5, 5]


def brute_force(lines: pd.DataFrame, as_of: str) -> pd.DataFrame:
    src = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
    clean = lines.dropna(subset=src)
    clean = clean[~clean["invoice"].str.contains("C")]
    clean = clean.assign(total=clean.quantity * clean.price)
    g = clean.groupby("customer_id")
    t = pd.DataFrame(
        {
            "recency": ((pd.Timestamp(as_of) - g.invoice_date.max()) // pd.Timedelta(days=1)).astype("int64"),
            "frequency": g.invoice.nunique(),
            "monetary": g.total.sum(),
        }
    )
    t = t[t.monetary > 1e-9].sort_index()
    n = len(t)

    def bins(values):
        edges = np.quantile(values, [k / 5 for k in range(1, 5)], method="linear")
        return 1 + (edges[None, :] < values[:, None]).sum(axis=1)

    t["recency_score"] = 6 - bins(t.recency.to_numpy(dtype=float))
    rank = t.reset_index().sort_values(["frequency", "customer_id"]).assign(rank=np.arange(1, n + 1)).set_index("customer_id")["rank"]
    t["frequency_score"] = bins(rank.reindex(t.index).to_numpy(dtype=float))
    t["monetary_score"] = bins(t.monetary.to_numpy())
    return t


def test_metrics_keep_non_positive_spend(spark):
    metrics = rfm_metrics(hand_lines(spark).drop("loaded_at").withColumn("total_price", F.col("quantity") * F.col("price")).where(F.col("customer_id").isNotNull() & F.col("description").isNotNull() & ~F.col("invoice").contains("C")), AS_OF)
    six = metrics.where("customer_id = 6").first()
    assert six.monetary == 0.0
    assert keep_positive_monetary(metrics).where("customer_id = 6").count() == 0


@pytest.mark.parametrize("base", [0, 2**60, -(2**62)])
def test_tied_frequencies_are_ranked_by_any_id(spark, base):
    metrics = spark.range(20).selectExpr(f"id + {base}L AS customer_id", "id AS recency", "2L AS frequency", "1.0D + id AS monetary")
    assert [r.frequency_score for r in score_rfm(metrics).orderBy("customer_id").collect()] == [1 + k // 4 for k in range(20)]


def test_one_customer_scores_one(spark):
    metrics = spark.range(1).selectExpr("id AS customer_id", "id AS recency", "2L AS frequency", "1.0D AS monetary")
    assert score_rfm(metrics).select("recency_score", "frequency_score", "monetary_score").first()[:] == (5, 1, 1)
