"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The eight columns of an invoice line as the order system records it.
SOURCE_FIELDS = [
    StructField("invoice", StringType()),
    StructField("stock_code", StringType()),
    StructField("description", StringType()),
    StructField("quantity", DoubleType()),
    StructField("invoice_date", TimestampNTZType()),
    StructField("price", DoubleType()),
    StructField("customer_id", LongType()),
    StructField("country", StringType()),
]
SOURCE_COLUMNS = [f.name for f in SOURCE_FIELDS]

# Stored lines also carry the instant they reached the database.
LINE_SCHEMA = StructType(SOURCE_FIELDS + [StructField("loaded_at", TimestampType())])
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

RFM_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "segment",
]

SUMMARY_COLUMNS = ["customer_id", "recency", "T", "frequency", "monetary"]

CLV_COLUMNS = SUMMARY_COLUMNS + [
    "expected_purc_1_week",
    "expected_purc_1_month",
    "expected_average_profit",
    "clv",
    "scaled_clv",
    "segment",
]
CLV_SCHEMA = (
    "customer_id bigint, recency double, T double, frequency bigint, monetary double, expected_purc_1_week double, "
    "expected_purc_1_month double, expected_average_profit double, clv double, scaled_clv double, segment string"
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    Raises ``ValueError`` naming any missing column, so a wrong input fails at
    the boundary instead of deep inside a plan.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
