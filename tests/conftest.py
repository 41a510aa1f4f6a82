import os

import pytest

from basketlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("basketlens-tests", cores="*", partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


HAND_LINES = [
    # Made-up invoice lines for the tests (FIXTURES-style hand table).
    ("1001", "A1", "mug", 2.0, "2011-12-09 12:50:00", 5.0, 1, "United Kingdom"),
    ("1001", "B2", "lamp", 1.0, "2011-12-09 12:50:00", 20.0, 1, "United Kingdom"),
    ("1002", "A1", "mug", 4.0, "2011-06-01 09:00:00", 5.0, 1, "United Kingdom"),
    ("1003", "B2", "lamp", 2.0, "2011-01-10 15:00:00", 20.0, 1, "United Kingdom"),
    ("C1004", "A1", "mug", -2.0, "2011-12-10 10:00:00", 5.0, 1, "United Kingdom"),
    ("1005", "A1", "mug", 1.0, "2011-01-05 08:00:00", 5.0, 2, "United Kingdom"),
    ("1006", "B2", "lamp", 3.0, "2011-11-20 18:00:00", 20.0, 3, "France"),
    ("1007", "A1", "mug", 2.0, "2011-10-01 10:00:00", 5.0, 3, "France"),
    ("1008", "A1", "mug", 3.0, "2011-03-15 09:00:00", 5.0, 4, "United Kingdom"),
    ("1009", "A1", "mug", 5.0, "2011-03-15 17:00:00", 5.0, 4, "United Kingdom"),
    ("1010", "B2", "lamp", 1.0, "2011-09-01 11:00:00", 20.0, 5, "United Kingdom"),
    ("1011", "A1", "mug", -1.0, "2011-09-02 11:00:00", 5.0, 5, "United Kingdom"),
    ("1012", "A1", "mug", 1.0, "2011-08-01 11:00:00", 0.0, 6, "United Kingdom"),
    ("1013", "A1", None, 1.0, "2011-12-01 11:00:00", 5.0, 2, "United Kingdom"),
    ("1014", "A1", "mug", 9.0, "2011-12-02 11:00:00", 5.0, None, "United Kingdom"),
    ("10C15", "B2", "lamp", 1.0, "2011-12-03 11:00:00", 20.0, 2, "United Kingdom"),
]


def hand_lines(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        HAND_LINES,
        "invoice string, stock_code string, description string, quantity double, invoice_date string, price double, customer_id long, country string",
    )
    return df.withColumn("invoice_date", F.col("invoice_date").cast("timestamp_ntz")).withColumn(
        "loaded_at", F.col("invoice_date").cast("timestamp")
    )
