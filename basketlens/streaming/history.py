"""What was known about each customer at the end of any past day.

A batch stores what its lines add to the days of their customers, so its cost follows
its size and not the history. Reading adds up each customer's days in their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.cleaning import is_cancelled, is_complete
from basketlens.functions.dates import utc_day

#: Spend is kept as exact decimals, so that it does not depend on the order of lines.
_ADDED_SCHEMA = "customer_id long, load_date date, invoice string, last_date timestamp_ntz, spend decimal(38,8)"


def customer_history(stream: DataFrame, out: str) -> DataFrame:
    """Take in the lines that have arrived in ``stream`` since the last call, and return the whole history.

    One row per customer and UTC day on which complete, not cancelled lines of theirs
    were loaded: latest invoice date, distinct invoices and spend up to the end of that
    day. A batch writes rows only for customers with new lines, into a folder of its
    own, so that one repeated after a stop replaces what it had written.
    """
    spend = (F.col("quantity") * F.col("price")).cast("decimal(38,8)")
    lines = stream.where(is_complete() & ~is_cancelled())
    lines = lines.select("customer_id", utc_day("loaded_at").alias("load_date"), "invoice", "invoice_date", spend.alias("spend"))

    def append(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("customer_id", "load_date", "invoice").agg(F.max("invoice_date").alias("last_date"), F.sum("spend").alias("spend"))
        added.write.mode("overwrite").parquet(f"{out}/history/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).foreachBatch(append).start().awaitTermination()
    return read_history(stream.sparkSession, out)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    added = spark.read.schema(_ADDED_SCHEMA).parquet(f"{out}/history")
    day = ["customer_id", "load_date"]
    # An invoice counts from the first day on which a line of it was loaded.
    first = added.groupBy("customer_id", "invoice").agg(F.min("load_date").alias("load_date")).groupBy(*day).agg(F.count(F.lit(1)).alias("_new"))
    days = added.groupBy(*day).agg(F.max("last_date").alias("_last"), F.sum("spend").alias("_spend")).join(first, day, "left")
    known = Window.partitionBy("customer_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        *day,
        F.max("_last").over(known).alias("last_invoice_date"),
        F.sum(F.coalesce("_new", F.lit(0))).over(known).alias("frequency"),
        F.sum("_spend").over(known).cast("double").alias("monetary"),
    )
