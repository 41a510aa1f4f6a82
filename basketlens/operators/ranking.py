"""Global row positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable


def dense_positions(df: DataFrame, order, name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the given total order.

    The rows are range-partitioned and sorted by the order (Spark samples the
    keys to pick balanced boundaries), each partition numbers its rows, and
    the per-partition counts become offsets: a tiny table of one row per
    partition. ``order`` must be a total order (end it with a
    unique key) so that positions are well defined.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above bit 33 and, below, the place in it.
    local = reliable(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit(2**33 - 1))
    counts = local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = local.withColumn("_part", part).join(offsets, "_part")
    return numbered.withColumn(name, F.col("_before") + place + 1).drop("_part", "_before", "_id")
