"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. A budget of one or more times the source
takes that many complete epochs first. The rest is a weighted random selection
(Efraimidis and Spirakis): each document draws the key ``-ln(u) / quality`` and
documents are taken in key order until their running total of words reaches
what is left of the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.text import word_count
from basketlens.plans.materialize import reliable
from basketlens.sources.tables import read_table

#: Weights of the sources in name order, repeated from the start when they run out.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Documents per slice of a source when running totals are built.
SLICE_ROWS = 2_000


def text_quality(text: Column) -> Column:
    """Sampling weight between 0.1 and 1: lower, the more symbols a text holds."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    share = F.try_divide(symbols.cast("double"), F.length(text).cast("double"))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.lit(5.0) * F.coalesce(share, F.lit(0.0)))


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Exponential key of a document; the same for every run with the same seed."""
    draw = (F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit(2**53 - 1)) + F.lit(1)) / F.lit(float(2**53))
    return -F.ln(draw) / quality


def source_targets(totals: DataFrame, weights=SOURCE_WEIGHTS, ratio: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """Word target of each source from (source, source_size), one row per source.

    The sources share ``ratio`` times all words by weight. No target exceeds
    ``max_epochs`` times its source; what lies above is shared out again by
    weight. With a source's limit L and weight w, sources fill up in the order
    of L / w, so the final share per unit of weight is the largest value of
    (words left) / (weight left) along that order.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limits = totals.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
    order = everything.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(ratio))
    shares = limits.withColumn("_share", (budget - before) / weight_left)
    target = F.least(F.col("_limit"), F.max("_share").over(everything) * F.col("_w"))
    return shares.select("source", "source_size", "_docs", target.alias("target"))


def mixing_plan(docs: DataFrame, quality: Column | None = None, weights=SOURCE_WEIGHTS, ratio: float = 1.5, max_epochs: int = 2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Decide the mix: one row per document and one row per source.

    The first table has doc_id, source, size and the sampling key ``_key``; the
    second has each source's size, target, complete epochs and the last
    (key, doc_id) that its partial epoch takes. Both are stored, so the text is
    read once. The last document is taken if at least half of it fits.

    A source may hold most of all rows: running totals are built over slices of
    the key range, and only the slice in which the budget ends is sorted.
    Null texts have size 0; a null source is a source; rows that repeat a
    doc_id draw the same key and are taken together.
    """
    weight = text_quality(F.col("text")) if quality is None else quality
    sized = reliable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), sampling_key(F.col("doc_id"), weight, seed).alias("_key")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    targets = source_targets(totals, weights, ratio, max_epochs).withColumn("epochs", epochs)
    targets = reliable(targets.withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "_source"))

    slices = F.ceil(F.col("_docs") / F.lit(SLICE_ROWS))
    sliced = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("_rest") > 0)
    sliced = sliced.withColumn("_slice", F.floor((F.lit(1.0) - F.exp(-F.col("_key"))) * slices))
    sums = sliced.groupBy("_source", "_rest", "_slice").agg(F.sum("size").alias("_words"))
    running = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0)))
    last = sums.where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_words") > F.col("_rest")))
    last = last.select(F.col("_source").alias("_s"), F.col("_slice").alias("_l"), "_before")

    inside = sliced.join(last, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_l")))
    by_key = Window.partitionBy("_source").orderBy("_key", "doc_id", "size")
    middle = F.col("_before") + F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    taken = inside.withColumn("_middle", middle).groupBy("_source").agg(
        F.max(F.when(F.col("_middle") <= F.col("_rest"), F.struct("_key", "doc_id"))).alias("_cut"),
        F.min("_slice").alias("_end"),
    )
    taken = taken.select(F.col("_source").alias("_s"), "_cut", "_end")
    return sized, reliable(targets.join(taken, F.col("_source").eqNullSafe(F.col("_s")), "left").withColumn("_slices", slices).drop("_s", "_docs"))


def copies_taken(key: Column, doc_id: Column) -> Column:
    """How often the mix takes a document, given its source's row of the plan."""
    place = F.floor((F.lit(1.0) - F.exp(-key)) * F.col("_slices"))
    in_cut = F.coalesce(F.struct(key.alias("_key"), doc_id.alias("doc_id")) <= F.col("_cut"), F.lit(False))
    partial = (F.col("_rest") > 0) & (F.col("_end").isNull() | (place < F.col("_end")) | ((place == F.col("_end")) & in_cut))
    return F.col("epochs") + partial.cast("long")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Per document: size, its source's size and target, and the words the mix takes.

    ``options`` are those of :func:`mixing_plan`. An empty table gives an empty
    result; columns other than doc_id, source and text are ignored.
    """
    sized, sources = mixing_plan(docs, **options)
    joined = sized.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    copies = copies_taken(F.col("_key"), F.col("doc_id"))
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, quality: Column | None = None, seed: int = 0, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it."""
    weight = text_quality(F.col("text")) if quality is None else quality
    _, sources = mixing_plan(docs, quality=quality, seed=seed, **options)
    renamed = sources.toDF(*[f"_mix{c}" for c in sources.columns])
    keyed = docs.withColumn("_mixkey", sampling_key(F.col("doc_id"), weight, seed))
    joined = keyed.join(renamed, F.col("source").eqNullSafe(F.col("_mix_source")))
    plan = {c: F.col(f"_mix{c}").alias(c) for c in sources.columns}
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    counted = joined.select(row, F.col("_mixkey").alias("_key"), *[plan[c] for c in ("epochs", "_rest", "_cut", "_end", "_slices")])
    copies = copies_taken(F.col("_key"), F.col("_row.doc_id"))
    repeated = counted.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return repeated.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of a data folder."""
    return mix_sources(read_table(spark, data_dir, "documents"))
