"""Quality rules: text statistics and lines that recur across documents.

Boilerplate shows up as lines that many documents of one source share. Such
lines are removed from every document but the first that has them, and a
document that this leaves nearly empty is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.members import split_by_ids
from basketlens.llm.text import WORD
from basketlens.plans.materialize import reliable
from basketlens.sources.tables import read_table

MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a text is rejected.
MAX_REPEATED = 50
#: A line is boilerplate from this many distinct texts of a source, however large the source is.
LINE_TEXTS = 20
#: A document must keep this share of its words when boilerplate is removed.
MIN_LEFT = 0.3


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows found twice or more.

    Each window of ``words`` becomes one long, its hash above and its position
    below. Sorting brings equal windows side by side; the sorted positions of
    those then add only the words that the window before did not cover. The
    steps are columns of their own so that each is computed once per text.
    """
    size = F.size("words")
    windows = F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]).bitwiseAND(F.col("_high")).bitwiseOR(i.cast("long")))

    def again(x: Column, i: Column) -> Column:
        # Beyond the ends there is no neighbour, and null counts as false in a filter.
        left, right = (F.get("_windows", i + step).bitwiseXOR(x).bitwiseAND(F.col("_high")) == 0 for step in (-1, 1))
        return left | right

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
    cover = lambda s, p: F.struct((s["words"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("words"), p.alias("last"))
    return (
        texts.withColumn("_low", F.expr("shiftleft(1L, length(bin(size(words)))) - 1"))
        .withColumn("_high", F.bitwise_not("_low"))
        .withColumn("_windows", F.when(size >= 4, F.sort_array(windows)).otherwise(F.array().cast("array<long>")))
        .withColumn("_again", F.sort_array(F.transform(F.filter("_windows", again), lambda x: x.bitwiseAND(F.col("_low")))))
        .withColumn("n_repeat_words", F.aggregate("_again", nothing, cover, lambda s: s["words"]))
        .drop("_low", "_high", "_windows", "_again")
    )


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _line_key(line: Column) -> Column:
    """Hash of a line, normalised by case, digits and outer blanks."""
    return F.xxhash64(F.translate(F.lower(F.trim(line)), "123456789", "000000000"))


def _line_sizes(lines: Column) -> Column:
    return F.transform(lines, lambda x: F.struct(_line_key(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: counts of words, characters, symbols and repeats, and its lines.

    ``lines`` holds hash and number of words of each line that has a word,
    normalised by case, digits and outer blanks. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", "source", F.xxhash64(text).alias("text_key"), text.alias("text"))
    texts = texts.withColumn("words", F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)))
    texts = texts.withColumn("_lines", _worded_lines(F.col("text")))
    return _with_repeated_words(texts).select(
        "doc_id", "source", "text_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _line_sizes(F.col("_lines")).alias("lines"),
    )


def boilerplate(statistics: DataFrame, line_texts: int = LINE_TEXTS) -> DataFrame:
    """Lines to remove: one row per document and line, with the words they hold.

    A line counts once per distinct text of a source, so exact copies do not
    make a text boilerplate. The document with the smallest doc_id keeps it.
    """
    lines = statistics.select("doc_id", "source", "text_key", F.explode("lines").alias("l")).groupBy("doc_id", "source", "text_key", "l.line").agg(F.sum("l.words").alias("words"))
    shared = lines.groupBy("source", "line").agg(F.count_distinct("text_key").alias("found"), F.min("doc_id").alias("first"))
    shared = shared.where(F.col("found") >= line_texts).select(F.col("source").alias("_source"), F.col("line").alias("_line"), "first")
    return lines.join(shared, F.col("source").eqNullSafe(F.col("_source")) & (F.col("line") == F.col("_line"))).where(F.col("doc_id") != F.col("first")).select("doc_id", "text_key", "line", "words")


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED, min_left: float = MIN_LEFT, **limits) -> DataFrame:
    """Statistics and verdict per document, with the hashes of its removed lines.

    ``base_failed`` marks texts that are short or repeat themselves. ``kept`` is
    false for those, and for documents that removing boilerplate leaves below
    ``min_left`` of their words. Repeated rows get the
    same verdict; other columns of ``docs`` are ignored.
    """
    statistics = reliable(text_statistics(docs))
    removed = boilerplate(statistics, **limits).groupBy("doc_id", "text_key").agg(
        F.sum("words").alias("_words"), F.collect_set("line").alias("removed_lines")
    )
    # A repeated row has its lines counted once per copy of the row.
    copies = statistics.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("_rows"))
    removed = removed.join(copies, ["doc_id", "text_key"]).select("doc_id", "text_key", (F.col("_words") / F.col("_rows")).cast("long").alias("words_removed"), "removed_lines")
    judged = statistics.drop("lines").join(removed, ["doc_id", "text_key"], "left").fillna(0, ["words_removed"])
    left = F.col("n_words") - F.col("words_removed")
    depleted = (F.col("words_removed") > 0) & (left < min_left * F.col("n_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def kept_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their whole text."""
    kept = judge_documents(docs, **limits).where("kept").select(F.col("doc_id").alias("_kept"), "text_key")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))
    return rows.join(kept, F.col("_doc").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("text_key")), "semi").select("_row.*")


def without_boilerplate(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with each boilerplate line left only in the first document that has it.

    Columns and their order stay; ``n_chars``, if there, follows the new text.
    Documents without such lines go on without a shuffle. ``docs`` is read several times.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = F.transform(_worded_lines(text), lambda x: F.struct(_line_key(x).alias("line"), F.lit(0).alias("words")))
    lines = reliable(docs.select("doc_id", "source", F.xxhash64(text).alias("text_key"), hashes.alias("lines")))
    removed = reliable(boilerplate(lines, **limits).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("_removed")))
    clean, others = split_by_ids(docs, removed.select(F.xxhash64("doc_id").alias("_id")))
    rows = others.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"), F.xxhash64(text).alias("_key"))
    rows = rows.join(removed, (F.col("_doc") == F.col("doc_id")) & (F.col("_key") == F.col("text_key")), "left")
    rest = F.array_join(F.filter(F.split("_row.text", "\n"), lambda line: ~F.array_contains("_removed", _line_key(line))), "\n")
    rows = rows.withColumn("_text", F.when(F.col("_removed").isNull(), F.col("_row.text")).otherwise(rest))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return clean.unionByName(rows.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns]))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that the rules keep, without the boilerplate lines they share."""
    return without_boilerplate(reliable(kept_documents(docs, **limits)), **{k: v for k, v in limits.items() if k.startswith("line_")})


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents of a data folder."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_removed")
