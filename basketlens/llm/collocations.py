"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The documents are dealt into shards that are scanned in turn, again and again. Words
are counted from the first scan on. A longer phrase is counted as soon as the phrases
without its first and without its last word have both reached the threshold, and until
it has seen each shard once, so several lengths are counted in one scan.

Workers look phrases up in a table of fixed size, which holds for each slot the scan
from which on its phrases count as frequent. A slot is set once. A phrase that shares
one counts as frequent no earlier than it is counted itself, so that longer phrases
around it are counted for a whole cycle: a shared slot costs some counting, and never
a count.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.shingles import scramble, word_hashes
from basketlens.plans.materialize import discard, reliable
from basketlens.session import ship_package
from basketlens.sources.tables import read_table

SHARDS = 4
LONGEST = 5
#: Slots of the table of frequent phrases: 16 MB at any size.
SLOT_BITS = 24
NEVER = 255
#: Texts are counted together up to about this many bytes.
CHUNK_BYTES = 1 << 20

#: The first shard is read for the texts of phrases in parts that end at these of its lots.
LOTS = (0, 1, 6, 32, 128)

#: Bytes that end a piece of text: . , ; : ! ? and the controls 10 to 13.
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
_IS_GAP = _ENDS_PIECE | np.isin(np.arange(256), [32, 9])

_COUNTS = "key long, words byte, n long, last byte"
_SPELLED = "key long, lang string, lang_key long, phrase string, heads array<long>, tails array<long>"


def _lang_key(lang: str) -> np.uint64:
    return np.frombuffer(blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), np.uint64)[0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(lang, lower-case text) of batches of (lang, text), cut only where pieces end."""
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                texts.setdefault("und" if lang is None else lang, []).append(text)
        for lang in texts:
            data = "\n".join(texts[lang]).encode("utf-8", "replace").lower()
            start = 0
            while start < len(data):
                end = _PIECE_END.search(data, start + CHUNK_BYTES)
                stop = end.start() if end else len(data)
                yield lang, b"\n" + data[start:stop] + b"\n"
                start = stop


def _packed(table: np.ndarray) -> bytes:
    """A table of slots for a broadcast; it is mostly empty, so little of it is left."""
    return zlib.compress(table.tobytes(), 1)


def _unpacked(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), np.uint8)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Phrases:
    """The phrases of a chunk: ``keys[k]`` of k + 1 words by the place of their first word.

    ``since[k]`` is the scan from which on a phrase is frequent, by its slot.
    Phrases without frequent parts get no key, and are NEVER frequent.
    """

    def __init__(self, lang: str, data: bytes, slots: np.ndarray, longest: int = LONGEST):
        self.starts, self.ends, hashes = word_hashes(data, _IS_GAP)
        piece = np.cumsum(_ENDS_PIECE[np.frombuffer(data, np.uint8)], dtype=np.int32)[self.starts]
        words = scramble(hashes + _lang_key(lang))
        self.keys, self.since, self.active = [words], [slots[_slots(words)]], [np.zeros(len(words), np.uint8)]
        for k in range(1, longest):
            before = self.since[-1]
            # The scan from which on a phrase counts, as both of its parts are frequent.
            active = np.maximum(before[:-1], before[1:])
            active[piece[: len(active)] != piece[k:]] = NEVER
            at = np.flatnonzero(active != NEVER)
            keys, since = np.zeros(len(active), np.uint64), np.full(len(active), NEVER, np.uint8)
            keys[at] = scramble(scramble(self.keys[-1][at] + np.uint64(k)) + words[at + k])
            # Another phrase may have set the slot before this one was counted.
            since[at] = np.maximum(active[at], slots[_slots(keys[at])])
            self.keys.append(keys)
            self.since.append(since)
            self.active.append(active)


def _count(batches: Iterator[pa.RecordBatch], scan: int, shards: int, slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each phrase occurs that is counted in this scan, and ``last``, the scan that completes its cycle.

    The empty phrase of a language, without words, occurs once for every word.
    """
    for lang, data in _chunks(batches):
        found = Phrases(lang, data, slots)
        if scan < shards and len(found.keys[0]):
            yield _counts(np.array([_lang_key(lang)]), 0, np.array([len(found.keys[0])]), np.array([shards - 1]))
        for k, (keys, active) in enumerate(zip(found.keys, found.active)):
            counted = np.flatnonzero((active <= scan) & (scan < active.astype(np.int64) + shards))
            if len(counted):
                unique, first, n = np.unique(keys[counted], return_index=True, return_counts=True)
                yield _counts(unique, k + 1, n, active[counted[first]].astype(np.int64) + shards - 1)


def _counts(keys: np.ndarray, words: int, n: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), words, np.int8)), pa.array(n.astype(np.int64)), pa.array(last.astype(np.int8))]
    return pa.RecordBatch.from_arrays(columns, ["key", "words", "n", "last"])


def _marked(keys: DataFrame) -> np.ndarray:
    """The slots of ``keys``. They come to the driver as 64-bit words, a number bounded at any size."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    bits = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits"))
    table = bits.toArrow()
    marks = np.zeros(1 << SLOT_BITS - 6, np.int64)
    marks[table["word"].to_numpy()] = table["bits"].to_numpy()
    return np.flatnonzero(np.unpackbits(marks.view(np.uint8), bitorder="little"))


def frequent_phrases(docs: DataFrame, least: int, shards: int) -> DataFrame:
    """(key, words, n) of every phrase with at least ``least`` occurrences, and of the empty phrases.

    ``docs`` has the columns lang, text and shard.
    """
    spark = docs.sparkSession
    slots = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    counting, scan, final = None, 0, shards
    while scan < final:
        known = spark.sparkContext.broadcast(_packed(slots))
        part = docs.where(F.col("shard") == scan % shards).select("lang", "text")
        count = lambda batches, scan=scan, known=known: _count(batches, scan, shards, _unpacked(known.value))
        new = part.mapInArrow(count, _COUNTS)
        rows = new if counting is None else new.unionByName(counting)
        totals = rows.groupBy("key").agg(F.max("words").alias("words"), F.sum("n").alias("n"), F.max("last").alias("last"))
        # What ended its cycle below the threshold is of no more use.
        previous, counting = counting, reliable(totals.where((F.col("last") > scan) | (F.col("n") >= least) | (F.col("words") == 0)))
        if previous is not None:
            discard(previous)
        known.destroy()
        frequent = _marked(counting.where((F.col("n") >= least) & F.col("words").between(1, LONGEST - 1)))
        fresh = frequent[slots[frequent] == NEVER]
        scan += 1
        if len(fresh):
            slots = slots.copy()
            slots[fresh] = scan
            final = scan + shards
    return counting.select("key", "words", "n")


def _spell(batches: Iterator[pa.RecordBatch], parts: np.ndarray, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Text and parts of the phrases in wanted slots, each once a chunk. ``heads`` and ``tails`` are the keys at each cut."""
    for lang, data in _chunks(batches):
        found = Phrases(lang, data, parts)
        for k in range(1, LONGEST):
            at = np.flatnonzero(found.active[k] != NEVER)
            at = at[wanted[_slots(found.keys[k][at])] == 1]
            keys, first = np.unique(found.keys[k][at], return_index=True)
            at = at[first]
            if not len(at):
                continue
            words = [b" ".join(data[a:b].split()).decode("utf-8", "replace") for a, b in zip(found.starts[at].tolist(), found.ends[at + k].tolist())]
            heads = np.stack([found.keys[cut][at] for cut in range(k)], axis=1).view(np.int64)
            tails = np.stack([found.keys[k - 1 - cut][at + cut + 1] for cut in range(k)], axis=1).view(np.int64)
            columns = [pa.array(keys.view(np.int64)), pa.array([lang] * len(at)), pa.array([int(_lang_key(lang).view(np.int64))] * len(at)), pa.array(words)]
            columns += [pa.array(list(side), pa.list_(pa.int64())) for side in (heads, tails)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "lang_key", "phrase", "heads", "tails"])


def spelled_phrases(docs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Text and parts of each phrase of two or more words in ``counts``, by ``key``.

    One occurrence tells them, and most phrases have one in a small part of the
    documents. So ever larger parts are read, each only for the phrases that those
    before it left open, until none is. ``docs`` has the columns lang, text, place and shard.
    """
    spark = docs.sparkSession
    parts = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    parts[_marked(counts.where("words > 0"))] = 0
    candidates, found = counts.where("words > 1"), spark.createDataFrame([], _SPELLED)
    lot = F.expr(f"place div {shards} % {LOTS[-1]}")
    for read in [*[(F.col("shard") == 0) & (lot >= first) & (lot < end) for first, end in itertools.pairwise(LOTS)], F.col("shard") > 0]:
        open_slots = _marked(candidates.join(found, "key", "anti"))
        if not len(open_slots):
            break
        wanted = np.zeros(1 << SLOT_BITS, np.uint8)
        wanted[open_slots] = 1
        known = spark.sparkContext.broadcast((_packed(parts), _packed(wanted)))
        spell = lambda batches, known=known: _spell(batches, *map(_unpacked, known.value))
        found = found.unionByName(reliable(docs.where(read).select("lang", "text").mapInArrow(spell, _SPELLED)))
        known.destroy()
    return found.groupBy("key").agg(*[F.first(name).alias(name) for name in found.columns[1:]])


def collocations(docs: DataFrame, least: int = 100, best: int = 2_000, shards: int = SHARDS) -> DataFrame:
    """The ``best`` phrases of two to five words of each language in ``docs`` (lang, text).

    n is the number of words of the language and a how often a phrase occurs. Cut in
    two, its parts occur l and r times, and its score is floor(1000 a n / (l r)) at the
    cut where that is lowest. Phrases that occur less than ``least`` times don't count,
    nor those that occur only within one longer phrase. A text without language is
    ``und``, a null text is empty, repeated rows count as often as they occur, and a
    table without frequent phrases gives an empty result.
    """
    ship_package(docs.sparkSession)
    dealt = docs.select("lang", "text", F.monotonically_increasing_id().alias("place")).withColumn("shard", (F.col("place") % shards).cast("int"))
    dealt = reliable(dealt.where(F.length("text") > 0), "shard")
    counts = frequent_phrases(dealt, least, shards)
    candidates = counts.where("words > 1")
    spelled = spelled_phrases(dealt, counts, shards)
    found = reliable(candidates.select("key", F.col("n").alias("a")).join(spelled, "key"))
    discard(dealt)

    # A longer phrase with the same count around a phrase means that each phrase between them has it too.
    around = found.where(F.size("heads") > 1).select("a", F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("key"))
    free = found.join(around.distinct(), ["key", "a"], "anti")
    cuts = free.select("key", "a", "lang_key", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part")).select("key", "a", "lang_key", "cut", "part.*")
    number = lambda key, name: counts.select(F.col("key").alias(key), F.col("n").alias(name))
    cuts = cuts.join(number("heads", "l"), "heads").join(number("tails", "r"), "tails").join(number("lang_key", "n"), "lang_key")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("over", F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * wide("n")).withColumn("under", wide("l") * wide("r"))
    scored = cuts.withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("low"))
    result = free.join(lowest, "key").select("lang", "phrase", "a", "low.l", "low.r", "low.n", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = result.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases per language of the documents of a data folder."""
    return collocations(read_table(spark, data_dir, "documents"))
