"""Keeps rows out of a shuffle that it would not change."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the broadcast filter: 2 MB at any size.
FILTER_BITS = 1 << 24


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` without any row whose hashed doc_id is in ``ids`` (_id), and the other rows.

    The other rows hold all those whose id is in ``ids``, and few more. A bitmap of
    the ids, held as 64-bit words, has the same bound for any number of documents, so
    it can be broadcast. Where it is full, all rows are others.
    """
    slot = lambda hashed: F.pmod(hashed, F.lit(FILTER_BITS))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 AS int))"))
    bitmap = ids.select(slot(F.col("_id")).alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(bits.alias("_bits"))
    own = slot(F.xxhash64(docs["doc_id"]))
    is_marked = (F.shiftright(own, 6) == bitmap["_word"]) & (F.getbit(bitmap["_bits"], (own % 64).cast("int")) == 1)
    return docs.join(F.broadcast(bitmap), is_marked, "anti"), docs.join(F.broadcast(bitmap), is_marked, "semi")


def marked_slots(keys: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in ``keys`` (key) by their upper bits, as 64-bit words; it has the same size for any number of them."""
    slot = F.shiftrightunsigned("key", 40)
    bits = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits"))
    table = bits.toArrow()
    marks = np.zeros(FILTER_BITS // 64, np.int64)
    marks[table["word"].to_numpy()] = table["bits"].to_numpy()
    return marks.view(np.uint64)


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slot of each unsigned 64-bit hash is set in a bitmap of :func:`marked_slots`."""
    slot = hashes >> np.uint64(40)
    return (marks[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
