"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are cut only where they exceed a sequence. Pieces are packed longest
first, each into the open sequence with the least room that still holds it. A
segment tree over the possible amounts of room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable
from basketlens.session import ship_package
from basketlens.sources.tables import read_table

#: Pieces packed together in one task; at most one poorly filled sequence comes from each.
GROUP_PIECES = 50_000
#: Words whose ids a Python worker keeps at hand, twice over.
CACHED_WORDS = 500_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Punctuation that ends a word, after a-z, a digit or one of the letters from U+00C0 to
#: U+00FF; cut off, it leaves fewer different words.
_PUNCTUATION = rb"[!-/:-@\[-`{-~]"
_WORD_END = re.compile(_PUNCTUATION + rb"(?:(?<=[a-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))" + _PUNCTUATION + rb"*(?=[ \n])")


class _Words(dict):
    """Ids of words. Words without ids are noted, and read as nothing."""

    def __init__(self):
        self.missing: list[bytes] = []

    def __missing__(self, word: bytes) -> bytes:
        self.missing.append(word)
        return b""


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    Holds for tokenizers that drop white space, ignore case, and never join text
    across white space or letters with punctuation: there the ids of a text are
    those of its parts in a row.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._ids, self._older = _Words(), {}

    @staticmethod
    def _parts(text: str) -> list[bytes]:
        data = text.encode()
        if b"<|" not in data:
            # Special tokens are case-sensitive, so texts that may hold one stay as they are.
            data = _WORD_END.sub(rb" \g<0>", data.lower())
        return data.replace(b"\n", b" ").split(b" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._ids) > CACHED_WORDS:
            # Words still in use come back from the older half.
            self._ids, self._older = _Words(), self._ids
        ids, missing = self._ids, self._ids.missing
        encoded, unfinished = [], []
        for text in texts:
            words, known = self._parts(text), len(missing)
            encoded.append(b"".join(map(ids.__getitem__, words)))
            if len(missing) > known:
                unfinished.append((len(encoded) - 1, words))
        new = set(missing)
        missing.clear()
        for word in new & self._older.keys():
            ids[word] = self._older[word]
        new = list(new - ids.keys())
        for word, encoding in zip(new, self._tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            ids[word] = array("I", encoding.ids).tobytes()
        for place, words in unfinished:
            encoded[place] = b"".join(map(ids.__getitem__, words))
        for word in new:
            if len(word) > 100:
                del ids[word]
        return iter(encoded)


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share the words seen."""
    return WordEncoder(tokenizer_file)


def cut_documents(batches: Iterator[pa.RecordBatch], tokenizer_file: str, max_tokens: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Tokenise (doc_id, text) batches and cut each document into pieces."""
    encoder, end, width = word_encoder(tokenizer_file), end_id.to_bytes(4, "little"), 4 * max_tokens
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            rows = []
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                ids += end
                rows += [(doc_id, k, s // 4, len(p := ids[s : s + width]) // 4, zlib.crc32(p)) for k, s in enumerate(range(0, len(ids), width))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def best_fit(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """(bin, offset) of each length, given longest first, in bins of size ``room``.

    ``tree`` marks which amounts of room some open bin has left: a leaf per
    amount, and above it whether any leaf below is marked.
    """
    leaves = 1 << room.bit_length()
    tree = bytearray(2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(leaves)]
    places, bins = [], 0
    for length in lengths:
        node = leaves + length
        if not tree[node]:
            # Up until a marked subtree lies to the right.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node += node > 1
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            left = node - leaves
            chosen = open_bins[left].pop()
            if not open_bins[left]:
                _mark(tree, node, 0)
        else:
            left, chosen = room, bins
            bins += 1
        places.append((chosen, room - left))
        if left > length:
            open_bins[left - length].append(chosen)
            _mark(tree, leaves + left - length, 1)
    return places


def _mark(tree: bytearray, node: int, value: int) -> None:
    tree[node] = value
    while node > 1:
        node >>= 1
        tree[node] = tree[2 * node] | tree[2 * node + 1]


def pack_group(pieces: pa.Table, max_tokens: int) -> pa.Table:
    """Place one group of pieces; sequence ids are unique across groups."""
    pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    places = best_fit(pieces["length"].to_pylist(), max_tokens)
    first = pieces["_group"][0].as_py() << 32
    out = pieces.drop_columns(["_group"])
    out = out.append_column("sequence_id", pa.array([first + b for b, _ in places], pa.int64()))
    return out.append_column("offset", pa.array([o for _, o in places], pa.int64()))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``max_tokens`` tokens.

    One row per piece: where it starts in its document, its length and the
    checksum of its ids, and the sequence and offset it lies at. Every document
    ends with ``end_id``, so an empty or null text is one token. Repeated rows
    are packed each on its own. The tokenizer file must exist on every machine;
    it defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_package(docs.sparkSession)
    pieces = reliable(docs.select("doc_id", "text").mapInArrow(lambda batches: cut_documents(batches, path, max_tokens, end_id), PIECE_SCHEMA))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(lambda table: pack_group(table, max_tokens), f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, packed."""
    return pack_documents(read_table(spark, data_dir, "documents"))
