"""N-gram Jaccard join: groups of texts whose shingle sets overlap strongly.

All shingles have one order, in which those that many documents have come last. Two
linked sets then share some of their first shingles, and how many they must share
follows from their sizes. Pairs that share enough of them are gathered into
families. Within a family, an
R-tree over count vectors finds the pairs that may be linked: shingles are hashed
into groups, the counts per group are a point, and the summed minima of two
points bound the overlap of their sets. Only the texts of surviving pairs are
brought together and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.members import is_marked, marked_slots, split_by_ids
from basketlens.llm.shingles import scramble, shingle_sets
from basketlens.plans.materialize import reliable
from basketlens.session import ship_package
from basketlens.sources.tables import read_table

#: Coordinates of a count vector.
GROUPS = 128
#: Children of a node of the R-tree.
FANOUT = 16
#: Count vectors that one task compares at a time.
TILE_VECTORS = 8_192
#: Shingles that one task compares at a time; larger families are split into tiles.
TILE_SHINGLES = 1_000_000

#: Documents whose signatures a task holds at a time.
SIGNED = 2_000
#: One document of so many is read to learn which shingles are common.
SAMPLED = 16
#: Sets with the same first shingle are compared pair by pair up to this many.
PAIRED = 256

PART, DOCUMENT = 0, 1
_COMMON = np.uint64(1 << 63)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(scramble(np.array([scramble(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def part_signatures(shingles: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The first shingles of a set, of which two sets share one if |A and B| >= percent % of |A or B|.

    A set misses at most 100 - percent % of its shingles in a linked one, so one more
    than that are enough. Shingles in a slot of ``common`` come last and are negative.
    """
    order = scramble(shingles) >> np.uint64(1)
    if common is not None:
        order |= np.where(is_marked(common, shingles), _COMMON, np.uint64(0))
    first = len(shingles) - _share(len(shingles), percent) + 1
    return np.partition(order, first - 1)[:first].view(np.int64)


def _share(size, percent: int):
    """``percent`` % of a size, rounded up."""
    return -(-size * percent // 100)


def _needed(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """How many of their first shingles two linked sets of these sizes share at least.

    What they share besides lies behind the first shingles of one of them.
    """
    both = -(-percent * (sizes + others) // (100 + percent))
    return both - _share(np.maximum(sizes, others), percent) + 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SIGNED):
            yield batch.slice(start, SIGNED)


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The marked slots of shingles that several documents of a sample have; they only decide the order of shingles."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0).to_pylist(), words)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["key"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text").mapInArrow(shingles, "key long")
    return marked_slots(sample.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def _edges_within(parts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row starts a run of equal parts, and the first key of its run; rows are sorted."""
    first = np.r_[True, parts[1:] != parts[:-1]][: len(parts)]
    return first, keys[np.maximum.accumulate(np.where(first, np.arange(len(parts)), 0))]


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """Number of shingles in each group."""
    return np.bincount((shingles >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)


def _stored(vector: np.ndarray) -> bytes:
    """One byte per count, or four if any count needs them."""
    return vector.astype(np.uint8 if vector.max() < 256 else np.uint32).tobytes()


def _restored(vector: bytes) -> np.ndarray:
    return np.frombuffer(vector, np.uint8 if len(vector) == GROUPS else np.uint32)


def _rows(kind: int, x: np.ndarray, y, size=None, counts=None) -> pa.RecordBatch:
    n = len(x)
    sizes = np.zeros(n, np.int64) if size is None else size
    vectors = pa.nulls(n, pa.binary()) if counts is None else pa.array(counts, pa.binary())
    columns = [pa.array(np.full(n, kind, np.int8)), pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(sizes, pa.int64()), vectors]
    return pa.RecordBatch.from_arrays(columns, ["kind", "x", "y", "size", "counts"])


def _sign(batches: Iterator[pa.RecordBatch], words: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (PART, signature, key, set size) and (DOCUMENT, key, doc_id, set size, count vector).

    A common shingle that several sets of a batch share leaves the task once; the
    other sets are tied to its first one by an extra signature of the two, so one
    that very many documents share stays small in the shuffle.
    """
    for batch in _slices(batches):
        keys, sizes, counts, parts, owners, lengths, seen = [], [], [], [], [], [], set()
        for shingles in shingle_sets(batch.column(1).to_pylist(), words):
            key = set_key(shingles) if len(shingles) else None
            keys.append(key)
            sizes.append(len(shingles))
            counts.append(None if key is None else _stored(count_vector(shingles)))
            if key is not None and key not in seen:
                seen.add(key)
                parts.append(part_signatures(shingles, percent, common))
                owners.append(np.full(len(parts[-1]), key, np.int64))
                lengths.append(np.full(len(parts[-1]), len(shingles), np.int64))
        yield _rows(DOCUMENT, keys, batch.column(0), np.array(sizes, np.int64), counts)
        if parts:
            x, y = np.concatenate(parts), np.concatenate(owners)
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
            first, hubs = _edges_within(x, y)
            first |= x >= 0
            # In the order of documents again: neighbours with equal keys compress well.
            leaving = np.sort(order[first])
            yield _rows(PART, np.concatenate(parts)[leaving], np.concatenate(owners)[leaving], np.concatenate(lengths)[leaving])
            ties = np.unique(np.stack([hubs[~first], y[~first]], axis=1), axis=0)
            ties = ties[ties[:, 0] != ties[:, 1]]
            own = (scramble(scramble(ties[:, 0].astype(np.uint64)) + ties[:, 1].astype(np.uint64)) | _COMMON).view(np.int64)
            yield _rows(PART, np.r_[own, own], np.r_[ties[:, 0], ties[:, 1]])


def _pairs(parts: np.ndarray, keys: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (PART, key, other key, needed) of sets with equal parts; rows are sorted and groups whole.

    Common parts, and those of more than PAIRED sets, tie all their sets to the first one, which needs no more.
    """
    once = np.r_[True, (parts[1:] != parts[:-1]) | (keys[1:] != keys[:-1])][: len(parts)]
    parts, keys, sizes = parts[once], keys[once], sizes[once]
    first, hubs = _edges_within(parts, keys)
    starts = np.flatnonzero(first)
    together = (parts < 0) | np.repeat(np.diff(np.r_[starts, len(parts)]) > PAIRED, np.diff(np.r_[starts, len(parts)]))
    ties = np.unique(np.stack([keys, hubs], axis=1)[together & (keys != hubs)], axis=0)
    yield _rows(PART, ties[:, 0], ties[:, 1])
    parts, keys, sizes = parts[~together], keys[~together], sizes[~together]
    for step in range(1, PAIRED):
        at = np.flatnonzero(parts[step:] == parts[:-step])
        if not len(at):
            break
        a, b = sizes[at], sizes[at + step]
        fits = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
        at = at[fits]
        yield _rows(PART, keys[at], keys[at + step], _needed(a[fits], b[fits], percent))


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """From sorted rows, pair or tie the sets that share a part; pass documents on."""
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        n = int((batch.column(0).to_numpy() == PART).sum())
        if n:
            rows = np.concatenate([held, np.stack([batch.column(i).slice(0, n).to_numpy() for i in (1, 2, 3)])], axis=1)
            # The last group may go on in the next batch. Of a large one, some sets stand for all.
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            large = rows.shape[1] - last > 2 * PAIRED and len(np.unique(rows[1, last:])) > PAIRED
            yield from _pairs(*(rows if large else rows[:, :last]), percent)
            held = rows[:, last:]
            if large:
                held = held[:, np.unique(held[1], return_index=True)[1][: PAIRED + 1]]
        if n < batch.num_rows:
            yield batch.slice(n)
    yield from _pairs(*held, percent)


class CountTree:
    """R-tree over count vectors, packed by set size; a node keeps its largest counts."""

    def __init__(self, sizes: list[int], vectors: list[np.ndarray], percent: int):
        self.sizes = np.array(sizes)
        self.percent = percent
        self.levels = [np.array(vectors, np.int32)]
        self.least = [self.sizes]
        while len(self.levels[-1]) > FANOUT:
            cuts = np.arange(0, len(self.levels[-1]), FANOUT)
            self.levels.append(np.maximum.reduceat(self.levels[-1], cuts))
            self.least.append(np.minimum.reduceat(self.least[-1], cuts))

        self.groups = [np.arange(len(self.sizes)), *[np.full(len(level), -1) for level in self.levels[1:]]]

    def _allowed(self, i: int, nodes: np.ndarray, level: int = 0) -> np.ndarray:
        """The nodes whose bound on the overlap with set i reaches what a link needs."""
        bound = np.minimum(self.levels[level][nodes], self.levels[0][i]).sum(axis=1)
        # overlap / (a + b - overlap) >= p / 100
        return nodes[(100 + self.percent) * bound >= self.percent * (self.least[level][nodes] + self.sizes[i])]

    def recent(self, i: int) -> np.ndarray:
        """Candidates among the sets just before set i, where members of a large group soon meet."""
        return self._allowed(i, np.arange(max(0, i - 2 * FANOUT), i))

    def candidates(self, i: int) -> np.ndarray:
        """Earlier sets of other groups that may be linked with set i.

        Nodes that lie wholly in the group of set i are passed over.
        """
        own = self.groups[0][i]
        if i % FANOUT == 0:
            for level in range(1, len(self.groups)):
                below = self.groups[level - 1]
                cuts = np.arange(0, len(below), FANOUT)
                low = np.minimum.reduceat(below, cuts)
                self.groups[level] = np.where(low == np.maximum.reduceat(below, cuts), low, -1)
        nodes = np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            nodes = nodes[(nodes * FANOUT**level < i) & (self.groups[level][nodes] != own)]
            nodes = self._allowed(i, nodes, level)
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1])]
        return nodes


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group of each set, named by one of its members; ``sets`` are ordered by size.

    Links connect the sets of a group. A pair is compared only if no earlier
    link has joined its two sides.
    """
    tree = CountTree([len(s) for s in sets], [count_vector(s) for s in sets], percent)
    group = tree.groups[0]
    for i in range(1, len(sets)):
        for search in (tree.recent, tree.candidates):
            near = search(i)
            while len(near := near[group[near] != group[i]]):
                j, near = int(near[-1]), near[:-1]
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    group[group == group[i]] = group[j]
    return group


def possible_groups(sizes: list[int], vectors: list[np.ndarray], percent: int) -> np.ndarray:
    """Group of each set, connected by pairs whose count vectors allow a link; sets are ordered by size."""
    tree = CountTree(sizes, vectors, percent)
    group = tree.groups[0]
    for i in range(1, len(sizes)):
        for search in (tree.recent, tree.candidates):
            near = np.unique(group[search(i)])
            if len(near):
                group[np.isin(group, near)] = near[0]
                group[group == group[i]] = near[0]
    return group


def _families(table: pa.Table) -> Iterator[tuple[int, int]]:
    """First and last row of each family (and pair of tiles) of a sorted bucket."""
    groups = np.stack([table["family"].to_numpy(), table["tiles"].to_numpy()], axis=1)
    starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)])
    return zip(starts.tolist(), [*starts[1:].tolist(), len(groups)])


_ORDER = [("family", "ascending"), ("tiles", "ascending"), ("size", "ascending"), ("key", "ascending")]


def _ties(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _compare_vectors(table: pa.Table, percent: int) -> pa.Table:
    """Groups that may hold links within each family of one bucket, as ties to one member."""
    table, found = table.sort_by(_ORDER), []
    keys, sizes, vectors = table["key"].to_pylist(), table["size"].to_pylist(), table["counts"].to_pylist()
    for first, last in _families(table):
        groups = possible_groups(sizes[first:last], [_restored(v) for v in vectors[first:last]], percent)
        found += [(keys[first + i], keys[first + j]) for i, j in enumerate(groups.tolist()) if i != j]
    return _ties(found)


def _compare(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Groups within each family (and pair of tiles) of one bucket, as ties to one member.

    Rows that repeat a doc_id may bring another text than the one meant; its set
    has another key and is left out.
    """
    table, found = table.sort_by(_ORDER), []
    keys = table["key"].to_numpy()
    for first, last in _families(table):
        texts = table["text"].slice(first, last - first).to_pylist()
        meant = {key: shingles for key, shingles in zip(keys[first:last].tolist(), shingle_sets(texts, words)) if len(shingles) and set_key(shingles) == key}
        members = list(meant)
        found += [(members[i], members[j]) for i, j in enumerate(linked_groups(list(meant.values()), percent).tolist()) if i != j]
    return _ties(found)


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    Documents link when their sets of ``words``-word shingles share at least
    ``percent`` % of their union; component_id is the smallest doc_id that links
    reach. A text without words has no shingles and is linked with nothing.
    Equal sets are one from the start, however many documents have them. A row
    without doc_id belongs to the group of an equal set and links no others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    schema = "kind byte, x long, y long, size long, counts binary"
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts, words))
    signed = texts.mapInArrow(lambda batches: _sign(batches, words, percent, common.value), schema)
    met = reliable(signed.repartition("x").sortWithinPartitions("kind", "x", "y").mapInArrow(lambda batches: _meet(batches, percent), schema))
    members = met.where(F.col("kind") == DOCUMENT).select(F.col("x").alias("key"), F.col("y").alias("doc_id"), F.col("size").alias("n_shingles"), "counts")
    pairs = met.where(F.col("kind") == PART).groupBy(F.col("x").alias("a"), F.col("y").alias("b")).agg(F.count(F.lit(1)).alias("shared"), F.min("size").alias("needed"))
    families = connected_components(pairs.where("shared >= needed").select("a", "b"))

    chosen = members.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("counts").alias("counts"))
    chosen = reliable(chosen.join(families, F.col("key") == F.col("node")).select("key", "doc_id", "size", "counts", F.col("component").alias("family")))
    narrowed = connected_components(
        _dealt(chosen, F.lit(1), TILE_VECTORS).select("bucket", "family", "tiles", "size", "key", "counts").groupBy("bucket").applyInArrow(lambda table: _compare_vectors(table, percent), "a long, b long")
    )
    chosen = reliable(chosen.select("key", "doc_id", "size").join(narrowed, F.col("key") == F.col("node")).select("key", "doc_id", "size", F.col("component").alias("family")))
    links = _verified_links(texts, chosen, words, percent)

    groups = connected_components(links)
    named = members.join(groups, F.col("key") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "key").alias("_group"))
    least = named.where("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("_group", "_g")
    return named.join(least, F.col("_group") == F.col("_g"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest doc_id.

    Repeated rows of that document become one. A row without doc_id stays unless its
    text is in the group of another document; an empty table stays empty.
    """
    groups = jaccard_groups(docs, words, percent).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"), F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("_kept"))
    # Most documents are their group's only one and go on without a shuffle.
    marked = reliable(groups.where("_rows > 1 OR NOT _kept").select(F.xxhash64("doc_id").alias("_id"), "_kept"))
    unique, others = split_by_ids(docs, marked.select("_id"))
    rows = others.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_text"), F.xxhash64("doc_id").alias("_doc"))
    kept = rows.join(marked, F.col("_doc") == F.col("_id"), "left").where("coalesce(_kept, true)").dropDuplicates(["_doc", "_text"])
    return unique.unionByName(kept.select("_row.*"))


def _dealt(chosen: DataFrame, weight, tile_weight: int) -> DataFrame:
    """``chosen`` with a bucket, and the pair of tiles within its family, for each row and comparison.

    Small families share a bucket of about one tile. A family of several tiles
    is compared tile by tile, each pair of tiles in a task of its own.
    """
    weights = chosen.groupBy("family").agg(F.ceil(F.sum(weight) / tile_weight).alias("n"))
    buckets = (chosen.agg(F.sum(weight)).first()[0] or 0) // tile_weight + 1
    tile = F.pmod(F.xxhash64("key"), F.col("n"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    dealt = chosen.join(weights, "family").withColumn("_tile", tile).withColumn("_other", other)
    pair = F.least("_tile", "_other") * F.col("n") + F.greatest("_tile", "_other")
    bucket = F.when(F.col("n") == 1, F.pmod(F.xxhash64("family"), F.lit(buckets))).otherwise(F.xxhash64("family", "tiles"))
    return dealt.withColumn("tiles", pair).withColumn("bucket", bucket)


def _verified_links(texts: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare one document per distinct set within each family."""
    dealt = _dealt(chosen, F.col("size"), TILE_SHINGLES).select(F.col("doc_id").alias("_doc"), "key", "size", "family", "tiles", "bucket")
    possible = split_by_ids(texts, chosen.select(F.xxhash64("doc_id").alias("_id")))[1]
    rows = possible.join(dealt, F.col("doc_id") == F.col("_doc")).select("bucket", "family", "tiles", "size", "key", "text")
    return rows.groupBy("bucket").applyInArrow(lambda table: _compare(table, words, percent), "a long, b long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of a data folder that share nine tenths of their three-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
