"""Groups of embeddings that point almost the same way.

Distinct vectors are dealt into shards of bounded size, each of which gets a
navigable small-world graph. Every vector then queries every shard, in blocks.
What the search finds is verified by the cosine in double precision, and linked
vectors form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.small_world import CHUNK, SmallWorld
from basketlens.plans.materialize import reliable
from basketlens.session import ship_package
from basketlens.sources.tables import read_table

#: Vectors of a shard, and of a block of queries.
SHARD = 16_384
#: The graph works with 32-bit floats; what comes this close to the limit is verified too.
MARGIN = 1e-5

_GRAPH = "dims int, shard int, nodes array<long>, copies array<long>, vectors array<double>, layers array<int>, links array<int>, beam int"
_FOUND = "a long, b long, links long"


def _unit_rows(column: pa.ChunkedArray, n: int) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, first by their largest component so that no square overflows."""
    vectors = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _build(table: pa.Table, least: float) -> pa.Table:
    """One row: the graph of a shard, with the beam that passed its audit."""
    table = table.sort_by("node").take(np.random.default_rng(0).permutation(table.num_rows))
    vectors = _unit_rows(table["embedding"], table.num_rows)
    graph = SmallWorld(vectors)
    row = {
        "dims": table["dims"][0].as_py(),
        "shard": table["shard"][0].as_py(),
        "nodes": table["node"].to_numpy(),
        "copies": table["copies"].to_numpy(),
        "vectors": vectors.ravel(),
        "layers": np.array([len(layer) for layer in graph.links], np.int32),
        "links": np.concatenate([layer.ravel() for layer in graph.links]).astype(np.int32),
        "beam": graph.audited_beam(least),
    }
    types = [pa.int32(), pa.int32(), *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())], pa.int32()]
    return pa.Table.from_arrays([pa.array([row[name]], t) for name, t in zip(row, types)], list(row))


def _links_of_block(queries: pa.Table, shard: pa.Table, least: float) -> pa.Table:
    """Links between a block of queries and a shard: how many each query has, and ties that connect the same vectors.

    Linked vectors of a block share a label, the place of one vector in the
    shard. So there are at most as many ties as vectors, however many links.
    """
    ties: list[tuple[int, int, int]] = []
    if queries.num_rows and shard.num_rows:
        row = {name: shard[name].combine_chunks() for name in shard.column_names}
        nodes, copies, layers, flat = (row[name].flatten().to_numpy() for name in ("nodes", "copies", "layers", "links"))
        vectors = row["vectors"].flatten().to_numpy().reshape(len(nodes), -1)
        cuts = np.cumsum(layers)[:-1]
        graph = SmallWorld(vectors, np.split(flat.reshape(layers.sum(), -1), cuts))
        own, ids = _unit_rows(queries["embedding"], queries.num_rows), queries["node"].to_numpy()
        label, places = np.arange(len(nodes)), []
        for start in range(0, len(ids), CHUNK):
            found = graph.within(own[start : start + CHUNK].astype(np.float32), least - MARGIN, row["beam"][0].as_py())
            for q, near in enumerate(found, start):
                near = near[nodes[near] != ids[q]]
                near = near[(vectors[near] * own[q]).sum(axis=1) >= least]
                if len(near):
                    groups = label[near]
                    if (groups != groups[0]).any():
                        label[np.isin(label, groups)] = groups.min()
                    places.append((q, near[0], copies[near].sum()))
        ties = [(ids[q], nodes[label[near]], n) for q, near, n in places]
        moved = np.flatnonzero(label != np.arange(len(label)))
        ties += [(a, b, 0) for a, b in zip(nodes[moved], nodes[label[moved]])]
    columns = zip(*ties) if ties else ([], [], [])
    return pa.Table.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["a", "b", "links"])


def _usable(embedding) -> F.Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of ``embeddings`` (vec_id, embedding).

    Vectors link when their cosine is at least ``least``; component_id is the
    smallest vec_id that links reach, and ``kept`` marks its row. Equal vectors
    are one node of the search, and each counts as a link of the others. A vector
    that is null, empty, zero or not finite links with nothing, and vectors only
    link with others of their length. Rows that repeat a vec_id are vectors of
    their own. Other columns are ignored; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select("vec_id", F.when(_usable("embedding"), F.col("embedding").cast("array<double>")).alias("embedding"))
    rows = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    members = rows.select("vec_id", "node")
    distinct = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"))
    distinct = reliable(distinct.withColumn("dims", F.size("embedding")))

    n = max(1, -(-distinct.count() // SHARD))
    dealt = distinct.withColumn("shard", F.pmod("node", F.lit(n)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    graphs = reliable(dealt.groupBy("dims", "shard").applyInArrow(lambda table: _build(table, least), _GRAPH))
    queries = dealt.select("node", "embedding", "dims", F.col("shard").alias("block")).withColumn("shard", every)
    shards = graphs.withColumn("block", every)
    keys = ("dims", "shard", "block")
    found = reliable(queries.groupBy(*keys).cogroup(shards.groupBy(*keys)).applyInArrow(lambda a, b: _links_of_block(a, b, least), _FOUND))

    groups = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "_a")
    named = members.join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").withColumn("_group", F.coalesce("component", "node"))
    nodes = distinct.select(F.col("node").alias("_n"), "copies").join(links, F.col("_n") == F.col("_a"), "left")
    nodes = nodes.select("_n", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least_ids = named.where("_group IS NOT NULL").groupBy("_group").agg(F.min("vec_id").alias("component_id")).withColumnRenamed("_group", "_g")
    result = named.join(nodes, F.col("node") == F.col("_n"), "left").join(least_ids, F.col("_group") == F.col("_g"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of a data folder whose cosine is 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
