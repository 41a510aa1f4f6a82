import numpy as np
import pytest

from basketlens.llm.near_vectors import near_duplicate_vectors
from basketlens.llm.small_world import SmallWorld


def _expected(rows, least=0.95):
    """Links by comparing all pairs, groups by spreading the smallest id."""
    good = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = [np.array(v) / np.linalg.norm(v) if good(v) else None for _, v in rows]
    linked = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= least
    near = [[j for j, b in enumerate(unit) if j != i and linked(a, b)] for i, a in enumerate(unit)]
    group = [vec_id for vec_id, _ in rows]
    for _ in rows:
        group = [min([group[i], *[group[j] for j in near[i]]]) for i in range(len(rows))]
    return sorted((vec_id, len(near[i]), group[i], vec_id == group[i]) for i, (vec_id, _) in enumerate(rows))


def _vectors(n, dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 5, dims))
    return (centres[rng.integers(0, len(centres), n)] + rng.normal(scale=0.12, size=(n, dims))).round(3)


def test_groups_equal_all_pairs(spark):
    vectors = _vectors(400, 12, 3).tolist()
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [3.0, 4.0], [0.3, 0.4]]
    rows = list(enumerate(vectors + vectors[:30] + [vectors[0]] * 20 + odd, 5))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS links", "3 AS shard")
    result = near_duplicate_vectors(table)
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, result.collect())) == _expected(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("crowd", [0, 1_500])
def test_graph_finds_almost_all_near_vectors(crowd):
    vectors = _vectors(4_000, 32, 7)
    vectors[:crowd] = vectors[0] + np.random.default_rng(1).normal(scale=0.05, size=(crowd, 32))
    vectors = np.random.default_rng(2).permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = SmallWorld(vectors)
    found = graph.within(vectors, 0.95, graph.audited_beam(0.95))
    truth = vectors @ vectors.T >= 0.95
    assert all(truth[i, near].all() for i, near in enumerate(found))
    assert sum(map(len, found)) >= 0.99 * truth.sum()
