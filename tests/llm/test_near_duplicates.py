"""Near duplicates against all pairs of plain Python sets."""

import random

import pytest
from pyspark.sql import functions as F

from basketlens.llm import jaccard
from basketlens.llm.components import connected_components
from basketlens.llm.jaccard import distinct_documents, jaccard_groups, part_signatures


def _set(text, words):
    tokens = (text or "").lower().split()
    return {tuple(tokens[k : k + words]) for k in range(max(1, len(tokens) - words + 1))} if tokens else set()


def _expected(rows, words, percent):
    sets = [_set(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


def _texts():
    """Made-up texts: families of copies with a few changed words, and odd ones."""
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(5000)}"
    rows = [None, "", "One", "one", "a b", "A  b\t", "a b c", " "]
    for _ in range(12):
        base = [word() for _ in range(draw.randrange(8, 400))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 30)):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    return list(enumerate(rows, 10))


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, 1_000_000), (5, 80, 1_000)])
def test_groups_equal_all_pairs(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("x"))
    found = jaccard_groups(docs.repartition(3), words, percent).collect()
    assert sorted(map(tuple, found)) == _expected(rows, words, percent)


def test_linked_sets_share_a_signature():
    import numpy as np

    draw = np.random.default_rng(4)
    for size in (*range(1, 60), 500, 3000):
        for percent in (80, 90):
            base = np.unique(draw.integers(0, 2**63, size, np.uint64))
            most = len(base) * (100 - percent) // 100
            part = np.sort(draw.permutation(base)[most:])
            a, b = part_signatures(base, percent), part_signatures(part, percent)
            assert most == 0 or len(np.intersect1d(a, b))


def test_linked_sets_share_as_many_signatures_as_needed():
    import numpy as np

    draw = np.random.default_rng(5)
    for size in (*range(1, 60), 500, 3000):
        for percent in (80, 90):
            both = np.unique(draw.integers(0, 2**63, size, np.uint64))
            apart = size * (100 - percent) // percent
            left, right = (np.unique(np.r_[both, draw.integers(0, 2**63, n, np.uint64)]) for n in (apart // 3, apart - apart // 3))
            shared = np.intersect1d(part_signatures(left, percent), part_signatures(right, percent))
            assert len(shared) >= jaccard._needed(np.array([len(left)]), np.array([len(right)]), percent)[0]


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    candidates = []
    monkeypatch.setattr(jaccard, "connected_components", lambda edges: candidates.append(edges.count()) or connected_components(edges))
    passage = " ".join(f"p{k}" for k in range(40))
    rows = [(i, " ".join([passage, *(f"w{i}x{k}" for k in range(60))])) for i in range(300)]
    groups = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.component_id for r in groups) and len(groups) == 300
    assert candidates[0] == 0


@pytest.mark.parametrize("paired", [2, 5, 256])
@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_sets_that_share_a_part_meet_across_batches(monkeypatch, paired, rows):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(jaccard, "PAIRED", paired)
    groups = {-3: range(10, 50), 4: range(100, 140), 5: range(200, 203), 9: range(300, 301), 11: range(400, 430)}
    table = [(part, key) for part, keys in groups.items() for key in keys for _ in range(2)]
    parts, keys = (np.array(column) for column in zip(*table))
    batch = jaccard._rows(jaccard.PART, parts, keys, np.full(len(parts), 20))
    batches = (batch.slice(start, rows) for start in range(0, len(parts), rows))
    met = pa.Table.from_batches(jaccard._meet(batches, 80))
    reached = {}
    for a, b in zip(met["x"].to_pylist(), met["y"].to_pylist()):
        one, other = reached.get(a, {a}), reached.get(b, {b})
        reached |= dict.fromkeys(one | other, one | other)
    assert {frozenset(g) for g in reached.values()} == {frozenset(keys) for keys in groups.values() if len(keys) > 1}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c"), (1, "A b c"), (1, "A b c"), (7, None), (8, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in distinct_documents(docs).collect()) == [1, 7, 8]
    assert distinct_documents(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_stay_apart(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    alone = jaccard_groups(spark.createDataFrame([(5, one), (5, two), (4, one + " x"), (6, two + " y"), (None, one + " z"), (None, None)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in alone.collect() if r.doc_id) == [(4, 4), (5, 4), (5, 5), (6, 5)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}
