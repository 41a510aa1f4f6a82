import random
import re
from collections import Counter, defaultdict

import numpy as np

from basketlens.llm import collocations as operator
from basketlens.llm.collocations import SLOT_BITS, Phrases, _slots, collocations, frequent_phrases


def _expected(rows, least, best):
    """Counts every phrase of every piece in plain Python."""
    total, count = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in count.items():
        candidates = [p for p, a in f.items() if a >= least and len(p) > 1]
        inside = {q[i:j] for q in candidates for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and f[q] >= f[q[i:j]]}
        found = []
        for p in set(candidates) - inside:
            score, _, l, r = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(result)


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(5)
    vocabulary = [*"abcdefghijklmnop", "Straße", "ÉTÉ", "été", "Mug"]
    word = lambda: vocabulary[min(int(rng.expovariate(0.25)), len(vocabulary) - 1)]
    text = lambda: "".join(word() + rng.choice([" ", " ", " ", "  ", "\t", " ", ", ", ".\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(600)]
    rows += [("en", "one rare phrase of six words, again"), ("en", "A b C\rd")] * 30 + [("en", None), ("fr", ""), ("fr", " .,"), ("xx", "alone")]
    table = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS shard", "2 AS n", "'x' AS key")
    found = collocations(table, least=20, best=50, shards=3)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    result = sorted(map(tuple, found.collect()))
    assert result == _expected(rows, 20, 50) and len(result) > 100


def test_long_text_and_empty_table(spark):
    rows = [("en", "so it goes on and on. " * 300_000)]
    found = collocations(spark.createDataFrame(rows, "lang string, text string"), shards=1)
    assert [(r.phrase, r.a) for r in found.collect()] == [("so it goes on and", 300_000), ("it goes on and on", 300_000)]
    assert collocations(spark.createDataFrame([], "lang string, text string"), shards=2).count() == 0


def test_a_phrase_in_many_texts_is_spelled_a_few_times(spark, monkeypatch):
    spell, made = operator._spell, spark.sparkContext.accumulator(0)

    def counted(*args):
        for batch in spell(*args):
            made.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(operator, "_spell", counted)
    texts = spark.range(0, 12, 1, 1).selectExpr("'en' AS lang", "repeat('so it goes on and on. ', 50000) AS text")
    found = collocations(texts, shards=1)
    assert [(r.phrase, r.a) for r in found.collect()] == [("so it goes on and", 600_000), ("it goes on and on", 600_000)]
    phrases = 5 + 4 + 3 + 2
    assert phrases <= made.value <= 3 * phrases


def _sharing_a_slot():
    """A word, and another one whose repetition "w w" has the same slot as the first word."""
    names = [f"w{i}" for i in range(20_000)]
    slots = np.zeros(1 << SLOT_BITS, np.uint8)
    found = Phrases("en", ("\n" + ".".join(f"{w} {w}" for w in names) + "\n").encode(), slots, longest=2)
    _, single, double = np.intersect1d(_slots(found.keys[0][::2]), _slots(found.keys[1][::2]), return_indices=True)
    return next((names[i], names[j]) for i, j in zip(single, double) if i != j)


def test_phrases_around_one_that_shares_a_slot_are_counted_whole(spark):
    early, late = _sharing_a_slot()
    rows = [("en", f"{early}. " * 20, 0), ("en", f"{late} {late} {late} {late}. " * 10, 1)]
    counts = frequent_phrases(spark.createDataFrame(rows, "lang string, text string, shard int"), least=10, shards=2)
    found = {r.words: r.n for r in counts.where("words > 1").collect()}
    assert found == {2: 30, 3: 20, 4: 10}
