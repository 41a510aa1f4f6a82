"""Source mix, quality rules, personal data and quality model."""

import collections
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm.mixing import mix_sources, mixed_documents, source_targets
from basketlens.llm.pii import all_spans, plain_spans, redact, redact_documents, written
from basketlens.llm.quality_model import score_quality
from basketlens.llm.quality_rules import clean_documents, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 40, None: 150}
    totals = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, _docs long")
    found = {r.source: r.target for r in source_targets(totals).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if share * weight[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    target |= {s: share * weight[s] for s in open_sources}
    assert found == pytest.approx(target)


def test_mix_meets_targets_and_repeats_documents(spark):
    draw = random.Random(5)
    rows = [(k, "w " * draw.randrange(1, 30), f"s{k % 3}" if k % 7 else None) for k in range(6000)] + [(9000, None, "s0")]
    docs = _docs(spark, rows).withColumn("size", F.lit("x"))
    mix = mix_sources(docs).collect()
    taken = collections.Counter()
    for r in mix:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    for r in mix:
        assert abs(taken[r.source] - r.target) <= 15
    order = lambda rows: sorted(map(str, rows))
    assert order(mix) == order(mix_sources(docs.repartition(5)).collect())
    copies = collections.Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert copies == {r.doc_id: r.copies for r in mix if r.copies}
    assert mix_sources(docs.limit(0)).count() == 0


def test_rule_statistics_equal_plain_counts(spark):
    draw = random.Random(6)
    texts = [None, "", " \n ", "a", "a b c", "a b c a b c", "x " * 60, "#a $b\n#a $b\n<|>"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "d\t", "&"]) for _ in range(n)) for n in range(1, 80)]
    docs = _docs(spark, [(k, t, "s") for k, t in enumerate(texts)])
    for r in judge_documents(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_boilerplate_goes_but_its_first_document_stays(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    own = lambda k: " ".join(f"w{k}x{j}" for j in range(60)).translate(letters)
    shared = " ".join(f"b{j}" for j in range(55))
    rows = [(k, f"{shared}\n{own(k)}", "s") for k in range(30)] + [(100 + k, f"{shared}\nq{k}", "s") for k in range(5)]
    kept = {r.doc_id: r.text for r in clean_documents(_docs(spark, rows)).collect()}
    assert kept == {k: own(k) if k else rows[0][1] for k in range(30)}


def test_boilerplate_does_not_depend_on_the_size_of_its_source(spark):
    rows = [(k, f"a line in many texts\nw{k}".translate(str.maketrans("0123456789", "abcdefghij")), "s") for k in range(20)]
    others = spark.range(100, 25_100).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"), F.lit("s").alias("source"))
    judged = judge_documents(_docs(spark, rows).union(others)).where("doc_id < 20").collect()
    assert {r.doc_id: r.words_removed for r in judged} == {k: 5 if k else 0 for k in range(20)}


def test_near_copies_become_one_document_and_boilerplate_goes(spark):
    """Made-up copies of a text: each has one other word in four of its ten lines."""
    letters = str.maketrans("0123456789", "abcdefghij")
    draw = random.Random(11)
    lines = [[f"l{i}x{j}" for j in range(20)] for i in range(10)]

    def copy(k):
        edited = {i: draw.randrange(20) for i in draw.sample(range(10), 4 if k else 0)}
        return "\n".join(" ".join(f"e{k}y{i}" if edited.get(i) == j else w for j, w in enumerate(line)) for i, line in enumerate(lines)).translate(letters)

    own = lambda k: " ".join(f"w{k}x{j}" for j in range(60)).translate(letters)
    rows = [(k, copy(k), "s") for k in range(60)] + [(100 + k, f"{own(k)}\nall rights reserved", "s") for k in range(25)]
    docs = _docs(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: rows[0][1], 100: rows[60][1]} | {100 + k: own(k) for k in range(1, 25)}


def test_plain_spans_equal_the_stated_patterns():
    """Random strings of digits, separators and signs, made up to provoke odd matches."""
    luhn = lambda s: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(s))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    draw = random.Random(7)
    for k in range(20_000):
        text = "".join(draw.choices("a1234 .-+@(_é" if k % 2 else "0123456789 -+.", k=draw.randrange(45)))
        spans = sorted((m.start(), i, f"{name}:{m.start()}:{m.end()}") for i, (name, form, valid) in enumerate(forms) for m in re.finditer(form, text) if valid(m[0]))
        assert written(plain_spans(text)) == ",".join(s for _, _, s in spans)


@pytest.mark.parametrize(
    ("text", "clean"),
    [  # Made-up addresses and numbers.
        ("mail jo.doe (at) example [dot] com now", "mail [EMAIL] now"),
        ("jane at mail dot example dot com", "[EMAIL]"),
        ("call plus one two two four five five five seven zero five eight ok", "call [PHONE] ok"),
        ("ｊoe@exаmple.com", "[EMAIL]"),
        ("call plus 44 20 7946 0958 now", "call [PHONE] now"),
        ("plus one two one two one two one two one two", "[PHONE]"),
        ("ping 192 dot 168 dot 0 dot 1 now", "ping [IP] now"),
        ("ping 192 dot 168 dot 0 dot 256 now", "ping 192 dot 168 dot 0 dot 256 now"),
        ("one nine two dot one six eight dot zero dot one", "[IP]"),
        ("anna at firma dot pl", "[EMAIL]"),
        ("look at the dot in it, 2 plus 2 is 3 point 5", "look at the dot in it, 2 plus 2 is 3 point 5"),
        ("look at example.com, at the dot on it", "look at example.com, at the dot on it"),
        ("+1 (269) 555-3296 4111111111111111", "[PHONE] [CARD]"),
    ],
)
def test_disguised_data_is_found_in_place(text, clean):
    assert redact(text, all_spans(text)[1]) == clean


@pytest.mark.parametrize(
    ("text", "clean", "spans"),
    [  # Made-up addresses and numbers, disguised in part.
        ("to j\u043ehn@example.com now", "to [EMAIL] now", "email:3:19,email:5:19"),
        ("john@mail.example [dot] com", "[EMAIL]", "email:0:17,email:0:27"),
        ("+1 269 555 32 nine six one two ok", "[PHONE] ok", "phone:0:13,phone:0:30"),
    ],
)
def test_partly_disguised_data_is_found_whole(text, clean, spans):
    found = all_spans(text)[1]
    assert (redact(text, found), written(found)) == (clean, spans)


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([("x", 1, "a@b.cd", 6), ("y", None, None, None)], "spans string, doc_id long, text string, n_chars long")
    assert [tuple(r) for r in redact_documents(docs).collect()] == [("x", 1, "[EMAIL]", 7), ("y", None, None, None)]


def test_quality_model_separates_held_out_texts(spark):
    draw = random.Random(8)
    good = lambda: " ".join("".join(draw.choices("etaoinshr", k=draw.randrange(2, 9))) for _ in range(80)) + "."
    bad = lambda: " ".join(draw.choices(["BUY!!", "NOW***", "$$$"], k=draw.randrange(20, 90)))
    rows = [(k, good() if k % 3 else bad(), "s") for k in range(400)] + [(400, None, "s"), (401, "", "s")]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)], "doc_id long, quality int")
    scores = dict(score_quality(_docs(spark, rows), labels, F.col("doc_id") < 200).collect())
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.3) == (k % 3 > 0) for k in range(200, 400)) >= 195
    assert score_quality(_docs(spark, rows[:3]), labels.limit(0), F.lit(True)).count() == 3


@pytest.mark.parametrize("part", ["a dot ", "+44 20 7946 0958, ", "look at a dot com ", "      "])
def test_long_texts_take_time_in_proportion(part):
    def seconds(n):
        runs = []
        for _ in range(3):
            start = time.process_time()
            all_spans(part * n)
            runs.append(time.process_time() - start)
        return min(runs)

    assert seconds(16_000) < 0.02 + 6 * seconds(4_000)
