import random
import re
from hashlib import sha256

import numpy as np
import pytest

from basketlens.llm import conversations
from basketlens.llm.conversations import repaired_conversations


def _cheapest(rows):
    """The repair of (role, text, must go, truncated) rows by trying every edit in every state, forwards."""
    fits = lambda roles: re.fullmatch("(s?(ua)*)?|s?(ua)*u|s", roles) is not None
    # By the last role: the least (cost, audit) and the rows so far.
    best = {"": (0, "", ())}

    def add(to, key, value):
        if key not in to or value[:2] < to[key][:2]:
            to[key] = value

    def inserted(states):
        result = dict(states)
        for _ in range(3):
            for last, (cost, audit, out) in list(result.items()):
                role = "assistant" if last == "u" else "user"
                add(result, role[0], (cost + 3, audit + "I", (*out, (role, ""))))
        return result

    for role, text, must_go, truncated in rows:
        after = {}
        for last, (cost, audit, out) in inserted(best).items():
            add(after, last, (cost + 4, audit + "D", out))
            if not must_go:
                fitting = "assistant" if last == "u" else "user"
                add(after, fitting[0], (cost + 3 + 3 * truncated, audit + "R", (*out, (fitting, text))))
                if role[:1] in ("s", "u", "a") and fits({"": "", "s": "s", "u": "u", "a": "ua"}[last] + role[0]):
                    add(after, role[0], (cost + 3 * truncated, audit + "K", (*out, (role, text))))
        best = after
    return min(state[:3] for last, state in inserted(best).items() if last in ("", "a"))


def _expected(rows):
    """``rows`` (turn, role, text) of one conversation in order."""
    seen, marked, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 0 if not solid else 1 if (role, text) in seen else 2 if solid[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        marked.append((role, text, fault in (0, 1), fault == 2))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit, out = _cheapest(marked)
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *faults, illegal, cost, audit, sha256(text.encode()).hexdigest())


# Made-up chat turns, deliberately out of order, for the tests.
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", ""]
TEXTS = ["Hi.", "Why?", "Because", "So it is!\n", " \t", "", "No…", "Ja. ", "Über.", "x"]


@pytest.mark.parametrize("batch", [7, 10_000])
def test_repairs_equal_trying_every_edit(spark, batch):
    rng = random.Random(4)
    talks = {conv_id: [] for conv_id in range(300)}
    for conv_id, rows in talks.items():
        turn = None if conv_id % 3 == 0 else 0
        for i in range(rng.choice([1, 2, 5, 9])):
            rows.append((turn, rng.choice(ROLES), rng.choice(TEXTS) + (str(i) if rng.random() < 0.3 else "")))
            turn = (turn or 0) + rng.choice([1, 1, 1, 3])
    talks[None] = [(i, ROLES[i % 3], f"{i % 40}.") for i in range(500)]
    rows = [(conv_id, *row) for conv_id, conversation in talks.items() for row in conversation]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "2 AS id")
        found = {row.conv_id: tuple(row)[1:] for row in repaired_conversations(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {conv_id: _expected(conversation) for conv_id, conversation in talks.items()}


def test_chunks_settle_to_the_costs_of_the_whole():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 12, 3_000).astype(np.uint8).tobytes()
    whole = conversations._costs_at(rows, conversations._END)
    for cut in range(500, 3_000, 500):
        part = rows[cut - 500 : cut]
        guess = conversations._costs_at(part, conversations._END)[0]
        assert conversations._solved_again(part, conversations._END, guess, whole[cut]) == whole[cut - 500]


def test_nulls_repeats_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, None, None, None), (2, 5, "user", "Hi."), (2, 5, "user", "Hi.")]
    found = {row.conv_id: row for row in repaired_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (0, 2, 0, "DD")
    assert found[1].repaired_sha256 == sha256(b"").hexdigest()
    assert (found[2].duplicate, found[2].illegal, found[2].cost) == (1, 1, 7) and found[2].audit == "KDI"
    assert repaired_conversations(spark.createDataFrame([], schema)).count() == 0
