"""The prefix trie against a plain version that builds every prefix as a tuple."""

import hashlib
import random
from collections import defaultdict

import pytest

from radtrack.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(rows, ids=()):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    convs = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        if conv_id is not None:
            convs[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[n] for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = len(below), sum(b[1] for b in below) or 1, own + sum(b[2] for b in below)
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if len(convs[c]) == len(node))))
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), *totals[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n in members)


def found(spark, rows, ids=None, **how):
    table = spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA).repartition(3)
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, trie.prefix_trie(spark, table, more, **how).collect()), key=lambda r: r[:2])


# The conversations in these tests are made up.
def test_random_conversations_with_shared_openings(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "b", "é" * 40])) for c in range(300)
            for t in range(rng.choice([1, 2, 3, 7]))]
    rows += [(1000 + c, t, "user", "the same") for c in range(200) for t in range(4)]  # a third of all are copies
    rows += [(5000, t, "user", str(t)) for t in range(500)]
    expected = plain(rows, [7000, -3])
    assert found(spark, rows, [7000, -3, 5, 5]) == expected
    assert found(spark, rows, [7000, -3], queue_rows=3) == expected  # most messages go through files


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", ""), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 0, "user", "no id"),
            (3, None, "", ""), (4, 1, "user", "long " * 100_000), (6, 1, "user", "long " * 100_000)]
    assert found(spark, rows) == plain(rows)


def test_empty_tables(spark):
    assert found(spark, []) == [] and found(spark, [], []) == []
    assert found(spark, [], [4, 9]) == plain([], [4, 9])


@pytest.mark.parametrize("limit", [1, 2, 100])
def test_queue_returns_everything_in_order(limit):
    rng, queue, out = random.Random(1), trie.SpillingQueue(limit), []
    items = [(rng.randrange(50), k) for k in range(500)]
    for item in items[:300]:
        queue.push(item)
    for _ in range(100):
        out.append(queue.pop())
    assert out == sorted(items[:300])[:100]
    for item in items[300:]:
        queue.push(item)
    rest = []
    while queue.least() is not None:
        rest.append(queue.pop())
    assert rest == sorted(sorted(items[:300])[100:] + items[300:])
