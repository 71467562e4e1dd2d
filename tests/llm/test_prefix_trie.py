"""Prefix tries against plain dictionaries, on conversations made up here."""

import hashlib
import random
import re

import pytest

from centrum.llm import prefix_trie as pt


def plain_trie(conversations):
    """{(conv_id, depth): (parent, n, children, leaves, saved, digest)} of {id: [(role, text), ..]}."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(c) for c in children.get(node, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)

    rows = []
    for node, ids in members.items():
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children.get(node, [])), *totals(node), digest))
    return sorted(rows, key=str)


def made_up(n, seed):
    rng = random.Random(seed)
    talks = {i: [(rng.choice("ua"), rng.choice(["", "x", "y y", "a\tb  c", "é"])) for _ in range(rng.randrange(7))] for i in range(n)}
    return talks | {n + i: [("u", "hello all"), ("a", f"hi {i}")] for i in range(n)}


@pytest.mark.parametrize(("shard", "queue"), [(100_000, 1_000_000), (3, 2), (1, 1)])
def test_equals_plain_dictionaries(spark, shard, queue):
    talks = made_up(120, shard)
    rows = [(c, t, *said, "other") for c, turns in talks.items() for t, said in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = pt.build(turns, ids, shard=shard, queue=queue).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(talks)


def test_nulls_repeats_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, "a"), (1, 0, "u", None), (2, 0, "", "a"), (2, 5, "u", ""), (2, 5, "u", ""), (None, 1, "u", "lost")]
    got = pt.build(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", ""), ("u", "")]})
    assert pt.build(spark.createDataFrame([], schema)).count() == 0


def test_queue_hands_over_everything_in_order():
    rng = random.Random(2)
    sent = [(rng.randrange(50), i) for i in range(5000)]
    queue = pt.Messages(limit=40)
    for m in sent:
        queue.send(m)
    assert len(queue.heap) <= 40
    assert sorted(m for k in range(50) for m in queue.receive((k,))) == sorted(sent)
