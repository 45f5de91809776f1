import hashlib
import random
from collections import defaultdict

import numpy as np

from staylens.llm import prefixtree
from staylens.llm.prefixtree import DoubleArray, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """Nodes of {conv_id: [(role, text), ...]}, each found by looking at all conversations."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    childless = {n for n in members if len(below[n]) == 1}
    rows = set()
    for n, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(n))
        rows.add((min(convs), len(n), min(members[n[:-1]]) if n else None, len(convs),
                  sum(len(m) == len(n) + 1 for m in below[n]), sum(m in childless for m in below[n]),
                  sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_double_array_finds_every_node():
    rng = random.Random(3)
    paths = sorted({tuple(rng.randrange(40) for _ in range(rng.randint(0, 6))) for _ in range(500)} | {(1,) * 300})
    tree = DoubleArray(np.array([x for p in paths for x in p]), np.array([len(p) for p in paths]))
    nodes = {}
    for depth, (active, slots) in enumerate(tree.walk(), 1):
        for k, slot in zip(active, slots, strict=True):
            assert nodes.setdefault(int(slot), paths[k][:depth]) == paths[k][:depth]
    assert len(nodes) == len({p[:d] for p in paths for d in range(1, len(p) + 1)})


def test_tree_matches_brute_force(spark, monkeypatch):
    """Made-up turns; shards of a few paths, so that most nodes lie in several of them."""
    monkeypatch.setattr(prefixtree, "SLICE", 12)
    rng = random.Random(5)
    conversations = {-7: [], 3: [], 4999: [("user", "ü")] * 40}
    for c in rng.sample(range(9000), 160):
        conversations[c] = [(rng.choice(["user", "tool"]), rng.choice(["", "a", "bé", "c" * 30]))
                            for _ in range(rng.randint(1, 5))]
    for c in range(9000, 9400):
        conversations[c] = [("user", "hello"), ("tool", "hi")]
    rows = [(c, k or None, r if r != "tool" else None, t or None, "x") for c, turns in conversations.items()
            for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    expected = brute_force({c: [("" if r == "tool" else r, t) for r, t in turns] for c, turns in conversations.items()})
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    found = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    only = prefix_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]
