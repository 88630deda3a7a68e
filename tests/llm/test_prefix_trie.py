"""The prefix trie and its subtree totals against plain recursion, on made-up turns and trees."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from quarry.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def _plain_trie(rows, ids):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, below = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv in {*turns, *ids}:
        said = tuple(t[2:] for t in sorted(turns[conv], key=lambda t: t[:2]))
        ends[said].append(conv)
        for d in range(len(said) + 1):
            members[said[:d]].add(conv)
            if d:
                below[said[:d - 1]].add(said[:d])
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * words
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                 leaves[node], saved[node], digest))
    return out


@pytest.mark.parametrize("chunk", [4096, 3])
def test_trie_of_made_up_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "_CHUNK", chunk)
    monkeypatch.setattr(prefix_trie, "_HOT_SHARE", 0.02)
    r = random.Random(3)
    say = lambda: r.choice(["hi", "tell me\tmore ", "", None, "é ü  x", "a b c d"])
    rows = [(c, t, r.choice(["user", None]), say(), "clash") for c in range(60) for t in range(r.randint(1, 6))]
    rows += [(c, t, "user", f"turn {t}", "") for c in range(100, 140) for t in range(19)]  # one long conversation, often
    rows += [(200, None, "user", "first", ""), (200, 0, "user", "second", ""), (None, 0, "user", "nobody", ""), (-5, 1, None, None, "")]
    ids = [3, 500, 501]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    found = [tuple(x) for x in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_trie(rows, ids)


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_totals_of_trees_with_long_chains(spark):
    r = random.Random(8)
    nodes = {0: (None, 0)}
    for i in range(1, 260):
        up = i - 1 if r.random() < 0.93 else r.randrange(i)
        nodes[i] = (up, nodes[up][1] + 1)
    kids = defaultdict(int)
    for up, _ in nodes.values():
        kids[up] += 1
    want = {i: i * i % 7 for i in nodes}
    rows = [(i, depth, up, kids[i], want[i]) for i, (up, depth) in nodes.items()]
    for i in sorted(nodes, reverse=True)[:-1]:
        want[nodes[i][0]] += want[i]
    tree = spark.createDataFrame(rows, "conv_id bigint, depth int, up_conv_id bigint, kids bigint, worth bigint")
    assert {x["conv_id"]: x["worth"] for x in prefix_trie.subtree_totals(tree, ["worth"]).collect()} == want
