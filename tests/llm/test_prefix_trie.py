"""The conversation trie against one that is built turn by turn."""

import hashlib
import random

import pytest

from tracelake.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(conversations):
    """The rows of the trie of ``{conv_id: [(role, text), ...]}`` and the conversations that end at each, from all prefixes in memory."""
    members, rows = {}, set()
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    total = lambda node, value: sum(value(n) for n in members if n[: len(node)] == node)
    children = lambda node: sum(len(n) == len(node) + 1 and n[: len(node)] == node for n in members)
    for node, convs in members.items():
        saved = total(node, lambda n: (len(members[n]) - 1) * len(n[-1][1]) if n else 0)
        ends = tuple(c for c in convs if len(conversations[c]) == len(node))
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node), total(node, lambda n: not children(n)), saved, ends))
    return rows


def trie_rows(trie, ends):
    at = {}
    for r in ends.collect():
        at.setdefault(r.node, []).append(r.conv_id)
    return {(*(r[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), tuple(sorted(at.get(r.node, [])))) for r in trie.collect()}


def talks():
    """Conversations made up for the test: shared beginnings, copies, a long one, empty turns and one that goes on where another ends."""
    rng = random.Random(3)
    held = {c: [("user" if i % 2 == 0 else "assistant", rng.choice(("yes", "no", "é😀", ""))) for i in range(rng.randint(1, 6))] for c in range(0, 160, 2)}
    held |= {c: [("user", "yes"), ("assistant", "again")] for c in range(1, 60, 2)}
    return held | {300: [("user", "yes")] + [("user", str(i)) for i in range(50)], 301: []}


@pytest.mark.parametrize("sizes", [{}, {"shard_conversations": 5}, {"shard_conversations": 1, "segment": 3, "hot_rows": 20}])
def test_equals_plain_trie(spark, sizes):
    held = talks()
    rows = [(c, t, role, text, "x", 1) for c, turns in held.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS + ", node string, depth int").repartition(5)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in held], "conv_id long"), **sizes)
    assert trie_rows(*got) == plain_trie(held)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 5, "", ""), (2, None, "user", "a"), (None, 0, "user", "a")]
    rows += [(c, 0, "user", text) for c in (3, 4) for text in ("y", "x", "x")[:: 1 if c == 3 else -1]]
    trie, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    got = trie_rows(trie, ends)
    assert {r[:5] for r in got} >= {(1, 0, None, 4, 2), (1, 1, 1, 2, 1), (1, 2, 1, 2, 0)}
    assert {r[:4] for r in got if r[0] == 3} == {(3, 1, 1, 2), (3, 2, 3, 2), (3, 3, 3, 2)}
    assert trie_rows(*prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))) == set()


def test_queue_spills_and_stays_in_order():
    rng = random.Random(9)
    queue, held, out = prefix_trie.SpillingQueue(10), [], []
    for _ in range(500):
        if held and rng.random() < 0.4:
            assert queue.least() == min(held)
            out.append(queue.pop())
            held.remove(out[-1])
        else:
            held.append((rng.randint(0, 50), rng.random()))
            queue.push(held[-1])
    assert [queue.pop() for _ in held] == sorted(held) and queue.least() is None


def test_digests_of_many_ids(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "DIGEST_IDS", 16)
    ends = {"a": [9, 10, 100, 7, 33], "b": list(range(200, 0, -1)), "c": [5]}
    table = spark.createDataFrame([(i, n) for n, ids in ends.items() for i in ids], "conv_id long, node string")
    want = {n: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for n, ids in ends.items()}
    assert {r.node: r.sha256 for r in prefix_trie.list_digests(table).collect()} == want
