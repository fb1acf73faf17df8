"""The trie equals one that plain Python builds turn by turn."""

import random

import numpy as np
import pytest

from playtrail.llm import prefix_trie as pt

SCHEMA = "conv_id bigint, turn int, role string, text string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def below(p):
        yield p
        for q in children[p]:
            yield from below(q)

    cost = lambda p: (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]),
                   sum(not children[q] for q in below(p)), sum(map(cost, below(p)))) for p, m in members.items())


def found_nodes(nodes) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.drop("sequence").collect())


@pytest.mark.parametrize("range_turns,shard_turns", [(1_000_000, 100_000), (40, 12), (15, 1)])
def test_equals_plain_python_however_it_is_cut(spark, monkeypatch, range_turns, shard_turns):
    monkeypatch.setattr(pt, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(pt, "SHARD_TURNS", shard_turns)
    rng = random.Random(range_turns)
    # Made-up turns from a small set, so that many conversations share beginnings or are equal.
    conversations = {i: [(rng.choice("ua"), rng.choice(["hi", "Grüße", ""])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
                     for i in range(60)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    nodes, members = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                    spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    assert found_nodes(nodes) == expected_nodes(conversations)
    ends = {r.sequence: (r.conv_id, r.depth) for r in nodes.where("sequence IS NOT NULL").collect()}
    assert {r.conv_id: ends[r.sequence][1] for r in members.collect()} == {c: len(t) for c, t in conversations.items()}


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None),  # a repeated row is a turn
            (2, 5, "", "first"), (None, 0, "user", "nobody's")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", depth int")
    nodes, _ = pt.prefix_trie(turns)
    assert found_nodes(nodes) == expected_nodes({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    nodes, members = pt.prefix_trie(turns.limit(0))
    assert nodes.count() == 0 and members.count() == 0


def test_very_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(pt, "SHARD_TURNS", 500)
    turns = spark.range(2).withColumnRenamed("id", "conv_id").selectExpr(
        "conv_id", "explode(sequence(1, 3000)) AS turn", "'user' AS role", "IF(turn < 2990 OR conv_id = 0, 'same', 'x') AS text")
    nodes, _ = pt.prefix_trie(turns)
    got = {(r.conv_id, r.depth): r for r in nodes.collect()}
    assert len(got) == 3001 + 11 and got[0, 0].n_leaves == 2 and got[0, 0].saved_tokens == 2989 * 4


def test_matching_parentheses():
    rng = np.random.default_rng(1)
    depth = [0]
    for _ in range(5000):
        depth.append(rng.integers(1, depth[-1] + 2))
    opens = 2 * np.arange(len(depth)) - np.array(depth)
    bits = np.zeros(2 * len(depth), np.int8)
    bits[opens] = 1
    stack, closes = [], {}
    for i, b in enumerate(bits):
        if b:
            stack.append(i)
        else:
            closes[stack.pop()] = i
    assert pt.BalancedParentheses(bits).find_close(opens).tolist() == [closes[i] for i in opens]


def test_digest_of_members(spark):
    import hashlib
    members = spark.createDataFrame([(i, "even" if i % 2 == 0 else "odd") for i in range(30)], "conv_id bigint, sequence string")
    joined = lambda start: hashlib.sha256(",".join(map(str, range(start, 30, 2))).encode()).hexdigest()
    assert dict(pt.member_digests(members).collect()) == {"even": joined(0), "odd": joined(1)}
