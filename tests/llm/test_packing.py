from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from playtrail.llm.packing import pack, packed_sequences


def test_every_token_is_packed_once_into_the_smallest_length(make_docs):
    rng = random.Random(2)
    texts = {i: "é" * rng.randrange(0, 60) for i in range(500)} | {600: None, 601: "", 602: "x" * 5000}
    got = packed_sequences(make_docs(texts, extra="size,pieces"), (16, 64, 128), group_docs=100).collect()
    covered: dict = {}
    for row in got:
        assert row["used"] == sum(p["length"] for p in row["pieces"]) <= row["sequence_length"]
        assert row["sequence_length"] == min(n for n in (16, 64, 128) if n >= row["used"])
        for p in row["pieces"]:
            covered.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
    assert set(covered) == set(texts)
    for i, text in texts.items():
        at = 0
        for start, length in sorted(covered[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode()) + 1


def test_little_room_is_wasted():
    rng = random.Random(4)
    sizes = [min(1000, int(rng.paretovariate(1.1) * 20)) for _ in range(5000)]
    sequences = pack(sizes, (256, 512, 1024))
    assert sorted(i for _, content in sequences for i in content) == list(range(5000))
    assert sum(sizes) / sum(length for length, _ in sequences) > 0.98


def test_shorter_sequences_are_opened_where_they_cost_less():
    assert pack([500, 500], (512, 1024)) == [(1024, [0, 1])]
    assert pack([510], (512, 1024)) == [(512, [0])]
    assert pack([], (512,)) == []


def test_repeated_rows_missing_ids_and_other_measures(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "c")])
    rows = packed_sequences(docs, (8,), size=F.size(F.split("text", " "))).collect()
    assert sorted(str(p["doc_id"]) for r in rows for p in r["pieces"]) == ["1", "1", "None"]
    assert packed_sequences(make_docs({})).count() == 0
    with pytest.raises(ValueError):
        packed_sequences(docs, ())
