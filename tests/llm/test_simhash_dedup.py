from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from playtrail.llm import simhash_dedup
from playtrail.llm.simhash_dedup import (GolayKeys, drop_near_duplicates, fingerprint, linked_fingerprints,
                                         near_duplicate_groups)

WORDS = "the river was high and cold after long rain so nobody crossed it before noon on monday".split()


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps: dict, max_bits: int) -> dict:
    label = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(fps, 2):
            if (fps[a] ^ fps[b]).bit_count() <= max_bits and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def some_texts() -> dict:
    rng = random.Random(3)
    texts = {1: None, 2: "", 3: " \n", 4: "One", 5: "one", 6: "É two", 7: "é two", 8: "x y z"}
    for i in range(10, 60):
        words = [rng.choice(WORDS) for _ in range(200)]
        texts[i] = " ".join(words)
        for j in range(1, 3):
            words[rng.randrange(200)] = "changed"
            texts[i + 100 * j] = " ".join(words)
    texts[900] = "very long text " * 50_000
    return texts


def test_fingerprints_match_a_plain_computation():
    for text in some_texts().values():
        assert fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


def test_close_fingerprints_always_share_a_key():
    rng, golay = random.Random(5), GolayKeys()
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        at, keys = golay.of(np.array([a, b], dtype=np.uint64).view(np.int64))
        assert set(keys[at == 0]) & set(keys[at == 1])


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_groups_match_all_pairs(make_docs, monkeypatch, block_rows):
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", block_rows)
    texts = some_texts()
    fps = {i: plain_fingerprint(t) for i, t in texts.items()}
    label = plain_components(fps, 3)
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(make_docs(texts, extra="fp,component")).collect()}
    assert got == {i: (f"{fps[i]:016x}", label[i]) for i in texts}
    assert len(set(label.values())) < len(texts) - 20


def test_many_fingerprints_under_one_key_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", 16)
    rng = random.Random(1)
    fps = {(1 << 40) ^ sum(1 << b for b in rng.sample(range(30), 2)) for _ in range(300)}
    links = linked_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp bigint"))
    pairs = [tuple(r) for r in links.collect()]
    reach = {f: f for f in fps}

    def root(x):
        while reach[x] != x:
            x = reach[x]
        return x

    for a, b in pairs:
        reach[root(a)] = root(b)
    linked = plain_components({f: f for f in fps}, 3)
    assert len({root(f) for f in fps}) == len(set(linked.values()))
    assert len(pairs) < len(fps) ** 2 / 4


def test_one_document_of_each_group_stays(make_docs):
    texts = some_texts()
    docs = make_docs(texts, extra="fingerprint")
    kept = drop_near_duplicates(docs)
    label = plain_components({i: plain_fingerprint(t) for i, t in texts.items()}, 3)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(label.values())


def test_no_documents(make_docs):
    assert near_duplicate_groups(make_docs({})).count() == 0


def test_wider_distances_are_refused(spark):
    with pytest.raises(ValueError):
        linked_fingerprints(spark.createDataFrame([(1,)], "fp bigint"), 4)
