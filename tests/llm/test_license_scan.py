from __future__ import annotations

import random

from playtrail.llm.license_scan import LICENSE_TEXTS, LICENSES_SCHEMA, licensed_documents, step, window_width


def test_whole_and_slightly_changed_texts_are_found(spark, make_docs):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["river", "under", "the", "license", "stone", "version", "Été"]) for _ in range(n))
    texts, expected = {1: None, 2: "", 3: "under the", 4: filler(60_000)}, {1: [], 2: [], 3: [], 4: []}
    for i, (name, notice) in enumerate(LICENSE_TEXTS * 4):
        texts[10 + i] = f"{filler(rng.randrange(300))} {notice.upper() if i % 2 else notice} {filler(rng.randrange(300))}"
        expected[10 + i] = [name]
    words = LICENSE_TEXTS[5][1].split()
    texts[200], expected[200] = " ".join(words[:-3]), ["GPL-3.0-or-later"]
    texts[201], expected[201] = " ".join(words[:len(words) // 2]), []
    texts[202], expected[202] = f"{LICENSE_TEXTS[0][1]} {filler(9)} {LICENSE_TEXTS[2][1]}", ["Apache-2.0", "MIT"]
    texts[203], expected[203] = "ALL rights\nreserved", ["LicenseRef-all-rights-reserved"]
    texts[204], expected[204] = "Overall rights reserved, all rights are reserved", []
    licenses = spark.createDataFrame(LICENSE_TEXTS + [("short", "too short"), (None, "a b c d e f"), ("none", None)], LICENSES_SCHEMA)
    got = {r["doc_id"]: r["licenses"] for r in licensed_documents(make_docs(texts, extra="h,words,license"), licenses).collect()}
    assert got == expected


def test_some_window_holds_every_text_whole():
    for size in range(1, 300):
        width = window_width(size)
        assert all(any(s <= at and at + size <= s + width for s in range(0, at + 1, step(width))) for at in range(50))


def test_nothing_to_search(spark, make_docs):
    none = spark.createDataFrame([], LICENSES_SCHEMA)
    assert [r["licenses"] for r in licensed_documents(make_docs({1: LICENSE_TEXTS[0][1]}), none).collect()] == [[]]
    assert licensed_documents(make_docs({}), spark.createDataFrame(LICENSE_TEXTS, LICENSES_SCHEMA)).count() == 0
