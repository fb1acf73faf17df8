from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from playtrail.llm.decontamination import WINDOW, cut_passages, overlaps

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(text: str | None, items: list) -> tuple[int, int, list[str]]:
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        ws = words(item_text)
        size = min(WINDOW, len(ws))
        for window in {tuple(ws[i:i + size]) for i in range(len(ws) - size + 1)} if ws else ():
            for i in range(len(doc) - size + 1):
                if tuple(doc[i:i + size]) == window:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def made_up(seed: int = 7) -> tuple[dict, list]:
    """Random texts over few words, so that partial matches abound, with copied passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(12)] + ["Été", "ß", "x-y", "3.5"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(rng.randrange(10, 40)))) for i in range(30)]
    items += [(100, "short item here"), (101, "rareword"), (102, ""), (103, None), (104, "--- !"), (3, items[3][1]),
              (105, "item here"), (106, " ".join(["w1"] * 25)), (107, " ".join(["w1"] * 9))]
    docs = {1: None, 2: "", 3: "?!", 4: "a Short, ITEM -- here b", 5: "rareword", 6: "w1 " * 40, 7: items[5][1]}
    for i in range(10, 60):
        own = some(rng.randrange(1, 200))
        source = rng.choice(items[:30])[1].split()
        a = rng.randrange(len(source))
        cut = rng.randrange(len(own))
        docs[i] = ", ".join(own[:cut] + source[a:a + rng.randrange(5, 30)] + own[cut:])
    docs[99] = "w2 filler " * 60_000 + items[0][1]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1_000_000, 700])
def test_overlaps_match_a_plain_window_search(spark, make_docs, block_bytes):
    docs, items = made_up()
    table = spark.createDataFrame(items, "item_id int, text string")
    found = overlaps(make_docs(docs, extra="found,items"), table, block_bytes=block_bytes).select(
        "doc_id", "n_words", F.expr("aggregate(spans, 0L, (t, s) -> t + s.end - s.start)"), "items")
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got == {i: plain(t, items) for i, t in docs.items() if i != 99} | {99: got[99]}
    assert got[99][0] == len(words(docs[99])) and "0" in got[99][2]


def test_cut_texts_hold_no_passage_and_others_stay(spark, make_docs):
    docs, items = made_up(8)
    docs.pop(99)
    source = make_docs(docs, extra="cut,doc")
    rows = {r["doc_id"]: r for r in cut_passages(source, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text in docs.items():
        n_words, n_hit, _ = plain(text, items)
        if not n_hit:
            assert rows[i]["text"] == text
        elif i in rows:
            assert plain(rows[i]["text"], items)[1] == 0 and rows[i]["n_chars"] == len(rows[i]["text"])
            assert words(rows[i]["text"]) and rows[i]["cut"] == "kept"
        else:
            assert n_hit > 0
    assert 5 not in rows and 7 not in rows and 4 in rows


def test_no_items_and_no_documents(spark, make_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in overlaps(make_docs({1: "some text"}), none).collect()] == [(1, 2, [], [])]
    assert overlaps(make_docs({}), none).count() == 0 and cut_passages(make_docs({}), none).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.array_join(F.array().cast("array<string>"), ","), 256)).first()[0]
