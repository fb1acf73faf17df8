from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from playtrail.llm.exact_dedup import drop_exact_duplicates, duplicate_groups

# Made-up texts: copies with other white space, ties, empty and missing texts.
TEXTS = {1: "a b c", 2: "abc", 3: "a  b c", 4: None, 5: "", 6: " \t\n", 7: "abd", 8: "a bc", 9: "A b c",
         10: "long " * 30_000, 11: "long " * 30_000, 12: "a b\x0b\x0cc "}


def expected(texts: dict) -> dict:
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    out = {}
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(body.encode()).hexdigest())
    return out


def result(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_groups_match_a_plain_grouping(make_docs):
    assert result(duplicate_groups(make_docs(TEXTS, extra="hash,body,collided,kept"))) == expected(TEXTS)


def test_colliding_hashes_do_not_merge_different_texts(make_docs):
    docs = make_docs(TEXTS)
    weak = duplicate_groups(docs, content_hash=lambda body: F.substring(F.md5(body), 1, 1) == "0")
    assert result(weak) == expected(TEXTS)


def test_documents_that_stay_keep_their_columns(make_docs):
    docs = make_docs(TEXTS, extra="keep_id")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {v[0] for v in expected(TEXTS).values()}


def test_no_documents(make_docs):
    assert duplicate_groups(make_docs({})).count() == 0
    assert drop_exact_duplicates(make_docs({})).count() == 0


def test_rows_that_repeat_an_id_share_its_fate(make_docs):
    docs = make_docs([(1, "same"), (1, "same"), (2, "same"), (None, "other")])
    assert sorted(str(r["doc_id"]) for r in drop_exact_duplicates(docs).collect()) == ["1", "1", "None"]
