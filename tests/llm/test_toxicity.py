from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtrail.llm.toxicity import ExampleIndex, drop_toxic, toxicity_scores, unit_weights

CALM = [f"calm{chr(97 + i)}{chr(97 + j)}" for i in range(10) for j in range(10)]
# Made-up insults for this test; they also occur with other endings.
RUDE = ["blorkhead", "snargface", "grumbletoad"]


def corpus(n: int, seed: int, rude: list[str] = RUDE) -> tuple[dict, list]:
    rng = random.Random(seed)
    texts, labels = {}, []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = [rng.choice(CALM) for _ in range(rng.randrange(5, 60))]
        for _ in range(toxic * rng.randrange(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(rude) + rng.choice(["", "s", "ish", "!", "###"]))
        texts[i] = " ".join(words)
        labels.append((i, None if i % 97 == 5 else toxic))
    return texts, labels


def test_held_out_documents_are_told_apart(spark, make_docs):
    texts, labels = corpus(1000, 1)
    texts |= {2000: None, 2001: "", 2002: "BLORKHEAD", 2003: "calm " * 50_000}
    scored = toxicity_scores(make_docs(texts, extra="score,terms"), spark.createDataFrame(labels, "doc_id bigint, toxic int"),
                             F.col("doc_id") < 700)
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert set(score) == set(texts) and all(0 <= s <= 1 for s in score.values())
    wrong = [i for i, toxic in labels[700:] if toxic is not None and (score[i] >= 0.5) != toxic]
    assert len(wrong) <= 3
    assert score[2002] >= 0.5 and max(score[2000], score[2001], score[2003]) < 0.1 and score[2000] == score[2001]


def test_many_different_insults_are_learned(spark, make_docs):
    rng = random.Random(8)
    rude = ["".join(rng.choice("bdfgklmnrstz") + rng.choice("aeiou") for _ in range(4)) for _ in range(150)]
    texts, labels = corpus(9000, 3, rude)
    docs = make_docs(list(texts.items()) + list(texts.items())[:50])  # some rows occur twice
    scored = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), F.col("doc_id") < 6000).collect()
    assert len(scored) == len(texts) + 50
    score = {r["doc_id"]: r["score"] for r in scored}
    held_out = [(score[i] >= 0.5, toxic) for i, toxic in labels[6000:] if toxic is not None]
    assert sum(hit for hit, toxic in held_out if toxic) >= 0.9 * sum(toxic for _, toxic in held_out)
    assert sum(hit for hit, toxic in held_out if not toxic) <= 5


def test_index_finds_the_same_neighbours_as_all_cosines():
    rng = np.random.default_rng(3)
    idf = rng.uniform(0.5, 5, 20)
    vectors = []
    for i in range(700):
        terms = sorted(rng.choice(20, rng.integers(0, 6), replace=False).tolist())
        vectors.append((i, int(rng.random() < 0.3), terms, rng.integers(1, 4, len(terms)).tolist()))
    index = ExampleIndex.build(idf, vectors)
    dense = np.zeros((len(index.ids), 20))
    by_id = {v[0]: v for v in vectors}
    for row, i in enumerate(index.ids):
        dense[row, by_id[i][2]] = unit_weights(idf, by_id[i][2], by_id[i][3])
    for _, _, terms, counts in vectors[:200]:
        if terms:
            query = np.zeros(20)
            query[terms] = unit_weights(idf, terms, counts)
            near, cosines = index.nearest(terms, query[terms])
            everything = (dense @ query).round(12)
            best = np.sort(everything[everything > 0])[::-1][:15]
            assert np.allclose(cosines, best) and np.allclose(everything[near], cosines)


def test_toxic_documents_are_dropped_and_others_stay(spark, make_docs):
    texts, labels = corpus(600, 2)
    docs = make_docs(texts, extra="rejected_id")
    kept = drop_toxic(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    ids = {r["doc_id"] for r in kept.collect()}
    rude = {i for i, t in texts.items() if any(r in t for r in RUDE)}
    assert kept.columns == docs.columns and len(rude & ids) <= 2 and len(set(texts) - rude - ids) <= 1


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(9, 1)], [(1, None)]])
def test_labels_that_teach_nothing(spark, make_docs, labels):
    table = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    assert [r["score"] for r in toxicity_scores(make_docs({1: "a", 2: None}), table).collect()] == [0.0, 0.0]
    assert toxicity_scores(make_docs({}), table).count() == 0
