from __future__ import annotations

import random

import corpus_pipeline

FILLER = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("rt", "lm", "n", "sk")]


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    """Made-up corpus with a toxic text, copies, a near copy and a benchmark passage."""
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(FILLER) for _ in range(300)) for i in range(200)}
    rude = {i: texts[i] + " blorkhead blorkheads" for i in range(150, 200)}
    texts |= rude
    texts |= {300: texts[1], 301: texts[1] + " ", 302: texts[2].replace(" ", "  ", 3), 303: texts[3] + " end"}
    passage = " ".join(f"quiz{i}" for i in range(20))
    texts[304] = texts[4][:500] + " " + passage + " " + texts[5][:700]
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in rude)) for i in range(190)], "doc_id bigint, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(texts) - set(seen["toxicity"]) == set(rude)
    assert set(seen["toxicity"]) - set(seen["exact_dedup"]) == {1, 300, 2}
    assert len(set(seen["exact_dedup"]) - set(seen["near_dedup"])) <= 1
    assert "quiz" not in seen["decontamination"][304] and set(seen["decontamination"]) == set(seen["near_dedup"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for r in packed for p in r["pieces"]} == set(seen["decontamination"])
    contents: dict = {}
    for piece in sorted((p for r in packed for p in r["pieces"]), key=lambda p: (p["doc_id"], p["start"])):
        contents[piece["doc_id"]] = contents.get(piece["doc_id"], b"") + piece["content"]
    assert {i: c.decode() for i, c in contents.items()} == seen["decontamination"]
