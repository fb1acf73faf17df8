"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Learning takes a bounded random sample of the labelled documents.  From it come
all terms that tell the two labels apart, and the examples to compare with.
Terms are words and the beginnings of words, because insults are inflected.
Terms that occur alike under both labels weigh nothing: topics would otherwise
decide which examples are near.

Scoring reads each text once and keeps only its counts of the telling terms; the
document frequencies cover all documents.  The examples form an inverted index
in blocks.  The greatest weight of each term in a block bounds the cosine that
its examples can reach, so a search visits the most promising blocks first and
stops when no other block can change the nearest examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.sampling import random_rows
from playtrail.llm.storage import stored
from playtrail.tables import read_table

# Labelled documents to learn from at most; a random sample of this size if there are more.
MAX_EXAMPLES = 10_000
# Least chi-squared value of a term: far above chance for the number of terms that are tried.
MIN_CHI_SQUARED = 25.0
# Rarer terms show nothing: each comes from one text or its copies.
MIN_TEXTS = 5
BEGINNINGS = (5, 7)
NEIGHBOURS = 15
THRESHOLD = 0.5
BLOCK_EXAMPLES = 64
# Words whose terms are remembered while texts are read.
REMEMBERED_WORDS = 200_000
# Near copies among the examples count once.  Each number orders the hashes of word triples anew; the least one of
# a text is a key that near copies share.
COPY_ORDERS = (0, 0x5BD1E995, 0xC2B2AE35)

# Letters in lower case; every other ASCII character separates words.
LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def terms_of_word(word: bytes) -> list[str]:
    """The word itself and its beginnings of the given numbers of letters, marked by a hyphen."""
    letters = word.decode(errors="replace")
    return [letters] + [letters[:n] + "-" for n in BEGINNINGS if len(letters) >= n]


class TermNumbers(dict):
    """For each word the numbers of its chosen terms, worked out when a word is first met."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.numbers = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = self[word] = tuple(self.numbers[t] for t in terms_of_word(word) if t in self.numbers)
        return found

    def count(self, text: bytes | None) -> list[tuple[int, int]]:
        """Counts of the chosen terms in a text, by term number."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = (text or b"").translate(LETTERS).split()
        return sorted(Counter(t for w in words for t in self[w]).items())


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``max_examples`` labelled documents, a random sample that repeats."""
    labelled = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = random_rows(labelled.join(docs.select("doc_id"), "doc_id"), "doc_id", max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def different_texts(sample: DataFrame) -> DataFrame:
    """``sample`` with one row, that of the least ``doc_id``, of each group of near copies.

    Many copies of one text would otherwise make all its words look telling.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for text in batch.column(1):
                words = (text.as_py() or b"").translate(LETTERS).split()
                hashes = np.array([crc32(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))])
                keys.append([int((hashes ^ order).min()) for order in COPY_ORDERS])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "keys"])

    id_type = sample.schema["doc_id"].dataType.simpleString()
    left = sample.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, f"doc_id {id_type}, keys array<bigint>")
    for i in range(len(COPY_ORDERS)):
        left = left.groupBy(F.col("keys")[i]).agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("first.*")
    return sample.join(F.broadcast(left.select("doc_id")), "doc_id")


def telling_terms(sample: DataFrame) -> list[str]:
    """All terms whose presence depends on the label, without several beginnings of one word."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = set((text.as_py() or b"").translate(LETTERS).split())
                counts[toxic.as_py()].update({t for w in words for t in terms_of_word(w)})
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string())] + [pa.array([c[t] for t in terms], pa.int64()) for c in counts],
                ["term", "clean", "toxic"])

    totals = sample.agg(F.sum(F.lit(1) - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).first()
    clean, toxic = totals["clean"] or 0, totals["toxic"] or 0
    if not clean or not toxic:
        return []
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    chi_squared = (F.lit(float(clean + toxic)) * F.pow(a * (clean - b) - b * (toxic - a), 2)
                   / ((a + b) * (clean + toxic - a - b + 1e-9) * float(clean) * toxic))
    rated = (sample.select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
             .mapInArrow(presence, "term string, clean bigint, toxic bigint")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("clean") + F.col("toxic") >= MIN_TEXTS)
             .withColumn("value", chi_squared).where(F.col("value") >= MIN_CHI_SQUARED)
             .orderBy(F.desc("value"), F.length("term"), "term").collect())
    terms, seen = [], set()
    for row in rated:
        same = (row["term"][:4], row["clean"], row["toxic"])
        if same not in seen:
            seen.add(same)
            terms.append(row["term"])
    return terms


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, terms, counts`` of every document, for the given terms only."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TermNumbers(terms)
        for batch in batches:
            found = [table.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array([[pair[i] for pair in f] for f in found], pa.list_(pa.int32()))
                                     for i in (0, 1)], ["doc_id", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, terms array<int>, counts array<int>")


@dataclass
class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in an inverted index with block maxima."""

    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]  # per term: examples in ascending order, weights
    starts: np.ndarray  # per term and block: where the block's postings begin
    block_max: np.ndarray  # per term and block
    base_rate: float
    silent_rate: float  # share of toxic examples among those without any term

    @classmethod
    def build(cls, idf: np.ndarray, examples: list[tuple[object, int, list[int], list[int]]]) -> ExampleIndex:
        """``examples`` hold id, label, terms and counts."""
        # Similar examples side by side make tight blocks.
        spoken = sorted((e for e in examples if e[2]), key=lambda e: (e[2], e[3], e[0]))
        silent = [e[1] for e in examples if not e[2]]
        base = sum(e[1] for e in examples) / len(examples) if examples else 0.0
        columns: list[tuple[list, list]] = [([], []) for _ in idf]
        for i, (_, _, terms, counts) in enumerate(spoken):
            for t, w in zip(terms, unit_weights(idf, terms, counts)):
                columns[t][0].append(i)
                columns[t][1].append(w)
        postings = [(np.array(rows, np.int64), np.array(w)) for rows, w in columns]
        edges = np.arange(0, len(spoken) + BLOCK_EXAMPLES, BLOCK_EXAMPLES)
        starts = np.array([np.searchsorted(rows, edges) for rows, _ in postings]).reshape(len(idf), len(edges))
        block_max = np.array([[w[a:b].max(initial=0.0) for a, b in zip(s, s[1:])] for (_, w), s in zip(postings, starts)])
        return cls(idf, np.array([e[0] for e in spoken]), np.array([e[1] for e in spoken], float), postings, starts,
                   block_max.reshape(len(idf), len(edges) - 1), base, (sum(silent) + base) / (len(silent) + 1))

    def nearest(self, terms: list[int], weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the greatest positive cosine, and the cosines; earlier examples win ties."""
        bounds = weights @ self.block_max[terms]
        near, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK_EXAMPLES)
            for t, w in zip(terms, weights):
                part = slice(self.starts[t, block], self.starts[t, block + 1])
                rows, values = self.postings[t]
                scores[rows[part] - block * BLOCK_EXAMPLES] += w * values[part]
            hit = np.flatnonzero(scores > 0)
            near = np.concatenate((near, hit + block * BLOCK_EXAMPLES))
            cosines = np.concatenate((cosines, scores[hit].round(12)))
            order = np.lexsort((near, -cosines))[:k]
            near, cosines = near[order], cosines[order]
        return near, cosines

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list]:
        """The share of toxic examples among the nearest, closer ones counting more, and their ids."""
        if not terms:
            return self.silent_rate, []
        near, cosines = self.nearest(terms, unit_weights(self.idf, terms, counts))
        votes = 1 / (1.05 - np.minimum(cosines, 1))
        return float((votes @ self.toxic[near] + self.base_rate) / (votes.sum() + 1)), self.ids[near[:3]].tolist()


def unit_weights(idf: np.ndarray, terms: list[int], counts: list[int]) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.linalg.norm(weights)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                    max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Score every document by its text alone.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (0 or 1;
    other values are ignored).  ``learn_from`` selects, by ``doc_id``, the
    labelled rows to learn from; all by default.  Returns ``doc_id, score,
    evidence``, one row per input row: the score lies between 0 and 1, and
    ``evidence`` lists up to three nearest examples.  NULL and empty texts, and
    texts without any telling term, get the rate of toxic examples among such
    texts.  Without labels of both kinds every score is the rate of toxic
    examples, or 0 without examples.
    """
    usable = labels if learn_from is None else labels.where(learn_from)
    sample = stored(labelled_sample(docs, usable, max_examples), "labelled-sample")
    sample = stored(different_texts(sample), "toxicity-examples")
    terms = telling_terms(sample)
    counted = stored(term_counts(docs, terms), "toxicity-terms")
    n_docs = counted.count()
    found = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    idf = np.log((1 + n_docs) / (1 + np.array([found.get(t, 0) for t in range(len(terms))], float))) + 0.01
    examples = [(r["doc_id"], r["toxic"], r["terms"], r["counts"]) for r in
                term_counts(sample, terms).join(sample.select("doc_id", "toxic"), "doc_id")
                .select("doc_id", F.col("toxic").cast("int"), "terms", "counts").toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast((idf, examples))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ExampleIndex.build(*shared.value)
        for batch in batches:
            scored = [index.score(t, c) for t, c in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([e for _, e in scored], pa.list_(batch.column(0).type))], ["doc_id", "score", "evidence"])

    return counted.mapInArrow(run, f"doc_id {id_type}, score double, evidence array<{id_type}>")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score lies below ``threshold``, with all their columns."""
    rejected = toxicity_scores(docs, labels).where(F.col("score") >= threshold) \
        .select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of learning: a fixed fifth of the ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, learned from four fifths of the labels."""
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                             ~held_out("doc_id"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
