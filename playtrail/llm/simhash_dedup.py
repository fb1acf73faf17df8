"""Near duplicates by SimHash, searched with the extended Golay code.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes.  Documents link when their fingerprints differ in at most three bits.

Candidate search.  Of three differing bits, at most one lies in one of the two
32-bit halves.  A half is split into a 24-bit word and an 8-bit rest:

* one differing bit in the word: both words decode to a common codeword of the
  extended Golay code.  A word within distance 3 of a codeword has that one
  index; any other word lies at distance 4 from six codewords and gets all six.
* one differing bit in the rest: the words are equal.

So two fingerprints that link share a key (codeword index and rest, or the
word).  Fingerprints that share a key are compared exactly.  Keys that many
fingerprints share are split into blocks and compared block pair by block
pair, each pair in a task of its own; a comparison returns the links of each
fingerprint to the first one it reaches, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.components import connected_components
from playtrail.llm.storage import stored
from playtrail.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints of one key that are compared in one go; larger keys are split.
BLOCK_ROWS = 2048
# Shingles hashed at a time, so that a very long text needs bounded memory.
SHINGLES_AT_ONCE = 100_000

# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(first), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first[part].tolist(), last[part].tolist())],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` of every document; ``fp`` holds the 64 bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {id_type}, fp bigint")


def golay_checks() -> np.ndarray:
    """The 12-bit syndrome of each single bit of a 24-bit word (23 code bits and a parity bit)."""
    columns = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        columns.append(rest << 1 | 1)
    return np.array([*columns, 1], dtype=np.int64)


def nearest_errors() -> list[list[int]]:
    """For each syndrome the lightest error patterns: one of up to 3 bits, or six of 4 bits."""
    checks, found = golay_checks(), [[] for _ in range(4096)]
    for weight in range(5):
        added = [[] for _ in range(4096)]
        for bits in combinations(range(24), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= int(checks[b])
            if not found[syndrome]:
                added[syndrome].append(sum(1 << b for b in bits))
        found = [a or b for a, b in zip(found, added)]
    return found


class GolayKeys:
    """Search keys of fingerprints; a key is a number that close fingerprints share."""

    def __init__(self):
        errors = nearest_errors()
        self.n_errors = np.array([len(e) for e in errors])
        self.errors = np.array([e + [0] * (6 - len(e)) for e in errors], dtype=np.int64)
        checks = golay_checks()
        self.syndromes = []  # of each byte value at each of the three byte positions
        for position in range(3):
            table = np.zeros(256, np.int64)
            for bit in range(8):
                table[np.arange(256) >> bit & 1 == 1] ^= checks[position * 8 + bit]
            self.syndromes.append(table)

    def of(self, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions into ``fps`` and their keys, one pair per key."""
        at, keys, everyone = [], [], np.arange(len(fps))
        for half in range(2):
            value = (fps.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
            word, rest = value & 0xFFFFFF, value >> 24
            syndrome = self.syndromes[0][word & 255] ^ self.syndromes[1][word >> 8 & 255] ^ self.syndromes[2][word >> 16]
            at.append(everyone)
            keys.append(word << 2 | half)
            for k in range(6):
                has = self.n_errors[syndrome] > k
                # A codeword is determined by its upper 12 bits: they are its index.
                index = (word[has] ^ self.errors[syndrome[has], k]) >> 11 & 0xFFF
                at.append(everyone[has])
                keys.append((1 << 40) | (index << 8 | rest[has]) << 2 | half)
        return np.concatenate(at), np.concatenate(keys)


def _links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect every fingerprint to the first of those it can reach within the group."""
    left, out = fps.view(np.uint64), []  # counting bits needs unsigned numbers
    while len(left) > 1:
        root, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                frontier.extend(reached)
                out.extend((int(root.view(np.int64)), x) for x in reached.view(np.int64).tolist())
    return out


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints at most ``max_bits`` apart (3 at most).

    ``distinct`` holds each fingerprint once, in column ``fp``.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            at, keys = golay.of(fps)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[at])], ["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by group; a group may continue in the next batch."""
        group, members = None, []

        def finish() -> list[tuple[int, int]]:
            return _links(np.unique(np.concatenate(members)), max_bits) if members else []

        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)) + 1 if len(batch) else []
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(columns[0])]):
                if a == b:
                    continue
                this = tuple(int(c[a]) for c in columns[:3])
                if this != group:
                    out += finish()
                    group, members = this, []
                members.append(columns[3][a:b])
            yield _pairs(out)
        yield _pairs(finish())

    keyed = distinct.select("fp").mapInArrow(key_rows, "key bigint, fp bigint")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    placed = (keyed.join(shared, "key")
              .select("key", "fp", F.pmod(F.xxhash64("fp"), blocks).alias("own"), blocks.alias("blocks"))
              .select("key", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp"))
    return (placed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.int64())], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id, fingerprint, component_id``, one row per input row.
    ``component_id`` is the smallest id that a chain of links reaches, the
    document's own included.  NULL and empty texts have the fingerprint zero
    and link like any other.  Texts with fewer words than a shingle count as
    one shingle.  A row without an id takes part; if no document of its group
    has an id, ``component_id`` is NULL.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct, max_bits), "a", "b")
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = labelled.join(smallest, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
