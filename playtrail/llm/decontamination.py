"""Benchmark decontamination: find and cut passages of test items in documents.

The words of the test items form a generalised suffix automaton.  Each
document is read once, word by word, while the automaton tracks the longest
run that also occurs in an item.  A run counts when it has ``window`` words or
covers a whole shorter item.

The automaton is built inside the tasks from a block of items of bounded size.
A larger set of items is taken in several blocks, with one pass each; the
documents themselves are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.storage import stored
from playtrail.llm.suffix_automaton import SuffixAutomaton
from playtrail.tables import read_table

WINDOW = 10
# Bytes of item texts in one automaton: it takes about a hundred times as much memory.
BLOCK_BYTES = 1_000_000

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                   for b in range(256))

FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemSearch:
    """Searches texts for the passages of one block of items."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton(window)
        self.shortest = window
        for item, text in items:
            words = words_of(text)
            if words:
                self.shortest = min(self.shortest, len(words))
                self.automaton.add(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words])
        self.automaton.finish()

    def search(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set]:
        """The number of words, the merged matching spans in words, and the items found."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        # Only runs of words that occur in some item can match.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        spans, found = [], set()
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            places, items = self.automaton.walk(numbers[a:b].tolist())
            spans += [(a + s, a + e) for s, e in places]
            found |= items
        return len(words), merged(spans), found

    def without_passages(self, text: bytes) -> bytes:
        """Cut every matching span, from its first word to its last, until none is left."""
        while spans := self.search(text)[1]:
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for start, end in spans:
                kept.append(text[at:places[start][0]])
                at = places[end - 1][1]
            text = b"".join([*kept, text[at:]])
        return text


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The items in blocks of bounded size; at least one block, which may be empty."""
    block, size, given = [], 0, False
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if block and size + len(text or b"") > block_bytes:
            yield block
            block, size, given = [], 0, True
        block.append((item, bytes(text) if text is not None else None))
        size += len(text or b"")
    if block or not given:
        yield block


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages of ``items`` (``item_id, text``) in every document (``doc_id, text``).

    Returns ``doc_id, n_words, spans, items``, one row per input row.  Spans
    are half-open word positions, merged; ``items`` are the distinct ids, as
    sorted strings, of items with an occurring passage.  Case and punctuation
    do not matter.  A passage is ``window`` consecutive words of an item, or
    the whole of a shorter one.  NULL and empty texts have no words; an item
    without an id marks words but is not listed.  Other columns are ignored.
    """
    frame = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(None).cast(FOUND).alias("found"))
    for i, block in enumerate(item_blocks(items, block_bytes)):
        frame = _searched(stored(frame, "overlaps") if i else frame, block, window)
    return frame.select("doc_id", "found.n_words", "found.spans", "found.items")


def _searched(frame: DataFrame, block: list, window: int) -> DataFrame:
    shared = frame.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = ItemSearch(shared.value, window)
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                n_words, spans, found = index.search(text.as_py())
                known = before.as_py() or {"spans": [], "items": []}
                spans = merged(spans + [(s["start"], s["end"]) for s in known["spans"]])
                rows.append({"n_words": n_words, "spans": [{"start": a, "end": b} for a, b in spans],
                             "items": sorted({x for x in found if x is not None} | set(known["items"]))})
            yield pa.array(rows, FOUND_TYPE)

    return frame.withColumn("found", search("text", "found"))


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with every passage of the items cut out, with the columns of ``docs``.

    ``n_chars``, where there is such a column, follows the new text.  A
    document of which no word remains is dropped; documents without a passage
    stay unchanged, empty and NULL texts included.
    """
    frame = docs
    for i, block in enumerate(item_blocks(items, block_bytes)):
        frame = _cut(stored(frame, "cut-passages") if i else frame, block, window)
    return frame


def _cut(docs: DataFrame, block: list, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The shortened text; NULL where nothing was cut, empty where no word is left."""
        index = ItemSearch(shared.value, window)
        for texts in batches:
            rows = []
            for text in texts:
                old = text.as_py() or b""
                new = index.without_passages(old)
                rows.append(None if new == old else new.decode() if WORD.search(new) else "")
            yield pa.array(rows, pa.string())

    kept = docs.select(F.struct("*").alias("doc"), clean(docs["text"].cast("binary")).alias("cut")) \
        .where("cut IS NULL OR cut != ''")
    new = {"text": F.coalesce("cut", "doc.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut").isNull(), F.col("doc.n_chars")) \
            .otherwise(F.length("cut")).cast(docs.schema["n_chars"].dataType)
    return kept.select([new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
