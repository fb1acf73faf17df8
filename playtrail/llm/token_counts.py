"""Token counts of whole texts under a byte-pair tokenizer.

Texts up to ``chunk_chars`` are encoded as they are.  Longer ones are encoded in
chunks that overlap, so that memory stays bounded, and the chunks are joined by
resynchronising: a token that both chunks hold at the same place, with the same
id and out of reach of special strings that a cut may have split, is a boundary
that no cut has influenced.  In byte-pair encoding a sequence
of tokens is the encoding of its text exactly if each neighbouring pair is, and
every pair left or right of the shared token lies within one of the two chunks.
If two chunks share no token, the later one starts further back, in the end at
the start of the earlier one, which it then replaces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtrail.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
TOKEN_LIMIT = 2048
# Characters of short texts that are encoded in one call.
CHARS_AT_ONCE = 500_000
# Words whose counts a task remembers.
WORDS_KEPT = 500_000

Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]  # first character, end and id of each token
Encode = Callable[[str], Tokens]


def encoder(tokenizer: Tokenizer) -> Encode:
    def encode(text: str) -> Tokens:
        found = tokenizer.encode(text, add_special_tokens=False)
        places = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
        return places[:, 0], places[:, 1], np.array(found.ids, dtype=np.int64)
    return encode


def _whole(tokens: Tokens) -> np.ndarray:
    """Positions of tokens that share no character with their neighbours."""
    first, end, _ = tokens
    alone = end > first
    alone[1:] &= first[1:] >= end[:-1]
    alone[:-1] &= end[:-1] <= first[1:]
    return np.flatnonzero(alone)


def shared_token(left: Tokens, right: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Positions, in both sequences, of one token between two characters that they hold at the same place.

    None if there is no such token.
    """
    a, b = _whole(left), _whole(right)
    _, i, j = np.intersect1d(left[0][a], right[0][b], assume_unique=True, return_indices=True)
    i, j = a[i], b[j]
    same = np.flatnonzero((left[1][i] == right[1][j]) & (left[2][i] == right[2][j])
                          & (left[0][i] >= low) & (left[1][i] <= high))
    if not len(same):
        return None
    middle = same[len(same) // 2]
    return int(i[middle]), int(j[middle])


def longest_special(tokenizer: Tokenizer) -> int:
    """Characters of the longest string that the tokenizer takes out of a text before encoding it."""
    return max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)


def count_in_chunks(text: str, encode: Encode, margin: int, chunk_chars: int = CHUNK_CHARS,
                    overlap_chars: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks.

    Tokens within ``margin`` characters of a cut never join two chunks; it is
    the length of the longest special string.
    """

    def tokens(start: int, end: int) -> Tokens:
        first, last, ids = encode(text[start:end])
        return first + start, last + start, ids

    start, end, counted, skip = 0, chunk_chars, 0, 0
    current = tokens(start, end)
    overlap = overlap_chars
    while end < len(text):
        if overlap >= end - start:  # no shared token anywhere: encode twice as much from the same start
            end = start + 2 * (end - start)
            current = tokens(start, end)
            overlap = overlap_chars
            continue
        following = tokens(end - overlap, end - overlap + chunk_chars + overlap)
        # Tokens before ``skip`` belong to the chunk before this one.
        place = shared_token(tuple(c[skip:] for c in current), following, end - overlap + margin, end - margin)
        if place is None:
            overlap *= 2
            continue
        counted += place[0]
        start, end, current, skip = end - overlap, end + chunk_chars, following, place[1]
        overlap = overlap_chars
    return counted + len(current[0]) - skip


class WordCounts:
    """Counts short texts word by word and encodes each word once.

    This is exact for tokenizers whose tokens neither hold spaces nor depend on
    what lies beyond one.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def of(self, texts: list[str]) -> list[int]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS, words_apart: bool = False) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row.

    ``tokenizer_file`` is a byte-pair tokenizer in the JSON format of the
    ``tokenizers`` library.  Only the process that starts the job reads it.
    ``words_apart`` says that its tokens never hold or depend on a space; short
    texts are then counted word by word, which is several times faster.
    No begin or end tokens are added.  The strings of special tokens within a
    text count as the tokenizer treats them by default: as one token each.
    NULL and empty texts have no tokens.  Repeated rows and rows without an id
    are counted like any other, and further columns are ignored.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("overlap_chars must lie between 0 and chunk_chars")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode, margin = encoder(tokenizer), longest_special(tokenizer)
        whole = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = WordCounts(tokenizer).of if words_apart else whole
        for batch in batches:
            counts, texts, at, size = np.zeros(len(batch), np.int64), [], [], 0

            def finish() -> None:
                if texts:
                    counts[at] = count(texts)
                    texts.clear()
                    at.clear()

            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                if len(text) > chunk_chars:
                    counts[i] = count_in_chunks(text, encode, margin, chunk_chars, overlap_chars)
                elif text:
                    texts.append(text)
                    at.append(i)
                    size += len(text)
                    if size > CHARS_AT_ONCE:
                        finish()
                        size = 0
            finish()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", "text", n_bytes) \
        .mapInArrow(run, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint") \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE), words_apart=True)
