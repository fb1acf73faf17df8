"""Best-fit packing of documents into training sequences of several permitted lengths.

A document becomes its UTF-8 bytes and one end mark, the tokens of a byte-level
model, so its length needs no tokenizer; another measure can be passed in.
Documents longer than the largest length are cut into pieces.

Each task packs the documents it reads, a bounded group at a time, so nothing
is shuffled and a lost task is simply run again.  Within a group, pieces are
placed from long to short.  A piece goes to the open sequence that it fills
best.  If none fits, a new one is opened with the permitted length of least
cost for the lengths still waiting.  At the end every sequence shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.tables import read_table

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
# Documents packed together: enough for full sequences, little for a task's memory.
GROUP_DOCS = 20_000
# Bytes of texts that a task holds at once, besides its last batch, when sequences carry their contents.
GROUP_BYTES = 64_000_000
# Tokens that a sequence costs besides its length, for the work that each one adds.
FIXED_COST = 64


def opening_length(piece: int, waiting: Sequence[int], lengths: Sequence[int]) -> int:
    """The permitted length with the least cost per token placed, for ``piece`` and what may follow.

    ``waiting`` holds the shorter pieces in ascending order.  Each candidate
    is filled greedily with the longest of them that still fit.
    """
    best, best_cost = lengths[-1], float("inf")
    for length in lengths:
        if length < piece:
            continue
        room, at = length - piece, len(waiting)
        while room and (at := bisect_left(waiting, room + 1, 0, at)):
            at -= 1
            room -= waiting[at]
        cost = (length + FIXED_COST) / (length - room)
        if cost < best_cost:
            best, best_cost = length, cost
    return best


def pack(sizes: Sequence[int], lengths: Sequence[int] = SEQUENCE_LENGTHS) -> list[tuple[int, list[int]]]:
    """Pack pieces of the given sizes; return ``(length, positions of its pieces)`` per sequence."""
    order = sorted(range(len(sizes)), key=lambda i: (sizes[i], -i))
    waiting = [sizes[i] for i in order]
    contents: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # free room and number of each open sequence, ascending
    while order:
        i, size = order.pop(), waiting.pop()
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = opening_length(size, waiting, lengths), len(contents)
            contents.append([])
        contents[number].append(i)
        if room > size:
            insort(rooms, (room - size, number))
    used = [sum(sizes[i] for i in c) for c in contents]
    return [(lengths[bisect_left(lengths, n)], c) for n, c in zip(used, contents)]


def packed_sequences(docs: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS, size: Column | None = None,
                     group_docs: int = GROUP_DOCS, contents: bool = False) -> DataFrame:
    """Training sequences that hold every token of every document exactly once.

    Returns one row per sequence: its permitted ``sequence_length``, the tokens
    ``used``, and ``pieces``, an array of ``doc_id, start, length`` in order,
    in tokens of the document.  ``size`` is a document's length in tokens; by
    default UTF-8 bytes and one end mark, so NULL and empty texts are a single
    mark.  Documents of size zero or less are left out.  Repeated rows are
    packed as often as they occur.  Columns other than ``doc_id`` and ``text``
    are ignored unless ``size`` uses them.

    With ``contents``, each piece also has its UTF-8 bytes as ``content``.  The
    last piece of a document is one token longer than that, for the end mark.
    This needs the default ``size``.
    """
    if contents and size is not None:
        raise ValueError("contents are bytes, so they need the default size")
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError("lengths must be positive")
    largest = lengths[-1]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if size is None else size
    id_type = docs.schema["doc_id"].dataType.simpleString()

    fields = ("doc_id", "start", "length", "content")[:3 + contents]

    def packed(ids: list, sizes: list[int], texts: list[bytes | None], schema: pa.Schema) -> pa.RecordBatch:
        pieces = [(i, start, min(largest, n - start), (text or b"")[start:start + largest])
                  for i, n, text in zip(ids, sizes, texts) for start in range(0, n, largest)]
        rows = [{"sequence_length": length, "used": sum(pieces[p][2] for p in content),
                 "pieces": [dict(zip(fields, pieces[p])) for p in content]}
                for length, content in pack([p[2] for p in pieces], lengths)]
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, texts, schema = [], [], [], None
        for batch in batches:
            types = (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary())
            schema = schema or pa.schema([("sequence_length", pa.int64()), ("used", pa.int64()),
                                          ("pieces", pa.list_(pa.struct(list(zip(fields, types)))))])
            ids += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
            texts += batch.column(2).to_pylist() if contents else [None] * len(batch)
            while len(ids) >= group_docs:
                yield packed(ids[:group_docs], sizes[:group_docs], texts[:group_docs], schema)
                ids, sizes, texts = ids[group_docs:], sizes[group_docs:], texts[group_docs:]
            if contents and sum(sizes) >= GROUP_BYTES:
                yield packed(ids, sizes, texts, schema)
                ids, sizes, texts = [], [], []
        if ids:
            yield packed(ids, sizes, texts, schema)

    text = [F.col("text").cast("binary").alias("text")] if contents else []
    return docs.select("doc_id", size.cast("bigint").alias("size"), *text).where("size > 0").mapInArrow(
        run, f"sequence_length bigint, used bigint, pieces array<struct<doc_id: {id_type}, start: bigint, length: bigint"
             f"{', content: binary' if contents else ''}>>")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return packed_sequences(read_table(spark, data_dir, "documents"))
