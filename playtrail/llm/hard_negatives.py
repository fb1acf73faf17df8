"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

A score is the inner product of two integer vectors.  Candidates are lifted onto
a sphere by one more coordinate that fills every norm up to the largest one.
There a cover tree groups them: a node's parts have centres chosen farthest
first, so that at each level the centres lie at least the covering radius apart.
On a sphere that radius is an angle, which bounds the inner products of all
rows below a node from both sides.  A search takes the most promising node
first, skips nodes that lie outside the wanted window of scores, and computes
the scores of the leaves that remain exactly.

Every task builds trees from the rows it reads, a bounded number at a time, and
searches them for all anchors of a block; the best rows of all tasks are then
merged.  Anchors are sent in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.storage import stored
from playtrail.session import run_dir

POSITIVES = 5
NEGATIVES = 3
# Scores of negatives, in percent of the positive's score.
WINDOW = (50, 95)
SCALE = 256
# Larger components count as this, so that scores of up to 512 components fit 64 bits.
MAX_COMPONENT = 1 << 27

ANCHORS_AT_ONCE = 50_000
TASK_ROWS = 8_192
TREE_ROWS = 4_096
LEAF_ROWS = 64
PARTS = 16
# Parts wider than this share of their node would exclude next to nothing: the node stays a leaf.
USEFUL_WIDTH = 0.9
SCORES_AT_ONCE = 2_000_000

_NOTHING = -(1 << 62)
FOUND_SCHEMA = "anchor_id bigint, slot int, found_id bigint, score bigint"


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id, label, vector`` with each component multiplied by ``scale`` and rounded down.

    Rows with a NULL id, label, vector or component, or one that is not finite, are left out.
    """
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    bound = lambda x: F.greatest(F.least(x, F.lit(MAX_COMPONENT)), F.lit(-MAX_COMPONENT))
    return rows.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                       F.col("vector").cast("array<double>").alias("vector")) \
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(~unusable) \
        .withColumn("vector", F.transform("vector", lambda x: bound(F.floor(x * scale)).cast("int")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if width * largest[0] * largest[1] < 1 << 53:  # exact in floating point, which is much faster
        return a.astype(float) @ b.T.astype(float)
    return a @ b.T


@dataclass
class Node:
    rows: np.ndarray
    centre: int
    angle: float
    parts: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[Node, float]:
    """A cover tree over the rows of a matrix, and the radius of the sphere they are lifted to."""
    flat = vectors.astype(float)
    square = (flat ** 2).sum(axis=1)
    radius = float(np.sqrt(square.max(initial=0))) or 1.0
    points = np.column_stack((flat, np.sqrt(np.maximum(radius ** 2 - square, 0)))) / radius

    def angles(rows: np.ndarray, centre: int) -> np.ndarray:
        gaps = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
        return 2 * np.arcsin(np.minimum(gaps / 2, 1))

    every = np.arange(len(points))
    root = Node(every, 0, float(angles(every, 0).max()))
    todo = [root]
    while todo:
        node = todo.pop()
        if len(node.rows) <= LEAF_ROWS or not node.angle:
            continue
        centre = node.centre  # a part keeps the centre of its node
        nearest, owner = np.full(len(node.rows), np.inf), np.zeros(len(node.rows), np.int64)
        centres = []
        while len(centres) < PARTS and centre is not None:
            gap = angles(node.rows, centre)
            closer = gap < nearest
            nearest[closer], owner[closer] = gap[closer], len(centres)
            centres.append(centre)
            farthest = int(nearest.argmax())
            centre = int(node.rows[farthest]) if nearest[farthest] else None
        if nearest.max() <= USEFUL_WIDTH * node.angle:
            for i, centre in enumerate(centres):
                mine = owner == i
                node.parts.append(Node(node.rows[mine], centre, float(nearest[mine].max())))
            todo += node.parts
    return root, radius


class Search:
    """The best rows of each anchor in up to several windows of scores, kept while trees pass by.

    ``low`` and ``high`` have a row per anchor and a column per window; an
    unused window is one whose ``low`` exceeds its ``high``.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 wanted: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.wanted, self.same_label = wanted, same_label
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((*low.shape, wanted), _NOTHING)
        self.found = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def needed(self, anchors: np.ndarray) -> np.ndarray:
        """The least score that could still enter each window's best rows."""
        return np.maximum(self.low[anchors], self.scores[anchors, :, -1])

    def take(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search the given rows."""
        root, radius = cover_tree(vectors)
        everyone = np.arange(len(self.ids))
        if labels.min() == labels.max():
            everyone = everyone[(self.labels == labels[0]) == self.same_label]
        waiting, number = [], 0
        nodes, anchors = [root], everyone
        while True:
            if nodes and len(anchors):
                cosine = products(self.vectors[anchors], vectors[[n.centre for n in nodes]]) / \
                    np.maximum(self.norms[anchors] * radius, 1e-300)[:, None]
                to_centre, width = np.arccos(np.clip(cosine, -1, 1)), np.array([n.angle for n in nodes])
                length = (self.norms[anchors] * radius)[:, None]
                slack = 1 + 1e-6 * length  # for rounding
                highest = length * np.cos(np.maximum(to_centre - width, 0)) + slack
                lowest = length * np.cos(np.minimum(to_centre + width, np.pi)) - slack
                for i, node in enumerate(nodes):
                    number += 1
                    heapq.heappush(waiting, (-highest[:, i].max(), number, node, anchors, highest[:, i], lowest[:, i]))
            if not waiting:
                return
            _, _, node, anchors, highest, lowest = heapq.heappop(waiting)
            inside = ((highest[:, None] >= self.needed(anchors)) & (lowest[:, None] <= self.high[anchors])).any(axis=1)
            anchors, nodes = anchors[inside], node.parts
            if not nodes and len(anchors):
                rows = node.rows
                step = max(1, SCORES_AT_ONCE // len(rows))
                for i in range(0, len(anchors), step):
                    self._verify(anchors[i:i + step], ids[rows], labels[rows], vectors[rows])

    def _verify(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors[anchors], vectors)
        usable = (labels == self.labels[anchors][:, None]) == self.same_label
        if self.same_label:
            usable &= ids != self.ids[anchors][:, None]
        needed = self.needed(anchors)
        for window in range(self.low.shape[1]):
            hit = (scores >= needed[:, window, None]) & (scores <= self.high[anchors, window, None]) & usable
            at, row = np.nonzero(hit)
            if len(at):
                self._keep(window, anchors[at], scores[at, row].astype(np.int64), ids[row])

    def _keep(self, window: int, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(anchors)
        who = np.concatenate((np.repeat(touched, self.wanted), anchors))
        scores = np.concatenate((self.scores[touched, window].ravel(), scores))
        ids = np.concatenate((self.found[touched, window].ravel(), ids))
        order = np.lexsort((ids, -scores, who))
        first = np.searchsorted(who[order], touched)  # everyone has at least ``wanted`` rows here
        best = order[first[:, None] + np.arange(self.wanted)]
        self.scores[touched, window], self.found[touched, window] = scores[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores != _NOTHING)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(self.found[anchor, window, place]),
             pa.array(self.scores[anchor, window, place])], ["anchor_id", "slot", "found_id", "score"])


def best_rows(candidates: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, wanted: int,
              same_label: bool) -> DataFrame:
    """The first ``wanted`` rows in each window of each anchor, highest scores first, then smallest ids."""
    sent = candidates.sparkSession.sparkContext.broadcast(
        (anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"]).astype(np.int32), low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = sent.value
        search = Search(ids, labels, vectors.astype(np.int64), low, high, wanted, same_label)
        for batch in batches:
            for i in range(0, len(batch), TREE_ROWS):
                part = batch.slice(i, TREE_ROWS)
                search.take(part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(2)))
        yield search.rows()

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return candidates.select("id", "label", "vector").mapInArrow(run, FOUND_SCHEMA) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``rows`` holds ``id, label, vector``; ``is_anchor`` is a condition on
    ``id`` and ``label``.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  For each of them, the result
    holds the first ``negatives`` rows of other labels that score between the
    two percentages of the positive's score, both included.  Equal scores are
    ordered by id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a NULL id, label, vector or component, or with
    one that is not finite, take no part.  A missing component of a shorter
    vector counts as zero.  Rows that repeat an id are rows of their own, but
    never positives of an anchor with that id; of several anchors with one id, the
    one with the smallest label and vector counts.  Further columns are ignored.
    """
    spark = rows.sparkSession
    usable = stored(integer_vectors(rows, scale), "vectors")
    n_tasks = 1 + usable.count() // TASK_ROWS
    # Rows of one label lie together, and common labels are spread over several tasks.
    usable = stored(usable.repartitionByRange(n_tasks, "label", F.xxhash64("id")).sortWithinPartitions("label"), "candidates")
    anchors = usable.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    n_blocks = 1 + anchors.count() // ANCHORS_AT_ONCE
    folder = run_dir(spark, "hard_negatives")
    for block in range(n_blocks):
        mine = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        everything = np.full((len(mine), 1), 1 << 62)
        best = stored(best_rows(usable, mine, -everything, everything, positives, True), "positives")
        # Bounded like the block: a few scores for each of its anchors.
        low, high = np.ones((len(mine), positives), np.int64), np.zeros((len(mine), positives), np.int64)
        place = {anchor: i for i, anchor in enumerate(mine["id"].to_pylist())}
        for anchor, rank, score in best.select("anchor_id", "rank", "score").toArrow().to_pandas().itertuples(index=False):
            low[place[anchor], rank - 1] = -(-window[0] * score // 100)
            high[place[anchor], rank - 1] = window[1] * score // 100
        found = best_rows(usable, mine, low, high, negatives, False)
        found.join(best.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("found_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["anchor_id", "slot"]) \
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")) \
            .write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
