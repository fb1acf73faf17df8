"""Streams whose every micro-batch changes stored tables exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtrail.sinks.stored_tables import State, StoredTable


class StreamTables:
    """Tables that one stream writes, with the stream's checkpoint beside them.

    Each batch adds and drops folders of several tables in one step, which also
    stores the batch's number.  A batch that Spark repeats after a failure is
    recognised by it.  The checkpoint and the tables belong together: a stream
    that has lost one of them must not go on with the other.
    """

    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        self.spark, self.checkpoint = spark, f"{root}/checkpoint"
        self.tables = {n: StoredTable(spark, f"{root}/{n}", f"{root}/_states") for n in names}
        self.progress = StoredTable(spark, f"{root}/progress", f"{root}/_states")

    def __getitem__(self, name: str) -> StoredTable:
        return self.tables[name]

    def _query(self) -> str:
        return json.loads(self.spark.read.text(f"{self.checkpoint}/metadata").first().value)["id"]

    def start(self, stream: DataFrame, step: Callable[[DataFrame, State], tuple[list, list]], **trigger):
        """Start the stream; ``step`` turns a batch into ``(table, folder)`` pairs to add and entries to drop."""

        def run(batch: DataFrame, number: int) -> None:
            seen, query = self.progress.state(), self._query()
            done = [entry.split() for entry in seen.of(self.progress)]
            if done and done[0][0] != query:
                raise RuntimeError("these tables belong to another checkpoint")
            if done and int(done[0][1]) >= number:
                return
            added, dropped = step(batch, seen)
            dropped += [f for f in seen.folders if f[0] == self.progress.name]
            self.progress.switch([*added, (self.progress, f"{query} {number}")], dropped)

        return stream.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(run) \
            .trigger(**trigger or {"availableNow": True}).start()
