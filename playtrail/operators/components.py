"""Connected components by iterative minimum-label propagation.

Each node starts labelled with itself.  Every round, a node takes the
smallest label among itself and its neighbours, then jumps to its label's
label (pointer jumping), which shortens long chains quickly.  Rounds repeat
until no label changes.  Each round is a join and a grouped minimum; the
labels are checkpointed to the shared checkpoint folder every round so the
lineage stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """Label every node that has an edge with the least node of its component.

    Returns ``node, component``.  Nodes must be comparable (strings compare
    in binary order).  Raises if the labels have not settled after
    ``max_rounds`` rounds, rather than returning a partial answer.
    """
    spark = edges.sparkSession
    from playtrail.session import shared_dir
    shared_dir(spark)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct() \
        .withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        via_neighbours = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("n_label"))
        step = labels.join(via_neighbours, "node", "left") \
            .select("node", F.least("label", F.coalesce("n_label", "label")).alias("label"))
        jumped = step.alias("s").join(step.alias("p"), F.col("s.label") == F.col("p.node"), "left") \
            .select(F.col("s.node").alias("node"),
                    F.least(F.col("s.label"), F.coalesce(F.col("p.label"), F.col("s.label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.alias("n").join(labels.alias("o"), "node") \
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
