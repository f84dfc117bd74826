"""Graph measures over edge tables: connected components and weighted influence.

Both repeat a pass over the edges until the result settles.  Every pass is
written to the shared checkpoint folder, and the driver learns a few numbers
about it, observed during the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, write_counted

# Chance that a reader follows a link rather than starting anew anywhere.
FOLLOW = 0.85
# Passes end once no influence changes by more than this share of itself.  What
# is left shrinks by FOLLOW per pass, so the final error is below 0.01 %.
SETTLED = 1e-5


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id of each linked node's component: ``id``, ``component``.

    ``links`` has ``a`` and ``b``; direction and repeats don't matter.  Every
    round takes the least label of all neighbours and then that label's own
    label, so long chains shrink quickly.
    """
    spark = links.sparkSession
    edges = cut_lineage(links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other"))).distinct(), "edges")
    labels = cut_lineage(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "components")
    while True:
        near = (edges.join(labels.select(F.col("id").alias("other"), "component"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        after = (labels.join(near, "id")
                 .select("id", F.col("component").alias("old"), F.least("component", "near").alias("step"))
                 .join(labels.select(F.col("id").alias("step"), F.col("component").alias("next")), "step")
                 .select("id", F.least("step", "next").alias("component"), "old"))
        path, seen = write_counted(after, "components", changed=F.count_if(F.col("component") != F.col("old")))
        labels = spark.read.parquet(path).select("id", "component")
        if not seen["changed"]:
            return labels


def influence(edges: DataFrame, follow: float = FOLLOW, settled: float = SETTLED) -> DataFrame:
    """Long-run share of visits of each node: ``id``, ``influence``; they sum to 1.

    ``edges`` has one row per pair ``source``, ``target`` with a positive
    ``weight``.  A reader moves from a node to one of its targets, in
    proportion to the weights, with probability ``follow``.  Otherwise, and
    always where there is no target, the next node is any, all equally likely.
    """
    spark = edges.sparkSession
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = cut_lineage(edges.join(totals, "source").select(
        "source", "target", (F.col("weight") / F.col("total")).alias("share")), "shares")
    nodes = (shares.select(F.col("source").alias("id"), F.lit(False).alias("idle"))
             .unionByName(shares.select(F.col("target").alias("id"), F.lit(True).alias("idle")))
             .groupBy("id").agg(F.min("idle").alias("idle")))
    path, seen = write_counted(nodes, "nodes", rows=F.count(F.lit(1)), idle=F.count_if("idle"))
    count, idle = seen["rows"], seen["idle"] / max(1, seen["rows"])
    state = spark.read.parquet(path).withColumn("influence", F.lit(1.0 / max(1, count)))
    change = float("inf") if count else 0.0
    while change > settled:
        arriving = (shares.join(state.select(F.col("id").alias("source"), "influence"), "source")
                    .groupBy(F.col("target").alias("id")).agg(F.sum(F.col("share") * F.col("influence")).alias("arriving")))
        anywhere = (1 - follow + follow * idle) / count
        after = (state.withColumnRenamed("influence", "old").join(arriving, "id", "left")
                 .withColumn("influence", F.lit(anywhere) + follow * F.coalesce("arriving", F.lit(0.0))))
        path, seen = write_counted(
            after.select("id", "idle", "old", "influence"), "influence",
            change=F.max(F.abs(F.col("influence") - F.col("old")) / F.col("influence")),
            idle=F.coalesce(F.sum(F.when(F.col("idle"), F.col("influence"))), F.lit(0.0)))
        change, idle = seen["change"], seen["idle"]
        state = spark.read.parquet(path).select("id", "idle", "influence")
    return state.select("id", "influence")
