"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(members: DataFrame, node: str, key: str) -> DataFrame:
    """Link every member of a key group to the group's smallest node.

    A group of n members gives n - 1 edges instead of n^2 / 2 pairs, and the
    group minimum comes from a partially aggregated group-by, so one very
    large group is no harder than many small ones.
    """
    m = members.filter(F.col(key).isNotNull() & F.col(node).isNotNull()).select(node, key)
    hubs = m.groupBy(key).agg(F.min(node).alias("hub"))
    return m.join(hubs, key).filter(F.col(node) != F.col("hub")).select(F.col(node).alias("src"), F.col("hub").alias("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has src and dst. In each round a node takes the smallest label
    among its neighbours, hands it on to the node that its old label names, and
    then takes that label's own label. Distances to the smallest node shrink by
    a factor each round, so long chains take few rounds. Each round is cut with
    ``checkpoint()`` into the session's checkpoint folder, so a lost executor
    never replays earlier rounds.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("src").agg(F.min("dst").alias("m")).select(F.col("src").alias("node"), F.least("m", "src").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        moved = labels.join(offers, "node").filter(F.col("offer") < F.col("label")).select("node", "label", "offer").checkpoint()
        if moved.isEmpty():
            return labels
        handed = moved.select("node", "offer").unionByName(moved.select(F.col("label").alias("node"), "offer"))
        nearer = labels.join(handed.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left").select("node", F.least("label", F.coalesce("offer", "label")).alias("label")).checkpoint()
        named = nearer.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = nearer.join(named, "label").select("node", F.col("next").alias("label")).checkpoint()
