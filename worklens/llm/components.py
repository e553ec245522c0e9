"""Connected components of a large undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.sources.store import ensure_checkpoint_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the edges ``u, v`` (whole numbers): the least node it reaches.

    Each round links the larger neighbours of every node, then its smaller ones, to the least of them,
    until every node hangs on its component's least node. Rounds grow with the logarithm of the graph's
    size and each is checkpointed. Self-links only name a node; a table without edges has no labels.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges = links.where("u <> v")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (both.where("v > u").join(_least_neighbour(both), on="u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, on="u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(edges.select(F.col("u").alias("node"), F.col("v").alias("label")), on="node", how="left") \
        .select("node", F.coalesce("label", "node").alias("label"))
