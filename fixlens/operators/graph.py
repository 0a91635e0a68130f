"""Connected components of the issue-link graph.

The alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum and a join over the edge list, and the number of rounds
grows with the logarithm of the graph size, not with its diameter. Each
round's edges are checkpointed to the session's checkpoint folder, which
cuts the lineage and survives lost executors. Only a boolean per round
reaches the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _symmetric(edges)
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.join(least, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    both = _symmetric(edges)
    down = both.where(F.col("dst") < F.col("src"))
    least = down.groupBy("src").agg(F.min("dst").alias("m"))
    star = down.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = least.select("src", F.col("m").alias("dst"))
    return star.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the least node of its connected set, and the set's size.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (both
    nodes, direction ignored). Returns ``node``, ``group_key``, ``group_size``.
    """
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        same = nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.groupBy("src").agg(F.min("dst").alias("label"))
    labelled = nodes.join(labels, nodes["node"] == labels["src"], "left").select(
        "node", F.least(F.coalesce("label", "node"), F.col("node")).alias("group_key")
    )
    sizes = labelled.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_key").select("node", "group_key", "group_size")
