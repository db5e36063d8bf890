"""Connected components of an undirected graph given as DataFrames.

Min-label propagation with the large-star / small-star rounds of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014): every round
is a pair of joins and aggregations over the edge list, and the number of
rounds grows with the logarithm of the component size, not its diameter. The
edge list is checkpointed every few rounds so lineage stays short and a lost
executor recomputes at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the smallest node
    of its neighbourhood (the node included)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (both.join(mins, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = oriented.join(mins, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 1,
                         max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node in ``nodes`` or ``edges``, the
    component named by its smallest node (string order).

    ``edges`` has string columns ``src``, ``dst``; ``nodes`` a string column
    ``node`` (nodes without edges). Needs a checkpoint directory.
    """
    cur = (edges.where(F.col("src") != F.col("dst"))
           .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
           .distinct())
    last = None
    for i in range(max_rounds):
        nxt = _small_star(_large_star(cur))
        if (i + 1) % checkpoint_every == 0:
            nxt = nxt.checkpoint(eager=True)
        # Converged when the edge set no longer changes; compared in full only
        # once its size and checksum stay the same.
        state = nxt.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        same = state == last and nxt.exceptAll(cur).isEmpty() and cur.exceptAll(nxt).isEmpty()
        cur, last = nxt, state
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At the fixed point every edge points from a node to its component's minimum.
    labelled = cur.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = cur.select(F.col("dst").alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    known = labelled.unionByName(roots)
    singles = nodes.join(known, "node", "left_anti").withColumn("component", F.col("node"))
    return known.unionByName(singles).distinct()
