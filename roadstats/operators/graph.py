"""Connected components of an undirected graph held as a DataFrame of edges.

The alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), expressed as
DataFrame aggregations and joins:

* large-star: every node links its larger neighbours to the smallest node
  of its neighbourhood;
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Rounds repeat until every component is a star around its smallest node,
which takes a logarithmic number of rounds in practice, however long the
chains.  Each round's edges are written to the session's working folder, so
lineage stays short and a lost executor only repeats one round.
No step emits all pairs of a neighbourhood: the work per round is linear in
the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.session import materialize


def _ab():
    return F.col("a"), F.col("b")


def _large_star(edges: DataFrame) -> DataFrame:
    ca, cb = _ab()
    both = edges.select("a", "b").union(edges.select(cb.alias("a"), ca.alias("b"))).distinct()
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.where(cb > ca).join(smallest, "a")
            .select(cb.alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    ca, cb = _ab()
    down = edges.select(F.greatest(ca, cb).alias("a"), F.least(ca, cb).alias("b")).distinct()
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    leaves = (down.join(smallest, "a").select(cb.alias("a"), F.col("m").alias("b"))
              .where(ca != cb))
    centres = smallest.select("a", F.col("m").alias("b"))
    return leaves.union(centres).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node has at most one parent and no parent has a parent."""
    ca, cb = _ab()
    two_parents = edges.groupBy("a").count().where(F.col("count") > 1).select("a")
    chained = edges.join(edges.select(ca.alias("b")).distinct(), "b", "left_semi").select("a")
    return two_parents.union(chained).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node, ``component`` being the smallest
    node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``
    (node ids, order irrelevant).  Isolated nodes are their own component.
    Rounds go on until every component is found, however long its chains.
    """
    ca, cb = _ab()
    down = edges.select(F.greatest(ca, cb).alias("a"), F.least(ca, cb).alias("b"))
    current = materialize(down.where(ca != cb).distinct(), "edges")
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)), "edges")
    parents = current.select(ca.alias("node"), cb.alias("parent"))
    return (nodes.select("node").distinct().join(parents, "node", "left")
            .select("node", F.coalesce("parent", "node").alias("component")))
