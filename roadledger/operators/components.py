"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014): every node hands its neighbours on
to the smallest node it knows, until each component is a star around its
smallest node.  Rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.sources.workspace import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one type, in any order and with
    repeats.  Links from a node to itself and links with a NULL end are
    ignored; nodes without links do not appear.  Text nodes compare by bytes.

    The minima are written before they are joined back, so both sides of each
    join are plain shuffles and adaptive execution can split the neighbours of
    one very large star over many tasks.
    """
    edges = staged(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges))
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return nodes.unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the links; both stay once every component is a star."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of its neighbours and itself."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = staged(both.groupBy("node").agg(F.min("other").alias("least"))
                   .select("node", F.least("node", "least").alias("least")))
    return staged(both.filter("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = staged(edges.groupBy("high").agg(F.min("low").alias("least")))
    handed_on = (edges.join(least, "high").filter("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
    own = least.select("high", F.col("least").alias("low"))
    return staged(handed_on.unionByName(own).distinct())
