"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b`` of one comparable type; direction,
    repeats and self-links do not matter, and links with a null end are
    ignored. Returns ``node, component`` for every node that is not itself the
    smallest of its component; all other nodes are their own component.

    Alternates two steps until nothing changes: every node's larger
    neighbours move to its smallest neighbour, then its smaller neighbours do.
    Each round about halves the distances, and reads the links the round
    before has written.
    """
    tree = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b and a is not null and b is not null")
        .distinct()
    )
    seen = None
    while True:
        state = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == seen or not state[0]:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tree = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
