"""Connected components of a graph held as a table of links.

Two alternating steps rewire every node to the smallest node it can see until
nothing changes (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). Each step is a grouped minimum, which combines before the
shuffle, and a join whose second side has one row a node, so a hub with very
many links is split by adaptive execution. Nothing is collected: the driver
sees one count and one checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrlake.llm.tables import stored


def _oriented(pairs: DataFrame) -> DataFrame:
    """Links as (high, low), without loops and repeats."""
    return (
        pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high <> low")
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.selectExpr("high AS node", "low AS other").unionAll(
        links.selectExpr("low AS node", "high AS other")
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        both.join(smallest, "node")
        .where("other > node")
        .select(F.col("other").alias("a"), F.least("node", "smallest").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = links.join(smallest, "high").where("low <> smallest")
    return moved.selectExpr("low AS a", "smallest AS b").unionAll(
        smallest.selectExpr("high AS a", "smallest AS b")
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every linked node; a component is named by its smallest node.

    ``links`` may hold repeats, loops and both directions. Links with a NULL end
    say nothing and are ignored; a node without a link to another node is not
    returned (it is its own component). An empty table gives an empty result.
    """
    present = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    stars = stored(_oriented(present), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = stored(_oriented(_small_star(_oriented(_large_star(stars)))), "links")
    members = stars.selectExpr("high AS node", "low AS component")
    return members.unionAll(stars.selectExpr("low AS node", "low AS component").distinct())
