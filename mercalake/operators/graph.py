"""Connected components of an undirected graph held as a DataFrame of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) end in a logarithmic number of rounds. Each round is a few
joins and aggregates over the links, which are never broadcast. Its result is written to the
shared folder, so a lost executor recomputes one round at most, and the table of the round
before is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercalake.session import StoredTables


def _toward_smallest(links: DataFrame) -> DataFrame:
    """(src, dst, smallest): every link with the smallest node among src and all it links to."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("smallest"))
    return links.join(smallest.hint("merge"), "src").withColumn("smallest", F.least("src", "smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node of the neighbourhood."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_toward_smallest(both).where("dst > src")
            .select(F.col("dst").alias("src"), F.col("smallest").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; links run from large to small."""
    near = _toward_smallest(links)
    return (near.select(F.explode(F.array("src", "dst")).alias("src"), F.col("smallest").alias("dst"))
            .where("src != dst").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; component is the smallest node of its component.

    `nodes` has a column `node`; `edges` has `src` and `dst` of the same orderable type. Links
    with a null end, and from a node to itself, connect nothing.
    """
    tables = StoredTables(nodes.sparkSession, "components")
    links = tables.store(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                         .where("src != dst AND src IS NOT NULL AND dst IS NOT NULL").distinct())
    state = None
    while True:
        following = tables.store(_small_star(_large_star(links)))
        before, state = state, following.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))"),
                                             F.expr("bit_xor(xxhash64(dst, src))")).first()
        tables.drop(links)
        links = following
        if state == before:
            break
    # Now every link runs from a node straight to its component's smallest node.
    return (nodes.select("node").distinct().join(links.withColumnRenamed("src", "node").hint("merge"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("component")))
