"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaflow.llm.common import store


def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs (node, other) with the node's least neighbour, itself included.

    The minimum is aggregated before its join, so that a node with very many links
    is neither one window nor one group of rows."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def _linked(pairs: DataFrame, node: str, root: str) -> DataFrame:
    return pairs.select(F.col(node).alias("node"), F.col(root).alias("other")).where(
        "node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other; bigint) but the roots:
    the root is the component's least node.

    Alternates two steps until nothing changes: link every greater neighbour of a
    node to the node's least neighbour, then every smaller one.  Each step keeps the
    components and at most the number of links; the links end as stars.  Every round
    is written to the shared folder, which also cuts the lineage."""
    pairs = store(_linked(links, "node", "other"), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = _linked(_with_least(both).where("other > node"), "other", "least")
        down = large.select(F.greatest("node", "other").alias("node"),
                            F.least("node", "other").alias("other")).distinct()
        small = _with_least(down)
        pairs = store(_linked(small, "other", "least").unionByName(
            _linked(small, "node", "least")).distinct(), "links")
        seen = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == state:
            return pairs.withColumnRenamed("other", "root")
        state = seen
