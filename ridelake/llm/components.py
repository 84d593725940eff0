"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import stored



def _to_smallest(links: DataFrame, label: str) -> DataFrame:
    """Each node's neighbours, with the smallest id among them and the node: near, node, least.

    The smallest ids are stored before they are joined back, so Spark can split
    the join where one node has a large share of the links.
    """
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), f"{label}-least")
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node can reach: columns node and component.

    ``links`` (stored) has long columns a and b with ``b < a``. Two steps take turns until
    nothing changes, which takes a number of turns that grows with the
    logarithm of the longest chain: every node links its larger neighbours to
    its smallest one, then its smaller neighbours to the smallest one. Nodes
    without links are not returned.
    """
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _to_smallest(both, "large-star")
        links = stored(
            near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "large-star"
        )
        near = _to_smallest(links, "small-star")
        moved = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(near.select("a", F.col("least").alias("b")).unionByName(moved).distinct(), "small-star")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
