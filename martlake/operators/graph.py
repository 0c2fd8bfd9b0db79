"""Connected components, and those of the bought-together product graph.

Products are nodes; two products are joined when they appear in the same
order. Each order is linked as a star, every product to the order's least
product, which connects the same components with one edge per line instead
of one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import stored


def star_edges(lines: DataFrame) -> DataFrame:
    """Edges (src, dst), each product of an order to the order's least product."""
    baskets = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    hubs = baskets.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    linked = baskets.join(hubs, "order_id").filter(F.col("product_id") != F.col("hub"))
    return linked.select(F.col("product_id").alias("src"), F.col("hub").alias("dst")).distinct()


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang larger neighbours, then smaller ones, on the least node that each node knows.

    ``edges`` has ``node`` > ``least``; so has the result.
    """
    ends = edges.unionByName(edges.select(F.col("least").alias("node"), F.col("node").alias("least")))
    known = ends.groupBy("node").agg(F.min("least").alias("_min"))
    larger = (
        ends.join(known, "node")
        .filter(F.col("least") > F.col("node"))
        .select(F.col("least").alias("node"), F.least("_min", "node").alias("least"))
        .distinct()
    )
    known = larger.groupBy("node").agg(F.min("least").alias("_min"))
    smaller = (
        larger.join(known, "node")
        .filter(F.col("least") != F.col("_min"))
        .select(F.col("least").alias("node"), F.col("_min").alias("least"))
    )
    return smaller.unionByName(known.withColumnRenamed("_min", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` = the least node reachable from it, for every node but the least ones themselves.

    ``edges`` has ``src`` and ``dst``, in any direction and number. Large and
    small stars alternate: every round links each node to the least node it
    knows of and hands that knowledge to its neighbours, so the rounds grow
    with the logarithm of the longest path, not with its length. No step
    gathers a node's neighbours; it only takes their minimum. Each round is
    stored, which keeps plans short.
    """
    linked = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("least")
    )
    current = stored(linked.distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.withColumnRenamed("least", "component")
        before = state
        current = stored(_stars(current), "components")


def product_copurchase_components(lines: DataFrame) -> DataFrame:
    """Each product with its component's least product and the component's size."""
    products = lines.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    found = connected_components(star_edges(lines)).withColumnRenamed("node", "product_id")
    members = products.join(found, "product_id", "left").select(
        "product_id", F.coalesce("component", "product_id").alias("component_id")
    )
    sizes = members.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component_id").select("product_id", "component_id", "component_size")
