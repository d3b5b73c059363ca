"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from shelfmark.llm.corpus import aggregate_for_skew_join
from shelfmark.session import checkpoint_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by the root (the smallest reachable node).

    ``pairs`` is a two-column undirected edge list; self-loops, duplicates and nulls are ignored. The edge
    count never grows, and a component of n nodes takes O(log^2 n) iterations at worst. A node's neighbors
    are only ever aggregated to their minimum, so no task has to hold a whole component in memory.
    """
    src, dst = (col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges, metrics = checkpoint_with_metrics(edges, unsettled=count("*"))
    while metrics["unsettled"]:
        min_parents = aggregate_for_skew_join(edges, ["node"], lowest=F.min("parent"))
        # Large star: redirect each edge from its parent to that parent's minimum parent.
        large_star = edges.join(
            min_parents.withColumnRenamed("node", "parent"), "parent", "left"
        ).select(
            "node",
            coalesce("lowest", "parent").alias("parent"),
            col("lowest").isNotNull().alias("moved"),
        )
        large_star = large_star.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        # Small star: keep each node's minimum parent and attach its other parents to that minimum.
        joined = large_star.join(
            aggregate_for_skew_join(large_star, ["node"], lowest=F.min("parent")),
            "node",
        )
        is_reparented = col("parent") != col("lowest")
        edges = joined.select(
            when(is_reparented, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest").alias("parent"),
            (col("moved") | is_reparented).alias("moved"),
        )
        edges, metrics = checkpoint_with_metrics(edges, unsettled=count_if("moved"))
    return edges.select("node", col("parent").alias("component"))
