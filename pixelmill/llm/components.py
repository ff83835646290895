"""Compute the connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from pixelmill import workspace
from pixelmill.operators.joins import lookup_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each non-root ``node`` to ``root``, the minimum node in its component.

    Every edge points from a node to a smaller parent. Each iteration keeps a node's minimum parent, hooks its
    other parents onto that one and applies pointer jumping, until every component is a star. The edge count
    never grows, and a node's neighbours are never collected in one place.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    directed_df = pairs_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    with workspace.staging(pairs_df.sparkSession) as keep:
        edges_df = workspace.stage(directed_df.filter(node != parent))
        while True:
            min_parents_df = workspace.stage(
                edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
            )
            joined_df = lookup_join(edges_df, min_parents_df, ["node"])
            grandparents_df = min_parents_df.toDF("lowest", "grandparent")
            updated_df = lookup_join(
                joined_df, grandparents_df, ["lowest"], "left", keys_like=min_parents_df
            ).select(
                when(parent == min_parent, node).otherwise(parent).alias("node"),
                coalesce("grandparent", min_parent).alias("parent"),
                ((parent != min_parent) | isnotnull("grandparent")).alias("moved"),
            )
            edges_df = workspace.stage(
                updated_df.groupBy("node", "parent").agg(
                    bool_or("moved").alias("moved")
                )
            )
            if edges_df.filter("moved").isEmpty():
                return keep(edges_df.select("node", parent.alias("root")))
