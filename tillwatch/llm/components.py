"""Connected components for grouping directly or transitively linked items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import join_lookup


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) pairs to its `root`, its component's smallest node.

    Root nodes have no row of their own in the result.
    """
    edges = pairs.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    return connected_components(edges).withColumnRenamed("parent", "root")


def add_component_root(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Add each node's component `root`. A node missing from `roots` is its own root."""
    joined_df = join_lookup(
        df, roots.withColumnRenamed("node", node_column), [node_column]
    )
    return joined_df.withColumn("root", F.coalesce("root", node_column))


def assign_component_ids(
    nodes: DataFrame, node_column: str, roots: DataFrame
) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in the node's component, and the `leads` flag.

    `leads` marks exactly one representative per component: the node with that ID, with ties broken
    by the smallest `digest`. If all IDs in a component are null, its `component_id` is null.
    """
    sort_key = F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "digest")
    members = add_component_root(nodes, node_column, roots)
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return join_lookup(members, representatives, ["root"]).select(
        *nodes.columns,
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )
