"""Connected components via union-find over an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from folioguard.llm.steps import hash_join, store_counting


def union_find(links: DataFrame) -> DataFrame:
    """Find the connected components of ``links``, a materialized table of undirected edges (``node``, ``parent``).

    Returns ``node`` and ``parent`` for every non-root node, where ``parent`` is the root: the component's smallest node.
    Nodes may be of any orderable type. Duplicate edges, self-loops and edges with a null endpoint have no effect.

    In each iteration, every node takes its smallest neighbour as parent, jumps to its grandparent (pointer jumping),
    and reattaches its other edges to the parents. The edge count never grows, path lengths halve, and each iteration
    is materialized in the shared directory.
    """
    is_min_edge = col("parent") == col("least")
    while True:
        links = links.where("node != parent").select(
            greatest("node", "parent"), least("node", "parent")
        )
        links = links.toDF("node", "parent")
        parents = links.groupBy("node").agg(F.min("parent").alias("least"))
        with_parents = hash_join(
            hash_join(links, parents, "node"),
            parents.toDF("parent", "above"),
            "parent",
            "left",
        )
        updated_links = with_parents.select(
            when(is_min_edge, col("node")).otherwise(col("least")).alias("node"),
            coalesce("above", "parent").alias("parent"),
            (~is_min_edge | isnotnull("above")).alias("has_moved"),
        )
        links, changed_count = store_counting(updated_links, "has_moved")
        if not changed_count:
            return links.select("node", "parent").distinct()


def with_component(rows: DataFrame, forest: DataFrame) -> DataFrame:
    """Add a ``component`` column with the root of each row's ``node`` in ``forest``, the output of ``union_find``."""
    return (
        hash_join(rows, forest, "node", "left")
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )
