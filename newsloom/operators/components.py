"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from newsloom.storage import IterationMaterializer


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Roots themselves get no row.

    ``edges`` has two columns of node ids. In each iteration a node takes its smallest neighbour as its parent. The edge
    to the parent is then shortcut to the grandparent, and every other edge is moved to the parents of its endpoints
    (based on the connect, shortcut and alter steps of Liu and Tarjan, 2019). Path lengths halve with every iteration,
    the number of edges never grows, and no component has to fit in a single task.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edge_materializer = IterationMaterializer("edges")
    parent_materializer = IterationMaterializer("parents")
    edges = edge_materializer.store(edges.filter(col("high") != col("low")))
    while True:
        parents = parent_materializer.store(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        new_source = when(is_parent_edge, col("high")).otherwise(col("parent"))
        new_target = coalesce("low_parent", "low")
        updated_edges = (
            edges_with_parents.filter(new_source != new_target)
            .select(
                greatest(new_source, new_target).alias("high"),
                least(new_source, new_target).alias("low"),
                (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
            )
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, moved_count = edge_materializer.store_measured(
            updated_edges, count_if("moved")
        )
        edges = edges.drop("moved")
        if not moved_count:
            return edges.toDF("node", "root")
