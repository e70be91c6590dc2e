"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import loop_tables
from tillroll.workspace import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its component, given edges between integer ids `a` and `b`.

    Root nodes are omitted from the output. The number of iterations is logarithmic in the component size. A node's
    neighbours are only ever aggregated to their minimum, so high-degree nodes do not cause skewed tasks.
    """
    edges = materialize(_orient_edges(pairs))
    if _is_forest_of_stars(edges):
        return edges
    with loop_tables(pairs.sparkSession) as checkpoint:
        while True:
            edges = checkpoint(_small_star(materialize(_large_star(edges))))
            if _is_forest_of_stars(edges):
                return materialize(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"])
    return _orient_edges(
        joined.select(
            F.explode(F.array("node", "root")).alias("a"), F.col("least").alias("b")
        )
    )


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.filter(F.col("a") != F.col("b"))
    return edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("links") > 1)).count() == 0
