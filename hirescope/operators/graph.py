"""Root finding and connected components for graphs with paths of any length.

Both algorithms run until convergence, with an iteration count logarithmic in the longest path.
Each iteration joins materialized tables, so losing an executor only recomputes that iteration,
and high-degree nodes can be detected up front and their edges salted across tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.lookups import skew_aware_join
from hirescope.sources.scratch import materialize


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given acyclic (`node`, `parent`) edges.

    A root is a node with no row of its own. Uses pointer jumping, which doubles the distance
    covered on each iteration.
    """
    pointers = materialize(
        parents.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
            F.lit(False).alias("settled"),
        )
    )
    while not (unresolved := pointers.filter(~F.col("settled"))).isEmpty():
        next_hops = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("onward"),
        )
        updated = skew_aware_join(unresolved, next_hops, "root", "left").select(
            "node",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
            F.coalesce("onward.settled", F.lit(True)).alias("settled"),
        )
        pointers = materialize(updated.unionByName(pointers.filter("settled")))
    return pointers.drop("settled")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected (`a`, `b`) edges with its connected component, `group`.

    A component is identified by its smallest node, which is omitted from the result. Each
    iteration attaches every node to its smallest neighbour, contracts the resulting trees to
    their roots, and keeps the edges between different trees for the next iteration.
    """
    mappings = []
    while not (edges := materialize(_canonicalize_edges(edges))).isEmpty():
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_forest_roots(parents).select("node", F.col("root").alias("group"))
        mappings.append(roots)
        edges = _relabel(_relabel(edges, "a", roots), "b", roots, counted_in=edges)
    if not mappings:
        return edges.select(F.col("b").alias("node"), F.col("a").alias("group"))
    return reduce(
        lambda acc, mapping: materialize(
            _relabel(mapping, "group", acc).unionByName(acc)
        ),
        reversed(mappings),
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(
    df: DataFrame,
    col_name: str,
    mapping: DataFrame,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    labels = mapping.select(
        F.col("node").alias(col_name), F.col("group").alias("_label")
    )
    return (
        skew_aware_join(df, labels, col_name, "left", counted_in=counted_in)
        .withColumn(col_name, F.coalesce("_label", col_name))
        .drop("_label")
    )
