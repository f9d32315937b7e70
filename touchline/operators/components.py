"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from touchline.operators.joins import lookup
from touchline.sources.scratch import IterationCheckpointer, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a member's ID as its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    rewrites the edges between the merged nodes. Rehashing per iteration removes a constant fraction
    of the nodes in expectation, so even a long chain converges in O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Alternate
    iterations compare node IDs instead, which contracts a star around its smallest node at once.
    Self-loops are ignored.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(_normalize_edges(input_edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = lookup(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = checkpointer.advance(_normalize_edges(edges))

    # Compose the mappings in reverse, so each join involves only that iteration's remaining nodes.
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup(mapping, final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint: str) -> Column:
        priority = xxhash64(lit(seed), endpoint) if seed % 2 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    a, b = build_candidate("a"), build_candidate("b")
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("offer"))
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("component"))
    )
