"""Group near-duplicates into connected components without enumerating all pairs in a group."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from touchline.operators.components import connected_components
from touchline.session import get_parallelism
from touchline.sources.scratch import materialize


class UnionFind:
    """Task-local union-find, used to reduce a task's edges to at most one per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._place = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def join(self, left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        """Union each pair of nodes at the given indices."""
        a = self._root[self._place[left_idx]]
        b = self._root[self._place[right_idx]]
        while (disjoint := a != b).any():
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents
            a, b = self._root[a], self._root[b]

    def roots(self) -> np.ndarray:
        """Return the smallest node in each node's connected component."""
        return self._nodes[self._root[self._place]]


def salted_left_join(
    members: DataFrame, summary: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Left join to a summary with one row per ``key``, salting to spread hot keys across tasks.

    A summary row is replicated only for the salts its members use. ``members`` is read twice.
    """
    salt = pmod(xxhash64(id_col), lit(get_parallelism(members.sparkSession)))
    salted = members.withColumn("salt", salt)
    replicated = salted.select(key, "salt").distinct().join(summary, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def assign_component_ids(
    members: DataFrame, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest member id in each connected component.

    Members with the same ``node`` are exact duplicates, and ``edges`` (``a``, ``b``) connect nodes.
    """
    labelled = salted_left_join(members, connected_components(edges), "node", id_col)
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min(id_col).alias("component_id")
    )
    return salted_left_join(labelled, component_ids, "component", id_col).drop(
        "component"
    )
