"""Result type for pipeline steps that may reject input records."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.session import run_concurrently
from touchline.sources.warehouse import Warehouse

_MAX_ERROR_EXAMPLES = 5


class RejectedInputError(RuntimeError):
    """Raised in strict mode for input that lenient mode would skip."""


def raise_on_rejects(rejects: DataFrame, description: str) -> None:
    """Raise an error with a count and sample rows if any records were rejected."""
    examples = [tuple(row) for row in rejects.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise RejectedInputError(f"{rejects.count()} {description}, such as {examples}")


class Screened(NamedTuple):
    """Valid rows, plus rejected records with their rejection reasons."""

    rows: DataFrame
    rejects: DataFrame

    def after(self, *upstream: "Screened") -> "Screened":
        """Return the same valid rows, with the union of this step's and upstream rejects."""
        rejects = (step.rejects for step in (*upstream, self))
        return Screened(self.rows, reduce(DataFrame.unionByName, rejects))

    def store(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Overwrite the tables ``<name>`` and ``<name>_rejects``, and return the former."""
        stored_df, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(name).replace(self.rows),
            lambda: warehouse.table(f"{name}_rejects").replace(self.rejects),
        )
        return stored_df
