"""Maintenance jobs for the tables in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.warehouse import Warehouse


def stored_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List each table's Parquet directories, for external readers or cleanup.

    A table with no ``changes`` can be read directly from its ``live`` directories. ``retired``
    directories hold old versions and can be deleted once all readers that started before the last
    write have finished.
    """
    warehouse, rows = Warehouse(spark, folder), []
    for name in warehouse.names():
        table = warehouse.table(name)
        paths_by_state = {
            "live": table.live_folders(),
            "changes": table.change_folders(),
            "retired": table.retired_folders(),
        }
        rows += [
            (name, state, path)
            for state, paths in paths_by_state.items()
            for path in paths
        ]
    return spark.createDataFrame(rows, "table_name string, state string, path string")


def compact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending changes into their tables so that any Parquet reader can read them.

    No other job may write to the directory concurrently. Returns the ``stored_folders`` listing.
    """
    warehouse = Warehouse(spark, folder)
    for table in map(warehouse.table, warehouse.names()):
        if table.change_folders():
            table.replace(table.read(), table.label())
    return stored_folders(spark, folder)
