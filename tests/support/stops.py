"""Fault injection: crash a job after a table's files are written but before they are published."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from touchline.sources.warehouse import StoredTable


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_before_storing(name: str, skip: int = 0) -> Iterator[None]:
    """Allow the first ``skip`` writes to the table, then raise ``SimulatedCrash`` on publish."""
    original_publish = StoredTable._publish
    write_counter = count()

    def publish_or_crash(table: StoredTable, *args) -> None:
        if table.folder.endswith(f"/{name}") and next(write_counter) >= skip:
            raise SimulatedCrash(f"stopped before storing {name}")
        original_publish(table, *args)

    with patch.object(StoredTable, "_publish", publish_or_crash):
        yield
