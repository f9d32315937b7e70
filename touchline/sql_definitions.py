"""Reference SQL definitions that the tests validate the jobs' output against.

Each definition is in the ``sql`` folder next to its job, uses the DuckDB dialect, and queries views
named after the raw tables. They are written for clarity, not scale. A ``-- uses: a, b`` line
declares a definition's dependencies, and ``-- with: a for b`` makes those read ``a`` instead of
``b``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_WITH_PATTERN = re.compile(r"^-- with: (\w+) for (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def names() -> list[str]:
    return list(_load_sql_files())


def build_query(name: str, **overrides: str) -> str:
    """Build a runnable query. ``overrides`` replace definitions with other definitions or views."""
    overrides |= {
        old: new for new, old in _WITH_PATTERN.findall(_load_sql_files()[name])
    }
    cte_bodies, dependencies, pending = {}, {}, [name]
    while pending:
        cte = pending.pop()
        if cte in overrides:
            cte_bodies[cte], references = f"FROM {overrides[cte]}\n", [overrides[cte]]
        elif cte != name and _WITH_PATTERN.search(_load_sql_files()[cte]):
            cte_bodies[cte], references = build_query(cte, **overrides), []
        else:
            cte_bodies[cte] = _load_sql_files()[cte]
            references = ", ".join(_USES_PATTERN.findall(cte_bodies[cte])).split(", ")
        dependencies[cte] = [ref for ref in references if ref in _load_sql_files()]
        pending.extend(dep for dep in dependencies[cte] if dep not in cte_bodies)
    ctes = (
        f"{cte} AS (\n{cte_bodies[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}\n"
