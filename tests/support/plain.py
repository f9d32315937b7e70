"""Pure Python reference algorithms for results that are hard to express in SQL."""

from collections.abc import Hashable, Iterable


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    groups: list[set] = []
    for edge in map(set, edges):
        connected = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*connected)
        ]
    return groups
