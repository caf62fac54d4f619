"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def smallest_connected(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not max_edits:
        return max(len(a), len(b)) <= max_edits
    suffix_pairs = (a[1:], b[1:]), (a[1:], b), (a, b[1:])
    return any(within_edit_distance(x, y, max_edits - 1) for x, y in suffix_pairs)
