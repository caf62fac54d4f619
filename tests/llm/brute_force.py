"""Brute-force reference implementations of the similarity joins."""

from collections.abc import Callable
from itertools import combinations


def duplicate_clusters(items: dict[int, object], is_match: Callable) -> set[tuple]:
    """Return (id, degree, lowest id in the connected component, is representative) per item."""
    neighbours = {item_id: set() for item_id in items}
    for left_id, right_id in combinations(items, 2):
        if is_match(items[left_id], items[right_id]):
            neighbours[left_id].add(right_id)
            neighbours[right_id].add(left_id)
    cluster_ids = {}
    for root_id in sorted(items):
        stack = [root_id]
        while stack:
            if (item_id := stack.pop()) not in cluster_ids:
                cluster_ids[item_id] = root_id
                stack += neighbours[item_id]
    return {(n, len(neighbours[n]), cluster_ids[n], cluster_ids[n] == n) for n in items}


def word_shingles(text: str | None, size: int) -> set[tuple]:
    """Return the set of lowercase word n-grams of length ``size``."""
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }
