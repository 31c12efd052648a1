"""Brute-force reference implementations for testing logic that cannot be expressed in SQL."""

from collections.abc import Hashable, Iterable, Mapping


def walk_links(links: Mapping, start: Hashable) -> tuple[Hashable, int] | None:
    """Return the terminal node reached from ``start`` and the hop count, or ``None`` on a cycle."""
    node, visited = start, set()
    while node in links:
        if node in visited:
            return None
        visited.add(node)
        node = links[node]
    return node, len(visited)


def component_roots(groups: Iterable[Iterable]) -> dict:
    """Map each node to the smallest node in its component. Nodes in a group are connected."""
    components: dict = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
