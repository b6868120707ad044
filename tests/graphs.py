"""Synthetic graphs and pure-Python reference implementations of graph traversals."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from functools import cache

Edge = tuple[str, str]


def random_edges(seed: int, nodes: int = 120, back_links: int = 6) -> list[Edge]:
    """Generate a deep graph with shared nodes, a few high-fan-out nodes and cycles near the top."""
    rng = random.Random(seed)
    node_ids = [str(number) for number in rng.sample(range(1000), nodes)]
    edges = set()
    for index, node in enumerate(node_ids[:-15]):
        fan_out = 14 if rng.random() < 0.05 else rng.randint(1, 3)
        edges |= {
            (node, child)
            for child in rng.sample(node_ids[index + 1 : index + 16], fan_out)
        }
    top_edges = sorted(edge for edge in edges if edge[1] in node_ids[: nodes // 3])
    return sorted(
        edges | {(child, parent) for parent, child in rng.sample(top_edges, back_links)}
    )


def shortest_distances(edges: list[Edge]) -> dict[str, dict[str, int]]:
    """Return the shortest path length from each node to every reachable node, including itself."""
    children = defaultdict(list)
    for parent, child in edges:
        children[parent].append(child)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        distances[start], queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for child in children[node]:
                if child not in distances[start]:
                    distances[start][child] = distances[start][node] + 1
                    queue.append(child)
    return distances


def reference_explosion(
    edges: list[tuple[str, str, float]],
) -> list[tuple[str, str, float]]:
    """Return the raw material quantities of every node from which no cycle is reachable."""
    reachable = shortest_distances([edge[:2] for edge in edges])
    cyclic_nodes = {parent for parent, child, _ in edges if parent in reachable[child]}

    @cache
    def explode_node(node: str) -> dict[str, float]:
        totals = Counter()
        for parent, child, quantity in edges:
            if parent == node:
                totals.update(
                    {leaf: quantity * x for leaf, x in explode_node(child).items()}
                )
        return totals or {node: 1.0}

    valid_nodes = [
        node for node in reachable if not cyclic_nodes & reachable[node].keys()
    ]
    return [
        (node, *item) for node in valid_nodes for item in explode_node(node).items()
    ]


def label_components(components: list[set[str]]) -> set[tuple[str, str, int]]:
    """Label each node with the smallest node ID and the size of its component."""
    return {
        (node, min(component), len(component))
        for component in components
        for node in component
    }
