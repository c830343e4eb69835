"""Brute-force reference implementations of the library's Spark algorithms."""

from collections import defaultdict


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def distances(edges):
    """Yield (start, node, shortest path length) for all other nodes reachable from each start."""
    adjacency = _build_adjacency(edges)
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while frontier := {dst for src in frontier for dst in adjacency[src]} - visited:
            hops += 1
            visited |= frontier
            yield from ((start, node, hops) for node in frontier)


def components(edges) -> set[frozenset]:
    reachable = defaultdict(set)
    for start, node, _ in distances([*edges, *(edge[::-1] for edge in edges)]):
        reachable[start] |= {start, node}
    return set(map(frozenset, reachable.values()))


def longest_walk_lengths(edges) -> dict:
    """Return the longest walk length from each node, omitting nodes that can reach a cycle."""
    adjacency, depths = _build_adjacency(edges), {}
    nodes = {node for edge in edges for node in edge}
    while ready := [
        node for node in nodes - depths.keys() if adjacency[node] <= depths.keys()
    ]:
        for node in ready:
            depths[node] = max((depths[dst] + 1 for dst in adjacency[node]), default=0)
    return depths


def roc_auc(labels, scores) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def _build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency
