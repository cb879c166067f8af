"""Minimum-cost binary labelling of graph nodes using maximum flow (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_source_side(
    net_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties favour the smallest source side.

    `net_capacities[node]` is the node's source capacity minus its sink capacity, since the amount common to both
    flows directly from source to sink. Edges are undirected (node, node, capacity) tuples.

    Each node's excess is pushed along shortest augmenting paths to nodes with remaining sink capacity. If a search
    finds none, no later path can leave the visited nodes, so they are assigned to the source side and not searched again.
    """
    excess = list(net_capacities)
    on_source_side = [False] * len(net_capacities)
    residual: list[dict[int, int]] = [{} for _ in net_capacities]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Return the edges of the BFS path to the nearest node with sink capacity, in reverse order.

        If there is no such path, assign all visited nodes to the source side and return an empty list.
        """
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
