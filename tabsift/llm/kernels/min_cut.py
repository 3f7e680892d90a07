"""Binary labelling of graph nodes using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties favour the smallest source side.

    A positive terminal is a node's capacity from the source, and a negative one is its capacity to the sink.
    ``edges`` are undirected (node, node, capacity) tuples. Flow is pushed along shortest augmenting paths.
    Once a node with remaining supply has no such path, every node reachable from it in the residual graph
    is assigned to the source side and excluded from later searches.
    """
    supply = list(terminals)
    on_source_side = [False] * len(terminals)
    residual: list[dict[int, int]] = [{} for _ in terminals]
    for left, right, capacity in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + capacity
        )
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment_flow(start, end, predecessors, supply, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if supply[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None


def _augment_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        supply[start], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[start] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
