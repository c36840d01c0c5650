"""Maximum and minimum-cost flows on small networks with integer capacities."""

from collections import deque
from collections.abc import Sequence


class FlowNetwork:
    """A residual graph with zero-based node ids. Arc `a` is stored next to its reverse, `a ^ 1`."""

    def __init__(self, node_count: int):
        self._arcs_from: list[list[int]] = [[] for _ in range(node_count)]
        self._heads: list[int] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def add_arc(
        self, tail: int, head: int, capacity: int, cost: int = 0, back: int = 0
    ) -> int:
        """Add an arc with reverse capacity `back` and return its index."""
        arc = len(self._heads)
        self._arcs_from[tail].append(arc)
        self._arcs_from[head].append(arc + 1)
        self._heads += head, tail
        self._room += capacity, back
        self._costs += cost, -cost
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc. Only valid for arcs added without reverse capacity."""
        return self._room[arc ^ 1]

    def minimum_cut(self, source: int, sink: int) -> set[int]:
        """Push a maximum flow and return the nodes on the source side of the minimum cut."""
        return self._saturate(source, sink, self._arcs_from)

    def send_cheapest_flow(self, source: int, sink: int) -> None:
        """Push a minimum-cost maximum flow by repeatedly saturating all shortest paths."""
        while sink in (distances := self._distances(source)):
            shortest_path_arcs: list[list[int]] = [[] for _ in self._arcs_from]
            for node, distance in distances.items():
                shortest_path_arcs[node] = [
                    arc
                    for arc in self._arcs_from[node]
                    if distances.get(self._heads[arc]) == distance + self._costs[arc]
                ]
            self._saturate(source, sink, shortest_path_arcs)

    def _distances(self, source: int) -> dict[int, int]:
        """Find residual graph distances using Bellman-Ford, as reverse arcs have negative costs."""
        distances, changed = {source: 0}, {source}
        while changed:
            nodes, changed = changed, set()
            for node in nodes:
                for arc in self._arcs_from[node]:
                    head = self._heads[arc]
                    distance = distances[node] + self._costs[arc]
                    if self._room[arc] and distance < distances.get(head, distance + 1):
                        distances[head] = distance
                        changed.add(head)
        return distances

    def _saturate(
        self, source: int, sink: int, arcs_from: Sequence[list[int]]
    ) -> set[int]:
        """Run Dinic's algorithm on the given arcs and return the nodes that remain reachable."""
        heads, residual = self._heads, self._room
        while True:
            levels = {source: 0}
            level_graph = {}
            queue = deque([source])
            while queue:
                node = queue.popleft()
                next_level, level_graph[node] = levels[node] + 1, []
                for arc in arcs_from[node]:
                    if residual[arc] and heads[arc] not in levels:
                        levels[heads[arc]] = next_level
                        queue.append(heads[arc])
                    if residual[arc] and levels[heads[arc]] == next_level:
                        level_graph[node].append(arc)
            if sink not in levels:
                return set(levels)
            self._block(source, sink, level_graph)

    def _block(self, source: int, sink: int, level_graph: dict[int, list[int]]) -> None:
        """Push a blocking flow through the level graph, pruning saturated and dead-end arcs."""
        heads = self._heads
        residual = self._room
        path = []
        while level_graph[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path.clear()
            elif not level_graph[node]:
                level_graph[heads[path.pop() ^ 1]].pop()
            elif residual[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
