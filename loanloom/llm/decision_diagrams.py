"""Count-weighted decision diagrams over document filter failures.

Each level tests one filter, and each node stores the total weights of the documents below it.
Identical subdiagrams share a node. Adjacent levels are swapped in place without affecting other
levels (Rudell, "Dynamic variable ordering for ordered binary decision diagrams", 1993), and the
Steinhaus-Johnson-Trotter algorithm enumerates all filter orders with one such swap each.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import cycle
from operator import add
from typing import NamedTuple

Weights = tuple[int, ...]


@dataclass(eq=False, slots=True)
class _Node:
    weights: Weights
    passing: "_Node | None" = None
    failing: "_Node | None" = None


class FilterStep(NamedTuple):
    """The weights that one filter keeps and removes, and those that fail only that filter."""

    filter: int
    kept: Weights
    removed: Weights
    unique: Weights


class DecisionDiagram:
    """A diagram of non-empty ``weights`` keyed by bitmask, where bit i means filter i failed."""

    def __init__(self, weights: Mapping[int, Weights], num_filters: int) -> None:
        self.order = list(range(num_filters))
        self._levels: list[dict[tuple[_Node, _Node], _Node]] = [{} for _ in self.order]
        self._nothing = _Node((0,) * len(next(iter(weights.values()))))
        self._nothing.passing = self._nothing.failing = self._nothing

        leaves = {
            leaf_weights: _Node(leaf_weights) for leaf_weights in weights.values()
        }
        nodes = {mask: leaves[leaf_weights] for mask, leaf_weights in weights.items()}
        for level in reversed(self.order):
            bit = 1 << level
            nodes = {
                path: self._node(
                    level, *(nodes.get(m, self._nothing) for m in (path, path | bit))
                )
                for path in {mask & ~bit for mask in nodes}
            }
        self._root = nodes[0]

    def swap(self, level: int) -> None:
        """Swap the filters at ``level`` and ``level + 1``."""
        upper_nodes = list(self._levels[level].values())
        self._levels[level + 1] = {}
        for node in upper_nodes:
            passing, failing = node.passing, node.failing
            node.passing = self._node(level + 1, passing.passing, failing.passing)
            node.failing = self._node(level + 1, passing.failing, failing.failing)
        self._levels[level] = {
            (node.passing, node.failing): node for node in upper_nodes
        }
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def steps(self) -> list[FilterStep]:
        """Return each filter's statistics in the current order by following the all-pass path."""
        node, steps = self._root, []
        for level, filter_idx in enumerate(self.order):
            unique_node = node.failing
            for _ in self.order[level + 1 :]:
                unique_node = unique_node.passing
            steps.append(
                FilterStep(
                    filter_idx,
                    node.passing.weights,
                    node.failing.weights,
                    unique_node.weights,
                )
            )
            node = node.passing
        return steps

    def steps_of_every_order(self) -> Iterator[list[FilterStep]]:
        """Yield the ``steps`` for each permutation of the filters, reordering in place."""
        yield self.steps()
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield self.steps()

    def _node(self, level: int, passing: _Node, failing: _Node) -> _Node:
        if passing is failing is self._nothing:
            return self._nothing
        node_cache = self._levels[level]
        if (passing, failing) not in node_cache:
            weights = tuple(map(add, passing.weights, failing.weights))
            node_cache[passing, failing] = _Node(weights, passing, failing)
        return node_cache[passing, failing]


def generate_adjacent_swaps(num_items: int) -> Iterator[int]:
    """Yield the adjacent swap positions that visit each permutation of ``num_items`` items once.

    The last item sweeps back and forth, with one swap among the remaining items between sweeps.
    """
    if num_items < 2:
        return
    sweeps = cycle([range(num_items - 2, -1, -1), range(num_items - 1)])
    yield from next(sweeps)
    for offset, position in zip(cycle([1, 0]), generate_adjacent_swaps(num_items - 1)):
        yield position + offset
        yield from next(sweeps)
