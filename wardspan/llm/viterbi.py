"""An online Viterbi decoder that emits each step as soon as all survivor paths agree on it."""

from collections import deque
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A ``step`` that leads to ``state`` at a given ``cost``."""

    step: Any
    state: Hashable
    cost: int


@dataclass(eq=False)
class _Node:
    parent: "_Node | None"
    step: Any
    state: Hashable
    cost: int
    references: int = 0


class SurvivorPaths:
    """The minimum-cost path to each state, stored as the leaves of a backpointer tree.

    Nodes are reference-counted and released once they have no children. When the root has a single
    child, all survivor paths pass through that child, so its step is final. Only the unresolved
    suffix of the paths is held in memory.

    Survivors are kept in lexicographic order of their unresolved paths, and each state's
    transitions must be sorted too. Of two equal-cost paths, the first one visited is therefore the
    lexicographically smaller, however early they diverged.
    """

    def __init__(self, state: Hashable, slack: int) -> None:
        """Start in ``state``. Paths more than ``slack`` above the best must be safe to prune."""
        self._root = _Node(None, None, state, 0)
        self._leaves = [self._root]
        self._levels: deque[list[_Node]] = deque()
        self._slack = slack

    def __len__(self) -> int:
        """Return the number of steps that are not yet final."""
        return len(self._levels)

    def costs(self) -> dict[Hashable, int]:
        """Return the cost of each surviving state, in path order."""
        return {leaf.state: leaf.cost for leaf in self._leaves}

    def advance(self, transitions: Mapping[Hashable, Iterable[Transition]]) -> list:
        """Extend the survivor paths by one transition, and return the steps that became final."""
        best: dict[Hashable, _Node] = {}
        for leaf in self._leaves:
            for step, state, cost in transitions.get(leaf.state, ()):
                if state not in best or leaf.cost + cost < best[state].cost:
                    best.pop(state, None)
                    best[state] = _Node(leaf, step, state, leaf.cost + cost)
        max_cost = min(node.cost for node in best.values()) + self._slack
        prev_leaves, self._leaves = self._leaves, [
            node for node in best.values() if node.cost <= max_cost
        ]
        for node in self._leaves:
            node.parent.references += 1
        for node in prev_leaves:
            while not node.references:
                node.parent, node = None, node.parent
                node.references -= 1
        self._levels.append(self._leaves)

        resolved_steps = []
        while self._root.references == 1:
            self._root = next(node for node in self._levels.popleft() if node.parent)
            self._root.parent = None
            resolved_steps.append(self._root.step)
        return resolved_steps
