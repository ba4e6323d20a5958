"""Online Viterbi decoding with a backpointer tree that is pruned as paths converge.

Each state keeps its lowest-cost path, the survivor path. These paths form a tree of reference-counted
nodes. The prefix up to the common ancestor of all survivors is final and is emitted immediately
(Šrámek, Brejová and Vinař, "On-line Viterbi Algorithm for Analysis of Long Biological Sequences", 2007).
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple


class Arc(NamedTuple):
    """A state transition. The labels of a state's outgoing arcs must be prefix-free."""

    source: int
    target: int
    cost: int
    label: bytes


class _Node:
    """A non-branching path segment, referenced by its children or as the leaf of a survivor path."""

    __slots__ = ("parent", "labels", "children", "references")

    def __init__(self, parent: "_Node | None", label: bytes):
        self.parent = parent
        self.labels = bytearray(label)
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1


class SurvivorPaths:
    """Tracks the lowest-cost path to each state, breaking ties by lexicographic label order.

    `select_viable` takes the state costs and returns the states that can still be on the best path.
    Non-branching segments are merged, so the tree has fewer than two nodes per state however long a tie lasts.
    """

    def __init__(
        self,
        start: int,
        select_viable: Callable[[Mapping[int, int]], Iterable[int]] = list,
    ):
        self.costs = {start: 0}
        self._viable = select_viable
        self._root = _Node(None, b"")
        self._leaves = {start: self._root}

    def advance(self, arcs: Iterable[Arc]) -> bytes:
        """Run one Viterbi step over `arcs` and return the labels that became final."""
        suffixes = {state: self._suffix(state) for state in self._leaves}
        best: dict[int, tuple[int, list[bytearray], bytes, int]] = {}
        for source, target, cost, label in arcs:
            if source in suffixes:
                candidate = (self.costs[source] + cost, suffixes[source], label, source)
                best[target] = min(best.get(target, candidate), candidate)
        costs = {state: path[0] for state, path in best.items()}
        previous_leaves = self._leaves
        self.costs, self._leaves = {}, {}
        for state in self._viable(costs):
            self.costs[state], _, label, source = best[state]
            self._leaves[state] = _Node(previous_leaves[source], label)
        for leaf in previous_leaves.values():
            self._release(leaf)
        final_labels, self._root.labels = self._root.labels, bytearray()
        return bytes(final_labels)

    def unresolved(self, state: int) -> bytes:
        """Return the labels on a state's survivor path that `advance` has not emitted yet."""
        return b"".join(self._suffix(state))

    def _suffix(self, state: int) -> list[bytearray]:
        """Return the unresolved survivor path as a list of segments. These lists sort in path order."""
        node, segments = self._leaves[state], []
        while node:
            segments.append(node.labels)
            node = node.parent
        return segments[::-1]

    def _release(self, node: _Node) -> None:
        """Decrement the reference count, prune unreferenced nodes, and merge a node left with only one child."""
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
        if node.references == len(node.children) == 1:
            child = node.children.pop()
            node.labels += child.labels
            child.parent, child.labels = node.parent, node.labels
            if node.parent:
                node.parent.children[node.parent.children.index(node)] = child
            else:
                self._root = child
