"""Find the minimum-cost edits that give a sequence of turns a valid role order, using bidirectional Dijkstra search.

Each node pairs the number of turns consumed with a state of the automaton ``(s?(ua)+)?`` over role initials. Edges are
the edits Keep, Rerole, Delete and Insert. A path is uniquely identified by its audit string: the initials of its edits.

For two equal-cost paths between the same nodes, neither audit string can be a prefix of the other, because the suffix
could only contain inserts, which have positive cost. The lexicographically smallest audit string through a node is
therefore the smallest one leading to it concatenated with the smallest one leading from it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
FINAL_STATES = (START, AFTER_ASSISTANT)
# Sentinel exit state for a conversation's last segment; represents any of FINAL_STATES.
END = -1

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

Edges = list[list[tuple[int, int, str]]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is added for each truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )


class SegmentPath(NamedTuple):
    """Minimum-cost path through a segment between two states. ``speakers`` holds the role initial after each edit."""

    entry: int
    exit: int
    cost: int
    audit: str
    speakers: str


class _DijkstraSearch:
    """One side of the bidirectional Dijkstra search. ``direction`` is 1 for forward and -1 for reverse."""

    def __init__(self, edges: Edges, sources: Sequence[int], direction: int):
        self._edges, self._direction = edges, direction
        self.labels = {node: (0, "") for node in sources}
        # Zero-cost edges lead to later turns, so break cost ties in favour of the node closest to the source.
        self._heap = sorted((0, direction * node) for node in sources)

    @property
    def least_open(self) -> float:
        return self._heap[0][0] if self._heap else math.inf

    def advance(self) -> Iterator[int]:
        """Settle the next node, relax its edges and yield the neighbours whose cost or audit string improved."""
        queued_cost, node = heapq.heappop(self._heap)
        cost, audit = self.labels[abs(node)]
        for neighbour, edge_cost, edit in (
            self._edges[abs(node)] if queued_cost == cost else ()
        ):
            new_label = cost + edge_cost, (
                audit + edit if self._direction > 0 else edit + audit
            )
            current_label = self.labels.get(neighbour, (math.inf, ""))
            if new_label < current_label:
                self.labels[neighbour] = new_label
                if new_label[0] < current_label[0]:
                    heapq.heappush(
                        self._heap, (new_label[0], self._direction * neighbour)
                    )
                yield neighbour


class EditLattice:
    """Graph of the possible edits to a segment, built from one role initial and one fault code per turn.

    An insert is attached to the turn that follows it, so only the last segment may end with an insert.
    """

    def __init__(self, initials: str, faults: str, costs: EditCosts, is_last: bool):
        self._initials = initials
        self._last_layer = len(STATES) * len(initials)
        self._forward: Edges = [[] for _ in range(self._last_layer + len(STATES))]
        self._reverse: Edges = [[] for _ in self._forward]
        for node in range(len(self._forward) if is_last else self._last_layer):
            turn, state = divmod(node, len(STATES))
            layer = node - state
            next_layer = node - state + len(STATES)
            expected_state = NEXT_STATE[state, _get_expected_speaker(state)]
            self._connect(node, layer + expected_state, costs.insert, "I")
            if turn == len(initials):
                continue
            self._connect(node, next_layer + state, costs.delete, "D")
            if faults[turn] in (SOUND, TRUNCATED):
                penalty = costs.truncated * (faults[turn] == TRUNCATED)
                self._connect(
                    node, next_layer + expected_state, costs.rerole + penalty, "R"
                )
                if (state, initials[turn]) in NEXT_STATE:
                    self._connect(
                        node,
                        next_layer + NEXT_STATE[state, initials[turn]],
                        penalty,
                        "K",
                    )

    def _connect(self, source: int, target: int, cost: int, edit: str) -> None:
        self._forward[source].append((target, cost, edit))
        self._reverse[target].append((source, cost, edit))

    def cheapest(self, entry_state: int, exit_state: int) -> SegmentPath | None:
        """Return the minimum-cost path between two states, breaking ties by audit string, or None if there is no path."""
        targets = [
            self._last_layer + state
            for state in (FINAL_STATES if exit_state == END else [exit_state])
        ]
        forward = _DijkstraSearch(self._forward, [entry_state], 1)
        reverse = _DijkstraSearch(self._reverse, targets, -1)
        best = (0, "") if entry_state in targets else (math.inf, "")
        # Continue while the searches can still meet at the best cost, since a tied path may have a smaller audit string.
        while (lower_bound := forward.least_open + reverse.least_open) <= best[
            0
        ] and lower_bound < math.inf:
            for node in (
                forward if forward.least_open <= reverse.least_open else reverse
            ).advance():
                if node in forward.labels and node in reverse.labels:
                    (prefix_cost, prefix), (suffix_cost, suffix) = (
                        forward.labels[node],
                        reverse.labels[node],
                    )
                    best = min(best, (prefix_cost + suffix_cost, prefix + suffix))
        return (
            SegmentPath(
                entry_state, exit_state, *best, self._speakers(entry_state, best[1])
            )
            if best[0] < math.inf
            else None
        )

    def _speakers(self, state: int, audit: str) -> str:
        initials, speakers = iter(self._initials), []
        for edit in audit:
            original_speaker = "" if edit == "I" else next(initials)
            speakers.append(
                original_speaker if edit in "KD" else _get_expected_speaker(state)
            )
            state = state if edit == "D" else NEXT_STATE[state, speakers[-1]]
        return "".join(speakers)


def _get_expected_speaker(state: int) -> str:
    return "a" if state == AFTER_USER else "u"


def crossings(
    initials: str, faults: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[SegmentPath]:
    """Return a segment's minimum-cost path for each feasible pair of entry and exit states, sorted by audit string.

    A segment that spans a whole conversation has exactly one such path.
    """
    lattice = EditLattice(initials, faults, costs, is_last)
    entry_states = [START] if is_first else STATES
    exit_states = [END] if is_last else STATES
    paths = (
        lattice.cheapest(entry_state, exit_state)
        for entry_state in entry_states
        for exit_state in exit_states
    )
    return sorted(filter(None, paths), key=lambda path: path.audit)


def select_min_cost_paths(
    segments: Sequence[Sequence[tuple[int, int, int]]],
) -> list[int]:
    """Return each segment's path index that minimizes total cost, given ``(entry, exit, cost)`` tuples in audit order."""
    suffix_costs = [{END: 0}]
    for paths in reversed(segments):
        cost_from_exit, cost_from_entry = suffix_costs[-1], {}
        for entry_state, exit_state, cost in paths:
            cost_from_entry[entry_state] = min(
                cost_from_entry.get(entry_state, math.inf),
                cost + cost_from_exit[exit_state],
            )
        suffix_costs.append(cost_from_entry)
    state, path_indices = START, []
    for paths in segments:
        min_cost, cost_from_exit = suffix_costs.pop()[state], suffix_costs[-1]
        total_costs = [
            (entry_state, cost + cost_from_exit[exit_state])
            for entry_state, exit_state, cost in paths
        ]
        path_indices.append(total_costs.index((state, min_cost)))
        state = paths[path_indices[-1]][1]
    return path_indices
