"""Find the minimum-cost edits that repair a conversation's role order, using the shortest-path auction algorithm.

Based on Bertsekas, "An Auction Algorithm for Shortest Paths". The lattice has a layer of four nodes before each row,
one for each state of the grammar ``(system? (user assistant)+)?``, and an arc for each edit. It depends only on the
conversation's *shape*, a string with one character per row:

- ``s``, ``u`` or ``a`` for system, user or assistant, or ``x`` for any other role; uppercase if the row is truncated;
- ``-`` for a row that must be deleted;
- ``$`` as the terminator after the last row.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

OTHER_ROLE, UNUSABLE, END = "x", "-", "$"
DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Price increases propagate back to the origin, so closely spaced origins keep the runtime linear in the row count.
ROWS_BETWEEN_ORIGINS = 16


class Arc(NamedTuple):
    """An edit in the lattice. ``advance`` is the offset to the target node, and ``role`` the assigned role, if any."""

    edit: str
    cost: int
    advance: int
    role: str | None = None


@cache
def _arcs(row: str, state: int) -> list[Arc]:
    """Return a node's outgoing arcs, sorted alphabetically by edit code."""
    expected_role, next_state = (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )
    next_layer_offset = len(STATES) - state
    arcs = [Arc(INSERT, EDIT_COSTS[INSERT], next_state - state, expected_role)]
    if row != END:
        arcs.append(Arc(DELETE, EDIT_COSTS[DELETE], next_layer_offset + state))
    elif state in (EMPTY, AFTER_ASSISTANT):
        arcs.append(Arc("", 0, next_layer_offset + state))
    if row not in (END, UNUSABLE):
        truncation_penalty = TRUNCATION_COST * row.isupper()
        arcs.append(
            Arc(
                REROLE,
                EDIT_COSTS[REROLE] + truncation_penalty,
                next_layer_offset + next_state,
                expected_role,
            )
        )
        if row.lower() == expected_role[0]:
            arcs.append(
                Arc(
                    KEEP,
                    EDIT_COSTS[KEEP] + truncation_penalty,
                    next_layer_offset + next_state,
                )
            )
        elif row.lower() == "s" and state == EMPTY:
            arcs.append(
                Arc(
                    KEEP,
                    EDIT_COSTS[KEEP] + truncation_penalty,
                    next_layer_offset + AFTER_SYSTEM,
                )
            )
    return sorted(arcs)


class Lattice:
    """The edit lattice of a shape, with converged prices. ``exit_prices`` apply to the layer after the last row.

    Invariant: a node's price never exceeds an outgoing arc's cost plus the price of its target node. An arc is tight
    when equality holds, so any path of tight arcs is a shortest path.
    """

    def __init__(
        self, shape: str, exit_prices: Sequence[int] = (0,) * len(STATES)
    ) -> None:
        self._arcs = [_arcs(row, state) for row in shape for state in STATES]
        self.prices = [0] * len(self._arcs) + list(exit_prices)
        goal = len(self._arcs)
        for layer_start in reversed(range(0, goal, ROWS_BETWEEN_ORIGINS * len(STATES))):
            self.prices[layer_start:goal] = [
                min(self.prices[goal : goal + len(STATES)])
            ] * (goal - layer_start)
            for state in STATES:
                self._auction(layer_start + state, goal)
            goal = layer_start

    def _auction(self, origin: int, goal: int) -> None:
        """Run the auction from ``origin`` until the path reaches the ``goal`` layer.

        Each iteration extends the path along a tight arc, or raises the terminal node's price and contracts the path.
        """
        arcs = self._arcs
        prices = self.prices
        path = [origin]
        while (node := path[-1]) < goal:
            bids = [arc.cost + prices[node + arc.advance] for arc in arcs[node]]
            if prices[node] == (min_bid := min(bids)):
                path.append(node + arcs[node][bids.index(min_bid)].advance)
            else:
                prices[node] = min_bid
                if node != origin:
                    path.pop()

    def trace(self, state: int) -> tuple[list[Arc], int]:
        """Return the lexicographically first shortest path from ``state`` in the first layer, and its final state.

        Every arc of a shortest path is tight. The auction also follows the first tight arc, so it has already raised
        the price of any dead end that would sort earlier.
        """
        node, path = state, []
        while node < len(self._arcs):
            price = self.prices[node]
            path.append(
                next(
                    arc
                    for arc in self._arcs[node]
                    if price == arc.cost + self.prices[node + arc.advance]
                )
            )
            node += path[-1].advance
        return path, node - len(self._arcs)


def crossing_costs(shape: str) -> list[list[int]]:
    """Return a shape's cost matrix, indexed by entry state and then exit state.

    For any subsequent rows, the remaining costs from two states differ by at most one deletion and two insertions.
    Costs are therefore capped just above the minimum plus that margin, where they cannot affect the result.
    """
    exit_penalty = EDIT_COSTS[DELETE] + 2 * EDIT_COSTS[INSERT] + 1
    lattices = [
        Lattice(shape, [exit_penalty * (state != exit_state) for state in STATES])
        for exit_state in STATES
    ]
    return [
        [lattice.prices[entry_state] for lattice in lattices] for entry_state in STATES
    ]
