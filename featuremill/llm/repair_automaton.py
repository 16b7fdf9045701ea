"""Find the minimum-cost edits that make turn roles alternate, using an automaton of shared suffixes.

A signature has one symbol per turn: the role initial ``s``, ``u`` or ``a``, or ``o`` for any other role, uppercased if
the text is truncated, or ``-`` if the turn must be deleted. Valid conversations match ``(s?(ua)+)?``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

UNUSABLE_SYMBOL = "-"

# Cost of each edit (keep, relabel, delete, insert), and the extra cost of retaining a truncated text.
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FINISHED = -1

# Indexed by state: the next state for each role, the role given to an inserted or relabelled turn, and the roles
# needed to complete the conversation.
TRANSITIONS = [
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
]
EXPECTED_ROLES = "uuau"
CLOSING_ROLES = ["", "ua", "a", ""]


class SuffixSolution(NamedTuple):
    """The optimal solution from a node and state: total cost, leading edits with their roles, and the shared tail."""

    cost: float
    edits: str = ""
    roles: str = ""
    rest: SuffixSolution | None = None

    def spelled(self) -> tuple[str, str]:
        """Return the full edit sequence and the role initial that each edit assigns to its turn."""
        steps = [self]
        while steps[-1].rest:
            steps.append(steps[-1].rest)
        return "".join(step.edits for step in steps), "".join(
            step.roles for step in steps
        )


class Route(NamedTuple):
    """A signature's optimal edit sequence from the ``source`` state to the ``target`` state."""

    audit: str
    roles: str
    source: int
    target: int
    cost: int


def _iter_edit_transitions(symbol: str, state: int) -> Iterator[tuple[str, str, int]]:
    """Yield a turn's candidate edits, their roles and the next state. Consecutive insertions are never optimal."""
    for edits, roles, from_state in [
        ("", "", state),
        ("I", EXPECTED_ROLES[state], TRANSITIONS[state][EXPECTED_ROLES[state]]),
    ]:
        yield edits + "D", roles + UNUSABLE_SYMBOL, from_state
        if symbol != UNUSABLE_SYMBOL:
            yield edits + "R", roles + EXPECTED_ROLES[from_state], TRANSITIONS[
                from_state
            ][EXPECTED_ROLES[from_state]]
        if (role := symbol.lower()) in TRANSITIONS[from_state]:
            yield edits + "K", roles + role, TRANSITIONS[from_state][role]


def _edit_cost(symbol: str, edits: str) -> int:
    return sum(map(EDIT_COSTS.get, edits)) + TRUNCATION_COST * (
        symbol.isupper() and not edits.endswith("D")
    )


class SuffixAutomaton:
    """The minimal automaton for signatures that end in the grammar state ``target``; each node is a distinct suffix.

    Signatures arrive reversed and sorted, so those that share a node are adjacent. Each node is therefore solved once
    per grammar state and can be discarded as soon as a signature diverges from it (Daciuk et al., 2000).
    """

    def __init__(self, target: int):
        if target == FINISHED:
            sink = [
                SuffixSolution(EDIT_COSTS["I"] * len(roles), "I" * len(roles), roles)
                for roles in CLOSING_ROLES
            ]
        else:
            sink = [
                SuffixSolution(0 if state == target else math.inf) for state in STATES
            ]
        self.target = target
        self.path = [sink]
        self.backwards = ""
        self.n_nodes = 1
        self.ways = {
            symbol: [
                [
                    (_edit_cost(symbol, transition[0]), *transition)
                    for transition in _iter_edit_transitions(symbol, state)
                ]
                for state in STATES
            ]
            for symbol in f"suaoSUAO{UNUSABLE_SYMBOL}"
        }

    def routes(self, reversed_signature: str) -> list[Route]:
        """Return a reversed signature's optimal route from each state that can reach the target."""
        shared_length = len(commonprefix([self.backwards, reversed_signature]))
        del self.path[shared_length + 1 :]
        for symbol in reversed_signature[shared_length:]:
            self.path.append(
                [
                    self._best(transitions, self.path[-1])
                    for transitions in self.ways[symbol]
                ]
            )
        self.backwards, self.n_nodes = (
            reversed_signature,
            self.n_nodes + len(reversed_signature) - shared_length,
        )
        reachable = (
            (state, best)
            for state, best in enumerate(self.path[-1])
            if best.cost < math.inf
        )
        return [
            Route(*best.spelled(), state, self.target, best.cost)
            for state, best in reachable
        ]

    @staticmethod
    def _best(
        transitions: list[tuple[int, str, str, int]], successor: list[SuffixSolution]
    ) -> SuffixSolution:
        # No transition's edits are a prefix of another's, so they alone break ties between equal-cost audits.
        cost, edits, roles, state = min(
            (step_cost + successor[next_state].cost, edits, roles, next_state)
            for step_cost, edits, roles, next_state in transitions
        )
        return SuffixSolution(cost, edits, roles, successor[state])


def chain_routes(pieces: Iterable[list[tuple[int, int, int]]]) -> list[int]:
    """Return the optimal route index for each piece of a conversation, from first to last.

    ``pieces`` must be in reverse order, each listing the source, target and cost of its routes, sorted by audit.
    """
    remaining_costs, choices = {FINISHED: 0}, []
    for routes in pieces:
        best: dict[int, tuple[int, int, int]] = {}
        for route_index, (source, target, cost) in enumerate(routes):
            if target in remaining_costs and (
                source not in best or cost + remaining_costs[target] < best[source][0]
            ):
                best[source] = cost + remaining_costs[target], route_index, target
        remaining_costs = {source: cost for source, (cost, _, _) in best.items()}
        choices.append(best)
    state, route_indices = START, []
    for best in reversed(choices):
        _, route_index, state = best[state]
        route_indices.append(route_index)
    return route_indices
