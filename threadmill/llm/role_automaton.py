"""Minimum-cost repair of chat role sequences.

A finite state machine defines the valid sequences: an optional system message, then alternating user and
assistant messages, ending with the assistant. The state is the role of the latest message. Each turn is kept,
relabelled or merged into the previous message, and empty messages may be inserted.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
ROLES = STATES[1:]

# Maps (source state, destination state) to the cost of that transition.
TransitionCosts = Mapping[tuple[str, str], int]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. ``assign`` applies to turns whose role is missing or unknown."""

    merge: int = 1
    assign: int = 1
    insert: int = 2
    relabel: int = 3

    def naming(self, input_role: str | None, role: str) -> int:
        """Return the cost of labelling a turn as ``role``, given its ``input_role``."""
        return 0 if role == input_role else self.relabel if input_role else self.assign


class _Transition(NamedTuple):
    cost: int
    opened: tuple[str, ...]


def _enumerate_paths(state: str, max_length: int) -> Iterator[tuple[str, ...]]:
    """Yield every valid sequence of at most ``max_length`` roles following ``state``."""
    yield ()
    for role in VALID_TRANSITIONS[state] if max_length else ():
        yield from (
            (role, *suffix) for suffix in _enumerate_paths(role, max_length - 1)
        )


def _moves(
    input_role: str | None, costs: RepairCosts
) -> dict[tuple[str, str], _Transition]:
    """Return the minimum-cost transition that consumes a turn with ``input_role``, for each pair of states.

    The turn is added to the last message the transition opens, or to the current message if it opens none.
    """
    candidates = []
    for src in STATES:
        for opened in _enumerate_paths(src, len(ROLES)):
            if (dst := (src, *opened)[-1]) != START:
                placement_cost = (
                    costs.insert * (len(opened) - 1) if opened else costs.merge
                )
                candidates.append(
                    (
                        _Transition(
                            costs.naming(input_role, dst) + placement_cost, opened
                        ),
                        (src, dst),
                    )
                )
    return {edge: transition for transition, edge in sorted(candidates, reverse=True)}


def _get_closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages needed to complete a conversation from ``state``."""
    return min(
        (
            path
            for path in _enumerate_paths(state, 2)
            if (state, *path)[-1] == ASSISTANT
        ),
        key=len,
    )


def _viterbi_forward(
    start_state: str, steps: Sequence[TransitionCosts]
) -> tuple[dict[str, int], list[dict[str, str]]]:
    """Return the minimum cost of reaching each state after ``steps``, and the backpointers for each step."""
    min_costs, backpointers = {start_state: 0}, []
    for step in steps:
        candidates = [
            (min_costs[src] + cost, src, dst)
            for (src, dst), cost in step.items()
            if src in min_costs
        ]
        candidates.sort(reverse=True)
        min_costs = {dst: cost for cost, _, dst in candidates}
        backpointers.append({dst: src for _, src, dst in candidates})
    return min_costs, backpointers


class RoleRepairer:
    """Repairs roles by dynamic programming, both within a conversation part and across the parts of a long one."""

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        self._moves = {
            input_role: _moves(input_role, costs) for input_role in (None, *ROLES)
        }
        self._closing_costs = {
            state: costs.insert * len(_get_closing_roles(state)) for state in STATES
        }

    def _steps(self, roles: Sequence[str | None]) -> list[TransitionCosts]:
        return [
            {edge: transition.cost for edge, transition in self._moves[role].items()}
            for role in roles
        ]

    def _states(
        self, steps: Sequence[TransitionCosts], start_state: str, end_state: str | None
    ) -> list[str]:
        """Return the minimum-cost state path to ``end_state``, or to a complete conversation if it is None."""
        min_costs, backpointers = _viterbi_forward(start_state, steps)
        states = [
            end_state
            or min(
                sorted(min_costs),
                key=lambda state: min_costs[state] + self._closing_costs[state],
            )
        ]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def crossings(self, roles: Sequence[str | None]) -> list[tuple[str, str, int]]:
        """Return a part's minimum repair cost from each start state to each reachable end state."""
        steps = self._steps(roles)
        return [
            (src, dst, cost)
            for src in STATES
            for dst, cost in _viterbi_forward(src, steps)[0].items()
        ]

    def cuts(self, parts: Sequence[dict]) -> list[tuple[int, str, str | None]]:
        """Return each part's id, start state and required end state (None for the last part)."""
        steps = [
            {(edge["old"], edge["new"]): edge["cost"] for edge in part["crossings"]}
            for part in parts
        ]
        states = [*self._states(steps, START, None)[:-1], None]
        return [
            (part["part"], *boundary_states)
            for part, boundary_states in zip(parts, pairwise(states))
        ]

    def _message(
        self,
        role: str,
        first_turn: int,
        input_roles: Sequence[str | None],
        is_continuation: bool,
    ) -> dict:
        n_merged = max(len(input_roles) - (not is_continuation), 0)
        label_cost = sum(
            self._costs.naming(input_role, role) for input_role in input_roles
        )
        stats = {
            "n_turns": len(input_roles),
            "n_merged": n_merged,
            "n_relabelled": sum(input_role != role for input_role in input_roles),
            "n_inserted": int(not input_roles),
            "cost": (
                label_cost + self._costs.merge * n_merged
                if input_roles
                else self._costs.insert
            ),
        }
        return {
            "role": role,
            "first": first_turn,
            "continues": is_continuation,
            **stats,
        }

    def repair(
        self, roles: Sequence[str | None], start_state: str, end_state: str | None
    ) -> list[dict]:
        """Return a part's repaired messages, each with its role, turn range from ``first`` and repair statistics."""
        states = self._states(self._steps(roles), start_state, end_state)
        transitions = (
            self._moves[input_role][edge]
            for input_role, edge in zip(roles, pairwise(states))
        )
        starts = [
            (role, turn, False)
            for turn, transition in enumerate(transitions)
            for role in transition.opened
        ]
        if not starts or starts[0][1] > 0:
            starts.insert(0, (start_state, 0, True))
        starts += [
            (role, len(roles), False)
            for role in (() if end_state else _get_closing_roles(states[-1]))
        ]
        stops = [*(start for _, start, _ in starts[1:]), len(roles)]
        return [
            self._message(role, start, roles[start:stop], is_continuation)
            for (role, start, is_continuation), stop in zip(starts, stops)
        ]
