"""Detect faulty turns in a conversation and compute the edits that make it well formed.

A well-formed conversation is empty, or has an optional system turn followed by one or more
user/assistant exchanges. Roles are identified by their first letter, and the repair state is the
role initial of the last emitted turn.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import xxhash

from wardspan.llm.viterbi import Transition, SurvivorPaths

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
START, END = "^", "$"
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_NEXT_ROLE = {START: "user", "s": "user", "u": "assistant", "a": "user"}
_COMPLETE = START, "a"
_ROLE_INITIALS = "s", "u", "a"


class EditCosts(NamedTuple):
    """The cost of each edit. Keeping a turn is free, but any retained truncated turn costs extra."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Turn(NamedTuple):
    """A turn's number, role and text, and whether an earlier segment has the same role and text."""

    turn: int | None
    role: str
    text: bytes
    seen_before: bool = False


class Edit(NamedTuple):
    """An edit to a turn, or the insertion of an empty turn. ``new_role`` is None for deletions."""

    edit: str
    cost: int
    new_role: str | None
    turn: int | None = None
    role: str | None = None
    text: bytes = b""
    fault: str | None = None


def detect_faults(turns: Iterable[Turn]) -> Iterator[tuple[Turn, str | None]]:
    """Yield each turn with its first matching fault in ``FAULTS``, or None."""
    seen = set()
    for turn in turns:
        dedup_key = (turn.role, xxhash.xxh3_128_digest(turn.text))
        last_byte = turn.text.rstrip()[-1:]
        if not last_byte:
            yield turn, BLANK
        elif turn.seen_before or dedup_key in seen:
            yield turn, DUPLICATE
        else:
            yield turn, None if last_byte in b".!?" else TRUNCATED
        seen.add(dedup_key)


class TurnRepairer:
    """Finds the minimum-cost edit sequence, breaking ties lexicographically by edit code."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )
        self.costs = costs
        # Pruning bound: being in another state costs at most two insertions and one deletion (of a
        # system turn).
        self.slack = 2 * costs.insert + costs.delete
        self._moves = {
            turn_type: {
                state: sorted(self._turn_moves(state, *turn_type))
                for state in _NEXT_ROLE
            }
            for turn_type in product((*_ROLE_INITIALS, None), (*FAULTS, None))
        }
        self._endings = {
            state: {state: [Transition((), END, 0)]} for state in _NEXT_ROLE
        }
        self._endings[END] = {
            state: [*self._closing_moves(state)] for state in _NEXT_ROLE
        }

    def edits(
        self, turns: Iterable[Turn], start: str = START, end: str = END
    ) -> Iterator[Edit]:
        """Yield the edits from state ``start`` to ``end``, each as soon as it is final."""
        decoder = SurvivorPaths(start, self.slack)
        pending_turns = deque()

        def resolve_edits(steps: list) -> Iterator[Edit]:
            for edit in (edit for step in steps for edit in step):
                if edit.edit == INSERT:
                    yield edit
                else:
                    turn, fault = pending_turns.popleft()
                    role = turn.role if edit.edit == KEEP else edit.new_role
                    yield Edit(
                        edit.edit,
                        edit.cost,
                        role,
                        turn.turn,
                        turn.role,
                        turn.text,
                        fault,
                    )

        for turn, fault in detect_faults(turns):
            pending_turns.append((turn, fault))
            yield from resolve_edits(decoder.advance(self._moves_for(turn, fault)))
        yield from resolve_edits(decoder.advance(self._endings[end]))

    def crossings(self, turns: Iterable[Turn]) -> Iterator[tuple[str, int, str, int]]:
        """Yield (start state, tie-break rank, end state, cost) per survivor path of a segment."""
        decoders = {state: SurvivorPaths(state, self.slack) for state in _NEXT_ROLE}
        for turn, fault in detect_faults(turns):
            for decoder in decoders.values():
                decoder.advance(self._moves_for(turn, fault))
        for start, decoder in decoders.items():
            for rank, (end, cost) in enumerate(decoder.costs().items()):
                yield start, rank, end, cost

    def route(self, segments: Iterable[dict[str, list[Transition]]]) -> Iterator:
        """Yield the steps of the best path across consecutive segments, given their transitions."""
        decoder = SurvivorPaths(START, self.slack)
        for transitions in segments:
            yield from decoder.advance(transitions)
        yield from decoder.advance(self._endings[END])[:-1]

    def _moves_for(self, turn: Turn, fault: str | None) -> dict[str, list[Transition]]:
        return self._moves[
            turn.role[:1] if turn.role.startswith(_ROLE_INITIALS) else None, fault
        ]

    def _insertions(self, state: str) -> Iterator[Transition]:
        """Yield transitions that insert zero, one and two turns; more would reach no new state."""
        step: tuple[Edit, ...] = ()
        for count in range(3):
            yield Transition(step, state, count * self.costs.insert)
            role = _NEXT_ROLE[state]
            step = (*step, Edit(INSERT, self.costs.insert, role))
            state = role[0]

    def _closing_moves(self, state: str) -> Iterator[Transition]:
        for step, next_state, cost in self._insertions(state):
            if next_state in _COMPLETE:
                yield Transition(step, END, cost)

    def _turn_moves(
        self, state: str, role_initial: str | None, fault: str | None
    ) -> Iterator[Transition]:
        penalty = self.costs.truncated * (fault == TRUNCATED)
        for insertions, current_state, cost in self._insertions(state):
            role = _NEXT_ROLE[current_state]
            options = [(Edit(DELETE, self.costs.delete, None), current_state)]
            if fault not in (BLANK, DUPLICATE):
                options.append(
                    (Edit(REROLE, self.costs.rerole + penalty, role), role[0])
                )
                if role_initial == role[0] or (current_state, role_initial) == (
                    START,
                    "s",
                ):
                    options.append((Edit(KEEP, penalty, None), role_initial))
            for edit, next_state in options:
                yield Transition((*insertions, edit), next_state, cost + edit.cost)
