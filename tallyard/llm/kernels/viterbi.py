"""Viterbi steps for repairing a conversation's role sequence, one chunk of rows at a time.

A chunk is a string of *symbols*, one per row: ``s``, ``u``, ``a`` or ``x`` (any other) for its
role, in upper case if the row is truncated, or :data:`BLANK` or :data:`DUPLICATE`.

A *state* is the last role of the repaired conversation so far. A *vector* holds, for each state,
the minimum cost of repairing all remaining rows. Adding a constant to a whole vector changes no
decision, so vectors are normalized to start with 0. This leaves few distinct vectors, which are
referenced by index: vectors with the same index differ only by a constant.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

BLANK, DUPLICATE = "_", "="
SYMBOLS = "suaxSUAX" + BLANK + DUPLICATE

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

STATES = EMPTY, SYSTEM, USER, ASSISTANT = range(4)

_ROLE_INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}

# The roles that must be inserted if the conversation ends in a given state.
_MISSING_ROLES = {EMPTY: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}

# One row's transition table, mapping a vector index or a state to the next one.
Step = Sequence[int]


class _Move(NamedTuple):
    """One row's edit and any insertions before it. Moves sort by cost, then by audit string."""

    cost: int
    edits: str
    roles: str
    state: int


def _generate_moves(state: int, symbol: str) -> Iterator[_Move]:
    cost, edits, roles = 0, "", ""
    # If a row must be deleted, inserting after it costs the same and its audit string sorts first.
    # Otherwise, two insertions are enough to visit every reachable state.
    must_delete = symbol in (BLANK, DUPLICATE)
    for _ in range(1 if must_delete else 3):
        expected = ASSISTANT if state == USER else USER
        yield _Move(cost + EDIT_COSTS["D"], edits + "D", roles + "-", state)
        allowed = (SYSTEM, expected) if state == EMPTY else (expected,)
        keep_edits = [
            ("K", target)
            for target in allowed
            if _ROLE_INITIALS[target] == symbol.lower()
        ]
        for edit, target in [] if must_delete else [*keep_edits, ("R", expected)]:
            edit_cost = EDIT_COSTS[edit] + TRUNCATION_COST * symbol.isupper()
            yield _Move(
                cost + edit_cost, edits + edit, roles + _ROLE_INITIALS[target], target
            )
        cost = cost + EDIT_COSTS["I"]
        edits = edits + "I"
        roles = roles + _ROLE_INITIALS[expected]
        state = expected


def _build_transition_tables() -> tuple[list, dict, dict]:
    """Return all reachable vectors, and lookup tables of the preceding vector and best moves.

    Both tables are indexed by a row's symbol, then by the index of the vector after that row.
    """
    vectors = [tuple(EDIT_COSTS["I"] * len(_MISSING_ROLES[state]) for state in STATES)]
    vector_before, best_moves = ({symbol: [] for symbol in SYMBOLS} for _ in range(2))
    for vector_after in vectors:
        for symbol in SYMBOLS:
            moves = [
                min(
                    move._replace(cost=move.cost + vector_after[move.state])
                    for move in candidates
                )
                for candidates in (_generate_moves(state, symbol) for state in STATES)
            ]
            vector = tuple(move.cost - moves[0].cost for move in moves)
            if vector not in vectors:
                vectors.append(vector)
            vector_before[symbol].append(vectors.index(vector))
            best_moves[symbol].append(moves)
    return vectors, vector_before, best_moves


VECTORS, _VECTOR_BEFORE, _BEST_MOVES = _build_transition_tables()

# The index of the vector after a conversation's last row.
TERMINAL_VECTOR = 0


def backward_steps(symbols: str) -> list[Step]:
    """Return the transitions from the vector after a chunk to the vector before it."""
    return [_VECTOR_BEFORE[symbol] for symbol in reversed(symbols)]


def _get_best_moves(symbols: str, vector: int) -> list[Sequence[_Move]]:
    """Return each row's best move from every state, given the vector after the chunk."""
    moves = []
    for symbol in reversed(symbols):
        moves.append(_BEST_MOVES[symbol][vector])
        vector = _VECTOR_BEFORE[symbol][vector]
    return moves[::-1]


def forward_steps(symbols: str, vector: int) -> list[Step]:
    """Return the transitions from the state before a chunk to the state after it."""
    return [
        [move.state for move in moves] for moves in _get_best_moves(symbols, vector)
    ]


def sweep(
    steps: Iterable[Step],
    start: int,
    prev_start: int | None = None,
    prev_end: int | None = None,
) -> int:
    """Apply ``steps`` to ``start``, stopping early once the path converges with the prior run's."""
    for step in steps:
        if start == prev_start:
            return prev_end
        start = step[start]
        prev_start = None if prev_start is None else step[prev_start]
    return start


def trace(symbols: str, vector: int, state: int, is_last: bool) -> tuple[str, str]:
    """Return a chunk's edits and the resulting role initial for each, or ``-`` for a deletion."""
    path = []
    for moves in _get_best_moves(symbols, vector):
        path.append(moves[state])
        state = moves[state].state
    missing_roles = _MISSING_ROLES[state] if is_last else ""
    edits = "".join(move.edits for move in path) + "I" * len(missing_roles)
    return edits, "".join(move.roles for move in path) + missing_roles
