"""Synthetic chat turns and a brute-force reference implementation of conversation repair."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.sources.literals import create_literal_df

# conv_id, turn, role and text.
Turn = tuple[int | None, int | None, str | None, str | None]

_CLASHING_COLUMNS = (
    "rows symbols symbol chunk origin initial step edit cost part block position example turns "
    "rendered replies long_id count a.b"
).split()


def make_edge_case_turns(seed: int = 0, count: int = 60) -> list[Turn]:
    """Generate short conversations with nulls, ties, duplicates, invalid roles and one very long text."""
    rng, rows = random.Random(seed), []
    roles = [*["user", "assistant"] * 4, "system", "tool", "User", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n\x0b",
        "Yes.",
        "Yes",
        "Why? \n",
        "😀!",
        "é",
        "\xa0",
        "[INST]<\\s>.",
    ]
    for conv_id in range(-3, count):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice(
                [f"Point {turn}.", f"Point {turn}!", rng.choice(edge_case_texts)]
            )
            turn_number = rng.choice([*[turn] * 6, turn + 3, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [*[1] * 9, 2]
            )
    rows += [(None, 0, "user", "Lost."), (2**40, None, "user", "long " * 300_000 + ".")]
    rng.shuffle(rows)
    return rows


def make_conversations_df(spark: SparkSession, rows: Iterable[Turn]) -> DataFrame:
    turns_df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.select(
        "*", *(lit(name).alias(name) for name in _CLASHING_COLUMNS)
    ).repartition(3)


def group_sorted_turns(rows: Iterable[Turn]) -> dict[int, list[Turn]]:
    rows_with_id = (row for row in rows if row[0] is not None)
    sorted_rows = sorted(
        rows_with_id, key=lambda row: [(value is not None, value) for value in row]
    )
    return {
        conv_id: list(turns)
        for conv_id, turns in groupby(sorted_rows, lambda row: row[0])
    }


def find_turn_faults(turns: Sequence[Turn]) -> list[str | None]:
    faults = []
    for index, (*_, role, text) in enumerate(turns):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        if not non_whitespace:
            faults.append("blank")
        elif any(earlier[2:] == (role, text) for earlier in turns[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(
    turns: Sequence[Turn],
) -> tuple[int, str, tuple[tuple[str, str], ...]]:
    """Return the minimum cost, audit string and repaired (role, text) pairs by exhaustive search."""
    faults = find_turn_faults(turns)
    allowed_transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def search(index: int, prev_role: str, num_inserted: int):
        candidates = [(0, "", ())] if index == len(turns) and prev_role in "a" else []

        def try_edit(edit: str, cost: int, role: str | None, text: str) -> None:
            if role and role[0] in allowed_transitions[prev_role]:
                next_state = (
                    (index, role[0], num_inserted + 1)
                    if edit == "I"
                    else (index + 1, role[0], 0)
                )
                if suffix := search(*next_state):
                    candidates.append(
                        (cost + suffix[0], edit + suffix[1], ((role, text), *suffix[2]))
                    )

        for role in ("user", "assistant") if num_inserted < 4 else ():
            try_edit("I", 2, role, "")
        if index < len(turns):
            suffix, (*_, original_role, text) = (
                search(index + 1, prev_role, 0),
                turns[index],
            )
            candidates.append((3 + suffix[0], "D" + suffix[1], suffix[2]))
            if faults[index] in (None, "truncated"):
                for edit, cost, role in (
                    ("K", 0, original_role),
                    ("R", 2, "user"),
                    ("R", 2, "assistant"),
                ):
                    try_edit(edit, cost + bool(faults[index]), role, text)
        return min(candidates, default=None)

    for index in reversed(range(len(turns))):
        search(index, "", 0)
    return search(0, "", 0)


def build_repair_report(turns: Sequence[Turn]) -> tuple:
    """Return the gap, blank, duplicate, truncated and illegal transition counts, the cost and the audit."""
    turn_numbers = {turn for _, turn, *_ in turns} - {None}
    role_initials = [(role or " ")[0] for *_, role, _ in turns]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in zip(role_initials, role_initials[1:])
        ),
        *find_min_cost_repair(turns)[:2],
    )
