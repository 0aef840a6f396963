"""Test that repairs match an exhaustive search regardless of chunking. All turns are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyard.llm import conversation_repair
from tallyard.llm.convergence import Sweep
from tallyard.llm.conversation_repair import plan_repairs, repair_report, apply_repairs
from tallyard.llm.kernels import viterbi
from tallyard.sources.scratch import materialize
from tests.llm import chats
from tests.support import assert_rows, rows_of

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "_": "user"}


def _make_turns_from_symbols(symbols: str, conv_id: int = 1) -> list[chats.Turn]:
    return [
        (
            conv_id,
            turn,
            ROLES[symbol.lower()],
            f"{turn}{'.' * symbol.islower()}" * (symbol != "_"),
        )
        for turn, symbol in enumerate(symbols)
    ]


def _trace_audit(symbols: str) -> str:
    return viterbi.trace(symbols, viterbi.TERMINAL_VECTOR, viterbi.EMPTY, True)[0]


def _assert_repairs(spark, rows: list[chats.Turn], **options) -> None:
    edits_df = materialize(
        plan_repairs(chats.make_conversations_df(spark, rows), **options)
    )
    conversations = chats.group_sorted_turns(rows).items()
    assert_rows(
        repair_report(edits_df),
        [
            (conv_id, *chats.build_repair_report(turns))
            for conv_id, turns in conversations
        ],
    )
    assert_rows(
        apply_repairs(edits_df),
        [
            (conv_id, turn_number, *turn)
            for conv_id, turns in conversations
            for turn_number, turn in enumerate(chats.find_min_cost_repair(turns)[2])
        ],
    )


@pytest.fixture
def table_sweeps(monkeypatch) -> list[Sweep]:
    """Record each sweep that falls back to evaluating every start state."""
    original, calls = Sweep._starts_by_table, []
    monkeypatch.setattr(
        Sweep,
        "_starts_by_table",
        lambda sweep, rows: calls.append(sweep) or original(sweep, rows),
    )
    return calls


@pytest.mark.parametrize(
    ("symbols", "audit"),
    {
        "sua": "KKK",
        "s": "D",
        "u": "KI",
        "a": "IK",
        "uu": "KR",
        "U": "D",
        "u_": "KDI",
    }.items(),
)
def test_audits_match_hand_computed_values(symbols, audit):
    assert _trace_audit(symbols) == audit


def test_short_conversations_get_lexicographically_smallest_min_cost_audit():
    for length in range(5):
        for symbols in map("".join, itertools.product("suaxSUA_", repeat=length)):
            assert (
                _trace_audit(symbols)
                == chats.find_min_cost_repair(_make_turns_from_symbols(symbols))[1]
            )


def test_rerun_stops_early_when_costs_differ_from_previous_run_by_a_constant():
    steps = viterbi.backward_steps("ua" * 500)
    end = viterbi.sweep(steps, viterbi.TERMINAL_VECTOR)
    for start in range(len(viterbi.VECTORS)):
        remaining_steps = iter(steps)
        assert viterbi.sweep(
            remaining_steps, start, viterbi.TERMINAL_VECTOR, end
        ) == viterbi.sweep(steps, start)
        assert len(list(remaining_steps)) > 990


@pytest.mark.parametrize("chunk_bytes", [2**20, 100])
def test_edge_case_conversations_match_exhaustive_search(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(conversation_repair, "_EDITS_PER_SLICE", 4)
    _assert_repairs(spark, chats.make_edge_case_turns(), chunk_bytes=chunk_bytes)


def test_long_conversation_converges_with_only_fix_up_passes(spark, table_sweeps):
    rng = random.Random(1)
    symbols = "".join(rng.choice([role] * 12 + [*"suaxUA_"]) for role in "ua" * 300)
    rows = _make_turns_from_symbols(symbols)
    rows += [(1, 600 + i, *row[2:]) for i, row in enumerate(rows[:3])]
    _assert_repairs(spark, rows, chunk_bytes=1000)
    assert not table_sweeps


def test_non_converging_conversations_are_repaired_exactly(spark, table_sweeps):
    rows = [
        *_make_turns_from_symbols("u" * 151),
        *_make_turns_from_symbols("u" + "_" * 150 + "a", 2),
        *_make_turns_from_symbols("ua" * 20, 3),
    ]
    _assert_repairs(spark, rows, chunk_bytes=170)
    assert {sweep.is_backward for sweep in table_sweeps} == {True, False}


@pytest.mark.parametrize("turn", ["id", "7"], ids=["many turns", "one repeated row"])
def test_skewed_conversation_is_distributed_across_partitions(spark, settings, turn):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns_df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        "'Hello.' AS text",
    )
    partition_counts_df = (
        conversation_repair._sort_turns(turns_df).groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 20_000 * 0.6


def test_empty_input_returns_no_rows(spark):
    edits_df = plan_repairs(chats.make_conversations_df(spark, []))
    assert rows_of(edits_df) == rows_of(repair_report(edits_df)) == []
