"""Test that examples match a reference rendering and round-trip exactly. All turns are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, repeat, spark_partition_id

from tallyard.llm.chat_formatting import (
    ChatTemplate,
    expand_examples,
    extract_loss_masked_text,
)
from tallyard.sources.literals import create_literal_df
from tests.llm import chats
from tests.support import get_physical_plan, rows_of

BRACKET_TEMPLATE = ChatTemplate("[$1]", "[.*]", "^end", reserved=("-x",))


def _escape_special_tokens(text: str) -> str:
    return re.sub(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])", r"\g<0>\\", text)


def _build_expected_examples(
    rows: list[chats.Turn], keep_unanswered: bool
) -> dict[tuple, tuple]:
    """Return the expected text, loss-masked text and reply for every example of each conversation."""
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    examples = {}
    for conv_id, turns in chats.group_sorted_turns(filled_rows).items():
        conv_examples, history = [], ""
        for *_, role, text in turns:
            history += (
                f"<|im_start|>{role}<|im_sep|>{_escape_special_tokens(text)}<|im_end|>"
            )
            if role == "assistant":
                conv_examples.append((history, _escape_special_tokens(text), text))
        if keep_unanswered and turns[-1][2] != "assistant":
            conv_examples.append((history, "", ""))
        examples |= {
            (conv_id, i, len(conv_examples)): example
            for i, example in enumerate(conv_examples)
        }
    return examples


@pytest.mark.parametrize("keep_unanswered", [False, True])
@pytest.mark.parametrize(
    "turns_per_part, bytes_per_part", [(1000, 2**30), (3, 2**30), (1000, 90)]
)
def test_creates_one_example_per_reply_with_full_history(
    spark, monkeypatch, turns_per_part, bytes_per_part, keep_unanswered
):
    monkeypatch.setattr("tallyard.llm.chat_formatting.EXAMPLES_PER_RUN", 4)
    rows = chats.make_edge_case_turns()
    part_limits = (turns_per_part, bytes_per_part)
    examples_df = expand_examples(
        chats.make_conversations_df(spark, rows),
        ChatTemplate(),
        keep_unanswered,
        *part_limits,
    )
    actual = {}
    sorted_rows = sorted(rows_of(examples_df.select("*", extract_loss_masked_text())))
    for key, parts in groupby(sorted_rows, lambda row: row[:3]):
        part_numbers, texts, starts, ends, reply_texts = zip(
            *(part[3:] for part in parts)
        )
        assert part_numbers == tuple(range(len(part_numbers)))
        assert max(text.count("<|im_start|>") for text in texts) <= turns_per_part
        masked_texts = (
            text[start:end] for text, start, end in zip(texts, starts, ends)
        )
        actual[key] = tuple(map("".join, (texts, masked_texts, reply_texts)))
    assert actual == _build_expected_examples(rows, keep_unanswered)


def test_long_conversation_examples_are_distributed_across_partitions(spark):
    turns_df = spark.range(12_000).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'Ok.' text",
    )
    examples_df = expand_examples(turns_df).select(
        spark_partition_id().alias("task"), "text"
    )
    partition_sizes = dict(
        examples_df.groupBy("task").agg(F.sum(octet_length("text"))).collect()
    ).values()
    turn_pair = "<|im_start|>user<|im_sep|>Ok.<|im_end|><|im_start|>assistant<|im_sep|>Ok.<|im_end|>"
    assert sum(partition_sizes) == len(turn_pair) * sum(range(6_001))
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_row_size_is_bounded_for_long_turns(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    text_expr = "repeat('é', 50000) AS text"
    examples_df = expand_examples(
        spark.range(60).selectExpr("7L conv_id", "id turn", role_expr, text_expr)
    )
    aggregations = (
        F.max(octet_length("text")),
        F.sum(col("loss_end") - col("loss_start")),
    )
    max_row_bytes, total_loss_chars = examples_df.agg(*aggregations).first()
    assert max_row_bytes < 2**20 + 101_000 and total_loss_chars == 30 * 50_000


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_rendering_prevents_special_token_injection_and_round_trips(spark, template):
    delimiters = (template.opens, template.separates, template.closes)
    special_tokens = (*delimiters, *template.reserved)
    rng = random.Random(0)
    fragments = [
        *special_tokens,
        *(t[0] for t in special_tokens),
        *(t[1:] for t in special_tokens),
        *"\\\\\\\n😀",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2))
        for _ in range(2000)
    ]
    rendered_col = template.render(col("role"), col("text"))
    turns_df = create_literal_df(spark, turns, "role string, text string")
    for role, text, rendered_text, parsed in rows_of(
        turns_df.select("*", rendered_col, template.parse(repeat(rendered_col, 2)))
    ):
        assert [rendered_text.count(token) for token in special_tokens] == [
            t in delimiters for t in special_tokens
        ]
        assert parsed == [{"role": role, "text": text}] * 2


def test_ordinary_text_is_not_escaped(spark):
    code = r"if a < b[0]: print('<b>\n', [INSTANCE], '\\</span>')"
    assert spark.range(1).select(ChatTemplate().escape(lit(code))).first()[0] == code


@pytest.mark.parametrize(
    "marks",
    [("<a", "<a", "<c"), ("<", "<b", "<c"), ("<<a", "<b", "<c"), (r"\a", "<b", "<c")],
)
def test_rejects_ambiguous_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        expand_examples(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            expand_examples(
                chats.make_conversations_df(spark, []), keep_unanswered=True
            )
        )
        == []
    )
