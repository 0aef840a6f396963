"""Convert conversations into training examples by prefix-target expansion.

Each assistant turn becomes one example, with the preceding turns as context and its own text as
the only training target. Each reply is therefore trained on exactly once, with the context the
model sees at inference. Output size is quadratic in conversation length by design. Only built-in
functions are used, and typical conversations need one shuffle. Long conversations are split into
both parts (ranges of turns) and runs (ranges of examples) to spread the write across all tasks.

Input rows have a ``conv_id``, a ``turn``, a ``role`` and a ``text``. Edge cases:

* Rows with a null ``conv_id`` are dropped. A null role or text is treated as empty.
* Null turns sort first. Ties are broken by role and text, and duplicate rows are preserved.
* Text is never truncated, extra columns are ignored, and empty input produces empty output.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    instr,
    last,
    length,
    lit,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyard.llm.frames import staging
from tallyard.operators.joins import join_lookup
from tallyard.operators.ranking import with_batch_number
from tallyard.sources.scratch import materialize

TURNS_PER_PART = 1_000
BYTES_PER_PART = 2**20
EXAMPLES_PER_RUN = 250

_TURN_BYTES = "bigint(octet_length(role)) + octet_length(text)"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``opens``, role, ``separates``, text and ``closes``.

    To prevent turn injection, these three delimiters and the tokenizer's ``reserved`` tokens are
    escaped in roles and text by inserting a backslash after their first character. Sequences that
    already look escaped get an extra backslash, which makes escaping reversible. All other text
    is unchanged.
    """

    opens: str = "<|im_start|>"
    separates: str = "<|im_sep|>"
    closes: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        tokens = self._controls()
        special_chars = {"\\", *(token[:1] for token in tokens)}
        if any(len(token) < 2 or special_chars & set(token[1:]) for token in tokens):
            raise ValueError(
                "no control string may hold a backslash, or another's first character"
            )
        delimiters = tokens[:3]
        if (
            "\\" in "".join(tokens)
            or sum(a.startswith(b) for a in delimiters for b in delimiters) > 3
        ):
            raise ValueError("the marks of a turn must differ, and hold no backslash")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._pattern(between=""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._pattern(between=r"\\"), "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn as text."""
        start_token, separator, end_token = map(lit, self._controls()[:3])
        return concat(
            start_token, self.escape(role), separator, self.escape(text), end_token
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text back into each turn's original ``role`` and ``text``."""

        def parse_turn(text: Column) -> Column:
            fields = split(
                substr(text, lit(len(self.opens) + 1)), re.escape(self.separates)
            )
            role, content = (self.unescape(fields[index]) for index in (0, 1))
            return struct(role.alias("role"), content.alias("text"))

        return transform(
            array_remove(split(rendered, re.escape(self.closes)), ""), parse_turn
        )

    def _controls(self) -> tuple[str, ...]:
        return (self.opens, self.separates, self.closes, *self.reserved)

    def _pattern(self, between: str) -> str:
        """Build a regex matching a control token's first character followed by ``between``.

        A lookahead requires the rest of the token, optionally preceded by backslashes.
        """
        first_chars = "".join(
            sorted({re.escape(token[0]) for token in self._controls()})
        )
        suffixes = "|".join(
            rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
            for token in self._controls()
        )
        return f"([{first_chars}])(?={suffixes}){between}"


def _aggregate_turns(
    df: DataFrame, template: ChatTemplate, *group_keys: str
) -> DataFrame:
    """Return each group's ``rendered`` turns, ``replies`` indices and ``is_answered`` flag."""
    turns = sort_array(collect_list(struct("turn", "role", "text")))
    reply_indices = transform(
        "turns", lambda turn, index: when(turn["role"] == "assistant", index)
    )
    return (
        df.groupBy(*group_keys)
        .agg(turns.alias("turns"))
        .select(
            *group_keys,
            transform("turns", lambda t: template.render(t["role"], t["text"])).alias(
                "rendered"
            ),
            array_compact(reply_indices).alias("replies"),
            (element_at("turns", -1)["role"] == "assistant").alias("is_answered"),
        )
    )


def _render_whole_conversations(df: DataFrame, template: ChatTemplate) -> DataFrame:
    return _aggregate_turns(df, template, "conv_id").selectExpr(
        "*", "0L AS part", "0L AS replies_before", "bigint(size(replies)) AS n_replies"
    )


def _render_split_conversations(
    df: DataFrame, template: ChatTemplate, max_turns: int, max_bytes: int
) -> DataFrame:
    """Like :func:`_render_whole_conversations`, but split each conversation into parts.

    Window functions run over the per-part counts only, not the rendered text.
    """
    with staging(df.sparkSession) as scratch:
        # Salt the sort key to spread heavily duplicated rows across range partitions.
        salted = df.withColumn("origin", spark_partition_id())
        sort_keys = ("conv_id", "turn", "role", "text", "origin")
        size = expr(_TURN_BYTES)
        batched = with_batch_number(
            salted, *sort_keys, size=size, max_rows=max_turns, max_size=max_bytes
        )
        block_turns = batched.withColumnRenamed("batch", "block")
        blocks = scratch.keep(
            scratch.table(_aggregate_turns(block_turns, template, "conv_id", "block"))
        )

    running_window = Window.partitionBy("conv_id").orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = blocks.selectExpr(
        "conv_id", "block", "size(replies) AS own", "is_answered"
    ).select(
        "conv_id",
        "block",
        (col("block") - F.min("block").over(full_window)).alias("part"),
        (F.sum("own").over(running_window) - col("own")).alias("replies_before"),
        F.sum("own").over(full_window).alias("n_replies"),
        last("is_answered").over(full_window).alias("is_answered"),
    )
    return blocks.drop("is_answered").join(counts, ["conv_id", "block"]).drop("block")


def _with_example_range(parts: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Add the range of examples that use each part: those for its replies and all later ones."""
    n_examples = col("n_replies") + (~col("is_answered") & keep_unanswered).cast("int")
    return (
        parts.withColumn("n_examples", n_examples)
        .selectExpr(
            "*", "replies_before AS first_example", "n_examples - 1 AS last_example"
        )
        .where("first_example <= last_example")
    )


def _replicate_and_repartition(parts: DataFrame) -> DataFrame:
    """Replicate each part once per run of examples and repartition the copies across all tasks.

    The partition count is explicit because Spark would otherwise base it on the pre-explode size.
    """
    starts = f"explode(sequence(first_example, last_example, {EXAMPLES_PER_RUN}L))"
    end = f"least(last_example, first_example + {EXAMPLES_PER_RUN - 1})"
    runs = parts.withColumn("first_example", expr(starts)).withColumn(
        "last_example", expr(end)
    )
    num_partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(num_partitions, "conv_id", "part", "first_example")


def _build_parts(
    turns: DataFrame,
    template: ChatTemplate,
    keep_unanswered: bool,
    max_turns: int,
    max_bytes: int,
) -> DataFrame:
    clean_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    is_long = expr(
        f"count(*) > {max_turns} OR sum({_TURN_BYTES}) > {max_bytes} AS is_long"
    )
    size_flags = clean_turns.groupBy(col("conv_id").alias("long_id")).agg(is_long)
    long_ids = materialize(size_flags.where("is_long").select("long_id"))
    if long_ids.isEmpty():
        return _with_example_range(
            _render_whole_conversations(clean_turns, template), keep_unanswered
        )
    flagged_turns = join_lookup(clean_turns, "conv_id", long_ids, "long_id")
    short_convs, long_convs = (
        flagged_turns.where(f"long_id IS {null_check}")
        for null_check in ("NULL", "NOT NULL")
    )
    short_parts = _with_example_range(
        _render_whole_conversations(short_convs, template), keep_unanswered
    )
    long_parts = _with_example_range(
        _render_split_conversations(long_convs, template, max_turns, max_bytes),
        keep_unanswered,
    )
    return short_parts.unionByName(_replicate_and_repartition(long_parts))


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Return one ``example`` per assistant turn, indexed from 0 to ``n_examples - 1``.

    ``text`` is the rendered conversation through that turn. The loss mask is the 0-based character
    range ``[loss_start, loss_end)``, which covers the reply without its delimiters. The text ends
    with the closing delimiter, so a trainer can extend the mask to include it.

    Turns after the last reply are dropped by default. With ``keep_unanswered``, they form one extra
    example with an empty mask, so that every turn appears in the output.

    Each row holds at most ``turns_per_part`` turns and ``bytes_per_part`` input bytes. The byte
    limit excludes the row's last turn, since turns are never split. Examples from longer
    conversations span multiple rows, whose texts concatenate in ``part`` order. All other examples
    have only part 0.
    """
    if min(turns_per_part, bytes_per_part) < 1:
        raise ValueError("a part needs room for a turn")
    examples = (
        _build_parts(turns, template, keep_unanswered, turns_per_part, bytes_per_part)
        .withColumn("example", expr("explode(sequence(first_example, last_example))"))
        .withColumn("reply", expr("get(replies, int(example - replies_before))"))
        .withColumn(
            "turns", expr("slice(rendered, 1, coalesce(reply + 1, size(rendered)))")
        )
        .withColumn("text", array_join("turns", ""))
    )
    target = get("rendered", col("reply"))
    header_length = instr(target, template.separates) - 1 + len(template.separates)
    loss_start = length("text") - length(target) + header_length
    loss_end = when(target.isNotNull(), length("text") - len(template.closes))
    return examples.select(
        "conv_id",
        "example",
        "n_examples",
        "part",
        "text",
        coalesce(loss_start, lit(0)).alias("loss_start"),
        coalesce(loss_end, lit(0)).alias("loss_end"),
    )


def extract_loss_masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask in a row from :func:`expand_examples`."""
    return template.unescape(
        expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )
