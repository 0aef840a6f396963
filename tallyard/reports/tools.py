"""Reports on tool permission decisions and execution results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    grouping,
    lit,
    try_divide,
)

from tallyard.functions.formatting import percentage
from tallyard.operators.joins import union_all
from tallyard.operators.nulls import zero_for_null
from tallyard.operators.percentiles import exact_percentiles
from tallyard.operators.ranking import top_n_per_group
from tallyard.reports.measures import with_employees


def _count_decisions(decision: str) -> Column:
    return count_if(col("decision") == decision)


def _run_measure_exprs(results: DataFrame) -> dict[str, str]:
    """Return each measure's SQL expression, for raw runs or :func:`aggregate_runs` output."""
    raw_exprs = {"runs": "1", "successes": "int(success)", "total_ms": "duration_ms"}
    return (
        {name: name for name in raw_exprs} if "runs" in results.columns else raw_exprs
    )


def aggregate_runs(results: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``runs``, ``successes`` and ``total_ms`` per key. Also usable as report input."""
    agg_exprs = (
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _run_measure_exprs(results).items()
    )
    return results.groupBy(*keys).agg(*agg_exprs)


def aggregate_decisions(decisions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total decisions, accepts and rejects per key, from raw or pre-aggregated rows."""
    counts = {
        "total_decisions": F.count("*"),
        "accepts": _count_decisions("accept"),
        "rejects": _count_decisions("reject"),
    }
    if "decision" not in decisions.columns:
        counts = {name: F.sum(name) for name in counts}
    return decisions.groupBy(*keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )


def _order_by_executions_desc() -> tuple[Column, str]:
    return desc_nulls_last("total_executions"), "tool_name"


def tool_decision_stats(decisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count decisions per tool. Values other than accept and reject count only in the total."""
    return aggregate_decisions(decisions, *by, "tool_name")


def _run_totals(results: DataFrame) -> DataFrame:
    return results.groupBy("tool_name").agg(
        F.count("*").alias("total_executions"),
        count_if("success").alias("successes"),
        avg("duration_ms").alias("avg_duration_ms"),
    )


def tool_result_stats(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return execution count, success count, and mean and exact p95 duration per tool."""
    measures = {
        name: F.expr(expr) for name, expr in _run_measure_exprs(results).items()
    }
    run_stats = exact_percentiles(
        results.withColumns(measures),
        col("duration_ms"),
        [95],
        by=[*by, "tool_name"],
        weight="runs",
        successes=(F.sum, "successes"),
        total_ms=(F.sum, "total_ms"),
    )
    return run_stats.selectExpr(
        *by,
        "tool_name",
        "value_count AS total_executions",
        "successes",
        "total_ms / value_count AS avg_duration_ms",
        "p95 AS p95_duration_ms",
    )


def _join_decisions(
    run_stats: DataFrame, decisions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join run and decision stats by tool and add rates. Unmatched sides stay null."""
    return (
        tool_decision_stats(decisions, by)
        .join(run_stats, [*by, "tool_name"], "full")
        .withColumns(
            {
                "accept_rate": col("accepts") / col("total_decisions"),
                "success_rate": col("successes") / col("total_executions"),
            }
        )
    )


def tool_usage_summary(
    decisions: DataFrame, results: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return decisions, executions, rates and durations per tool, most executed first."""
    summary = _join_decisions(tool_result_stats(results, by), decisions, by)
    return summary.orderBy(*by, *_order_by_executions_desc())


def most_used_tools(
    decisions: DataFrame, results: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the top N tools by execution count, with their success rates."""
    tool_stats = _join_decisions(_run_totals(results), decisions)
    tool_usage = tool_stats.select("tool_name", "total_executions", "success_rate")
    return top_n_per_group(tool_usage, top_n, *_order_by_executions_desc())


def slowest_tools(
    decisions: DataFrame, results: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the top N tools by mean duration, with no minimum execution count."""
    tool_stats = _join_decisions(_run_totals(results), decisions)
    tool_durations = tool_stats.select(
        "tool_name", "avg_duration_ms", "total_executions"
    )
    return top_n_per_group(
        tool_durations, top_n, desc_nulls_last("avg_duration_ms"), "tool_name"
    )


def tool_statistics_report(decisions: DataFrame, results: DataFrame) -> DataFrame:
    """Return statistics for all tools, with rates formatted as percentages for display."""
    return (
        _join_decisions(_run_totals(results), decisions)
        .select(
            "tool_name",
            "total_executions",
            percentage(col("success_rate")).alias("success_rate"),
            percentage(col("accept_rate")).alias("accept_rate"),
            "avg_duration_ms",
        )
        .orderBy(*_order_by_executions_desc())
    )


def tool_metrics(decisions: DataFrame, results: DataFrame) -> DataFrame:
    """Return overall accept rate, success rate and mean duration. Empty inputs yield zeros."""
    events = union_all(
        [decisions.select("decision"), results.select("success", "duration_ms")]
    )
    decision_count = F.count("decision")
    run_count = F.count("success")
    return zero_for_null(
        events.agg(
            decision_count.alias("total_tool_decisions"),
            run_count.alias("total_tool_executions"),
            try_divide(_count_decisions("accept"), decision_count).alias(
                "overall_accept_rate"
            ),
            try_divide(count_if("success"), run_count).alias("overall_success_rate"),
            avg("duration_ms").alias("avg_tool_duration_ms"),
        )
    )


def _runs_by_employee(results: DataFrame, employees: DataFrame, *by: str) -> DataFrame:
    return with_employees(aggregate_runs(results, *by, "email", "tool_name"), employees)


def _run_measures() -> tuple[Column, Column]:
    run_count = F.sum("runs")
    return run_count.alias("usage_count"), (F.sum("total_ms") / run_count).alias(
        "avg_duration_ms"
    )


def tool_usage_by_practice(
    results: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return execution count and mean duration per practice and tool."""
    return (
        _runs_by_employee(results, employees, *by)
        .groupBy(*by, "practice", "tool_name")
        .agg(*_run_measures())
        .orderBy(*by, asc_nulls_last("practice"), desc("usage_count"), "tool_name")
    )


def practice_tool_rollup(results: DataFrame, employees: DataFrame) -> DataFrame:
    """Return tool usage by practice, plus practice subtotals with means weighted by run count."""
    return (
        _runs_by_employee(results, employees)
        .groupingSets(
            [["practice", "tool_name"], ["practice"]], "practice", "tool_name"
        )
        .agg((grouping("tool_name") == 1).alias("is_subtotal"), *_run_measures())
    )


def tool_approval_audit(decisions: DataFrame, results: DataFrame) -> DataFrame:
    """Count accepted calls with no result, and unapproved runs, per tool.

    Calls have no ID to join on, so accepts and runs are reconciled by count within each session.
    """
    keys = ("session_id", "tool_name")
    session_counts = (
        union_all(
            [decisions.select(*keys, "decision"), results.select(*keys, "success")]
        )
        .groupBy(*keys)
        .agg(
            _count_decisions("accept").alias("accepts"),
            F.count("success").alias("executions"),
        )
    )
    count_diff = col("accepts") - col("executions")
    zero = lit(0)
    return session_counts.groupBy("tool_name").agg(
        F.sum("accepts").alias("accepts"),
        F.sum("executions").alias("executions"),
        F.sum(greatest(count_diff, zero)).alias("missing_results"),
        F.sum(greatest(-count_diff, zero)).alias("unapproved_runs"),
        count_if(count_diff != 0).alias("mismatched_sessions"),
    )
