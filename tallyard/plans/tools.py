"""Named queries on tool permissions and runs."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import DateBound
from tallyard.plans.dataset import read_tables
from tallyard.reports import distributions, tools


def tool_decision_stats(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return decision, accept and reject counts per tool."""
    tables = read_tables(spark, data_dir, ["tool_decisions"], start_date, end_date)
    return tools.tool_decision_stats(*tables)


def tool_result_stats(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return run count, success count, and mean and tail duration per tool."""
    tables = read_tables(spark, data_dir, ["tool_results"], start_date, end_date)
    return tools.tool_result_stats(*tables)


def tool_usage_summary(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Combine decision and run statistics per tool, with accept and success rates."""
    tables = read_tables(
        spark, data_dir, ["tool_decisions", "tool_results"], start_date, end_date
    )
    return tools.tool_usage_summary(*tables)


def tool_metrics(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the accept rate, success rate and mean duration across all tools."""
    tables = read_tables(
        spark, data_dir, ["tool_decisions", "tool_results"], start_date, end_date
    )
    return tools.tool_metrics(*tables)


def most_used_tools(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the top 15 tools by run count, with their success rates."""
    tables = read_tables(
        spark, data_dir, ["tool_decisions", "tool_results"], start_date, end_date
    )
    return tools.most_used_tools(*tables)


def slowest_tools(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the 15 tools with the longest mean duration."""
    tables = read_tables(
        spark, data_dir, ["tool_decisions", "tool_results"], start_date, end_date
    )
    return tools.slowest_tools(*tables)


def tool_statistics_report(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return statistics for all tools, formatted for display with rates as percentages."""
    tables = read_tables(
        spark, data_dir, ["tool_decisions", "tool_results"], start_date, end_date
    )
    return tools.tool_statistics_report(*tables)


def tool_usage_by_practice(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return usage and run duration by practice and tool."""
    tables = read_tables(
        spark, data_dir, ["tool_results", "employees"], start_date, end_date
    )
    return tools.tool_usage_by_practice(*tables)


def practice_tool_rollup(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Roll up tool usage, with each practice's subtotal followed by its per-tool rows."""
    tables = read_tables(
        spark, data_dir, ["tool_results", "employees"], start_date, end_date
    )
    return tools.practice_tool_rollup(*tables)


def tool_approval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted calls with no result and runs with no approval, per tool."""
    tables = read_tables(spark, data_dir, ["tool_decisions", "tool_results"])
    return tools.tool_approval_audit(*tables)


def approx_tool_duration_percentiles(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return approximate weekly duration percentiles per tool."""
    tables = read_tables(spark, data_dir, ["tool_results"], start_date, end_date)
    return distributions.approx_tool_duration_percentiles(*tables)
