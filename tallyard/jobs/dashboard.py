"""Publish every dashboard report for each date preset."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from tallyard.concurrency import run_concurrently
from tallyard.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    DateBound,
    date_literal,
    utc_day_start,
    period_start,
)
from tallyard.operators.filters import filter_dates
from tallyard.operators.joins import union_all
from tallyard.reports import errors, people, tools, usage
from tallyard.reports.measures import aggregate_usage
from tallyard.reports.periods import TRAILING_DAYS, Period, get_request_period
from tallyard.sources.files import STATIC_OVERWRITE_OPTIONS, own_output
from tallyard.sources.literals import create_literal_df
from tallyard.sources.scratch import Scratch
from tallyard.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "period string, report string, start_date date, end_date date, "
    "row_count bigint, control_total bigint"
)


class Report(NamedTuple):
    """A report definition: its compute function, input tables and control total column."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_column: str = "request_count"


# All reports and periods share these rollups:
# Requests: "hourly" per hour and model, and "visits" per date, user, email and session.
# Tool results: "timings" per date, tool and duration, and "runs" per date, email and tool.
# Tool decisions: "decisions" per date and tool.
REPORTS = {
    "overview_metrics": Report(usage.overview_metrics, ("visits",), "total_requests"),
    "daily_token_usage": Report(usage.daily_token_usage, ("visits",)),
    "tokens_by_practice": Report(people.tokens_by_practice, ("visits", "employees")),
    "tokens_by_model": Report(usage.tokens_by_model, ("hourly",)),
    "hourly_usage": Report(usage.hourly_usage, ("hourly",)),
    "weekday_usage": Report(usage.weekday_usage, ("hourly",)),
    "usage_heatmap": Report(usage.usage_heatmap, ("hourly",)),
    "tokens_by_level": Report(people.tokens_by_level, ("visits", "employees")),
    "tokens_by_location": Report(people.tokens_by_location, ("visits", "employees")),
    "top_users_by_tokens": Report(
        partial(people.top_users_by_tokens, top_n=15), ("visits", "employees")
    ),
    "tool_usage_summary": Report(
        tools.tool_usage_summary, ("decisions", "timings"), "total_executions"
    ),
    "tool_usage_by_practice": Report(
        tools.tool_usage_by_practice, ("runs", "employees"), "usage_count"
    ),
    "token_efficiency": Report(usage.token_efficiency, ("hourly",)),
    "error_summary": Report(errors.error_summary, ("api_errors",), "error_count"),
    "error_rate_by_day": Report(errors.error_rate_by_day, ("hourly", "api_errors")),
}


def _materialize_rollups(
    scratch: Scratch, requests: DataFrame, results: DataFrame, decisions: DataFrame
) -> dict[str, DataFrame]:
    hour, date = (
        period_start("timestamp", seconds).alias("timestamp")
        for seconds in (SECONDS_PER_HOUR, SECONDS_PER_DAY)
    )
    rollups = {
        "hourly": aggregate_usage(requests, hour, "model"),
        "visits": aggregate_usage(requests, date, "user_id", "email", "session_id"),
        "timings": tools.aggregate_runs(results, date, "tool_name", "duration_ms"),
        "runs": tools.aggregate_runs(results, date, "email", "tool_name"),
        "decisions": tools.aggregate_decisions(decisions, date, "tool_name"),
    }
    writes = {name: partial(scratch.table, df) for name, df in rollups.items()}
    return run_concurrently(requests.sparkSession, writes)


def _build_date_presets(full_period: Period, bounded: bool) -> dict[str, Period]:
    """Return the full period and its trailing periods, clamped to its start if ``bounded``."""
    trailing = {f"last_{days}": full_period.trailing(days) for days in TRAILING_DAYS}
    if bounded:
        trailing = {name: max(period, full_period) for name, period in trailing.items()}
    return {"all": full_period, **trailing}


def _explode_by_period(df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Emit each row once per ``period`` that contains it. All periods must end on the same date."""
    period_starts = [
        struct(
            lit(name).alias("period"), utc_day_start(date_literal(start)).alias("since")
        )
        for name, (start, _) in periods.items()
    ]
    filtered_df = filter_dates(df, *min(periods.values()))
    return filtered_df.select("*", inline(array(*period_starts))).where(
        "timestamp >= since"
    )


def _publish(report: Report, tables: Mapping[str, DataFrame], folder: str) -> None:
    report_df = report.compute(*(tables[name] for name in report.inputs), by=["period"])
    report_df.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
        folder, "overwrite", "period"
    )


def _build_manifest(
    spark: SparkSession, target: str, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute row counts and control totals from the published reports, including empty ones."""

    def read_report(name: str) -> DataFrame:
        control_col = REPORTS[name].control_column
        df = spark.read.schema(f"{control_col} bigint, period string").parquet(
            f"{target}/{name}"
        )
        return df.selectExpr(
            "period",
            f"'{name}' AS report",
            "1 AS row_count",
            f"{control_col} AS control_total",
        )

    zeros = [
        (period, name, *dates, 0, 0)
        for period, dates in periods.items()
        for name in REPORTS
    ]
    return (
        union_all(
            [
                create_literal_df(spark, zeros, _MANIFEST_SCHEMA),
                *map(read_report, REPORTS),
            ]
        )
        .groupBy("period", "report")
        .agg(
            *(F.max(name).alias(name) for name in ("start_date", "end_date")),
            *(F.sum(name).alias(name) for name in ("row_count", "control_total")),
        )
    )


def publish_dashboard(
    spark: SparkSession,
    warehouse_path: str,
    target: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Write each report to ``<target>/<report>/period=<all|last_7|last_30>`` as Parquet.

    The periods end on the date of the latest request, within the inclusive date range if one is
    given. A rerun overwrites the previous reports, and a directory with other content is rejected.
    Nothing is written if there are no requests. Returns one row per period and report, with the
    row count and control total read back from the output.
    """
    warehouse = Warehouse(spark, warehouse_path)
    with Scratch(spark) as scratch:
        fact_tables = ("api_requests", "tool_results", "tool_decisions")
        inputs = _materialize_rollups(
            scratch,
            *(warehouse.read(name, start_date, end_date) for name in fact_tables),
        )
        full_period = get_request_period(inputs["hourly"])
        if full_period is None:
            logger.warning(
                "No requests to report on in %s; nothing was written", warehouse_path
            )
            return create_literal_df(spark, [], _MANIFEST_SCHEMA)

        inputs["api_errors"] = warehouse.read("api_errors")
        periods = _build_date_presets(full_period, bounded=start_date is not None)
        tables = {name: _explode_by_period(df, periods) for name, df in inputs.items()}
        tables["employees"] = warehouse.read("employees")
        writes = {
            name: partial(_publish, report, tables, f"{target}/{name}")
            for name, report in REPORTS.items()
        }
        with own_output(spark, target, "dashboard"):
            run_concurrently(spark, writes)
    return _build_manifest(spark, target, periods)
