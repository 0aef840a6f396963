"""Materialized summaries of the fact tables, updated incrementally without rescanning old rows."""

import dataclasses
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.concurrency import run_concurrently
from tallyard.feed import screening
from tallyard.feed.decoding import route_events
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.functions.dates import (
    SECONDS_PER_HOUR,
    month_start,
    period_start,
    utc_date,
)
from tallyard.operators.filters import collect_distinct_dates, is_in_dates
from tallyard.operators.joins import union_all
from tallyard.reports.engagement import daily_activity_sketches
from tallyard.reports.errors import error_rate
from tallyard.reports.measures import measure, aggregate_usage, with_employees
from tallyard.reports.usage import summarize_days
from tallyard.sources.ledger import Ledger
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import Table
from tallyard.tables import TableSpec

_USAGE_MEASURES = {
    "input_tokens": "bigint",
    "output_tokens": "bigint",
    "total_tokens": "bigint",
    "total_cost": "double",
    "request_count": "bigint",
}

_SPEND_MEASURES = {
    "request_count": "bigint",
    "total_tokens": "bigint",
    "total_cost": "double",
}

DAILY_USAGE = TableSpec(
    "daily_usage",
    {
        "date": "date",
        **_USAGE_MEASURES,
        "active_users": "bigint",
        "avg_latency_ms": "double",
    },
    key=("date",),
)

USER_DAY_USAGE = TableSpec(
    "user_day_usage",
    {
        "date": "date",
        "user_id": "string",
        **_USAGE_MEASURES,
        "total_latency_ms": "bigint",
    },
    key=("date", "user_id"),
    date_partition="date",
)

# Stages per-delivery partial sums so that a backlog can be merged in one pass.
PENDING_USAGE = dataclasses.replace(
    USER_DAY_USAGE, name="waiting_usage", date_partition=None
)

PRACTICE_SPEND = TableSpec(
    "practice_spend",
    {"practice": "string", "month_start": "date", **_SPEND_MEASURES},
    key=("practice", "month_start"),
)

EMAIL_MONTH_SPEND = TableSpec(
    "email_month_spend",
    {"month_start": "date", "email": "string", **_SPEND_MEASURES},
    key=("month_start", "email"),
    date_partition="month_start",
)

HOURLY_ERROR_RATE = TableSpec(
    "hourly_error_rate",
    {
        "hour_start": "timestamp",
        "request_count": "bigint",
        "error_count": "bigint",
        "error_rate": "double",
    },
    key=("hour_start",),
)

ACTIVITY_SKETCHES = TableSpec(
    "activity_sketches",
    {
        "date": "date",
        "request_count": "bigint",
        "users": "binary",
        "sessions": "binary",
    },
    key=("date",),
)


class Summary(ABC):
    """A report table derived from additive aggregates of the fact tables.

    Each fact row is projected to a *term*: a grouping key and its additive measures. Partial sums
    are valid terms too, so rows can arrive in any order and in any number of batches.
    """

    def __init__(self, report: Table, sums: Table):
        self.spark = report.spark
        self.name = report.spec.name
        self._report = report
        self._sums = sums

    @abstractmethod
    def terms(self, *facts: DataFrame) -> DataFrame:
        """Project each fact row to its grouping key and measures. Accepts streaming DataFrames."""

    @abstractmethod
    def add(self, terms: DataFrame, load_id: str) -> object:
        """Merge terms, including late-arriving ones. Idempotent per ``load_id``."""

    @abstractmethod
    def replace(self, terms: DataFrame) -> None:
        """Overwrite the summary with the aggregates of the given terms."""

    @abstractmethod
    def _derive(self, sums: DataFrame) -> DataFrame:
        """Compute report rows from sums that cover whole periods."""

    def create(self) -> None:
        """Create the summary tables if they do not exist."""
        for table in {self._report, self._sums}:
            table.create()

    def recreate(self) -> None:
        """Recreate the summary tables, discarding their data."""
        for table in {self._report, self._sums}:
            table.recreate()

    def read(self) -> DataFrame:
        return self._report.read()

    def summed(self, terms: DataFrame) -> DataFrame:
        key = self._sums.spec.key
        sums = (F.sum(name).alias(name) for name in terms.columns if name not in key)
        return terms.groupBy(*key).agg(*sums)

    def derive_all(self) -> None:
        """Recompute every period from the stored sums, without reading the fact tables."""
        self._report.replace(self._derive(self._sums.read()))


class PeriodSummary(Summary):
    """A non-additive report backed by finer-grained sums partitioned by period.

    New terms are merged into the affected partitions, and only those periods of the report are
    recomputed.
    """

    def add(self, terms: DataFrame, load_id: str) -> set[str]:
        """Merge terms once per ``load_id`` and return the start dates of the affected periods."""
        partition_column = self._sums.spec.date_partition
        with Scratch(self.spark) as scratch:
            new_sums = scratch.table(self.summed(terms))
            dates = collect_distinct_dates(new_sums, partition_column)
            if not dates:
                return dates
            is_affected = is_in_dates(partition_column, dates)
            self._sums.rewrite(
                load_id,
                lambda existing: self.summed(
                    union_all([existing.where(is_affected), new_sums])
                ),
            )
        recomputed = self._derive(self._sums.read().where(is_affected))
        self._report.rewrite(
            load_id,
            lambda existing: union_all([existing.where(~is_affected), recomputed]),
        )
        return dates

    def replace(self, terms: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            sums = scratch.table(self.summed(terms))
            writes = {
                "sums": partial(self._sums.replace, sums),
                "report": partial(self._report.replace, self._derive(sums)),
            }
            run_concurrently(self.spark, writes)


def _select_usage_measures(
    requests: DataFrame, sums: TableSpec, period: Column, user_column: str
) -> DataFrame:
    measures = (
        measure(requests, name) for name in sums.columns if name not in sums.key
    )
    return requests.select(period.alias(sums.date_partition), user_column, *measures)


class DailyUsageSummary(PeriodSummary):
    """``daily_usage`` under ``root``. Sums are per user, as distinct counts are not additive."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            Table(spark, root, DAILY_USAGE), Table(spark, root, USER_DAY_USAGE)
        )
        self._ledger = Ledger(spark, f"{root}/_daily_usage")
        self._waiting = Table(spark, f"{root}/_daily_usage", PENDING_USAGE)

    def terms(self, requests: DataFrame) -> DataFrame:
        return _select_usage_measures(
            requests, USER_DAY_USAGE, utc_date("timestamp"), "user_id"
        )

    def _derive(self, sums: DataFrame) -> DataFrame:
        return summarize_days(sums)

    def rebuild(self, requests: DataFrame) -> None:
        """Rebuild the summary from the given requests."""
        if self._has_waiting_sums():
            self._waiting.clear()
        self.replace(self.terms(requests))

    def add_new_files(
        self, log_path: str, namespace: str = DEFAULT_NAMESPACE
    ) -> set[str]:
        """Merge valid requests from unprocessed log files and return the affected dates.

        Late-arriving requests make most deliveries span many dates. Each delivery therefore only
        appends its partial sums, and the affected partitions are rewritten once per backlog.
        """
        dates = self._fold_waiting_sums()
        for delivery in self._ledger.claim(log_path):
            events = route_events(delivery.lines, "api_requests", namespace)
            requests = screening.get_fact_rows(
                screening.validate_entries(events), "api_requests"
            )
            self._waiting.append(self.summed(self.terms(requests)), delivery.load_id)
            self._ledger.finish(delivery)
        return dates | self._fold_waiting_sums()

    def _has_waiting_sums(self) -> bool:
        self._waiting.settle()
        return self._waiting.exists() and not self._waiting.read().isEmpty()

    def _fold_waiting_sums(self) -> set[str]:
        """Merge and clear the pending sums, and return the affected dates.

        The merge reuses its load ID until the sums are cleared, so an interrupted merge must
        finish before more sums are appended.
        """
        if not self._has_waiting_sums():
            return set()
        dates = self.add(
            self._waiting.read(), f"fold-{self._waiting.history.latest().edition}"
        )
        self._waiting.clear()
        return dates


class PracticeSpendSummary(PeriodSummary):
    """``practice_spend`` under ``root``: monthly requests, tokens and cost per practice.

    Sums are stored per email, which avoids skew in the employee join and means a directory change
    only requires :meth:`derive_all`. ``employees`` is called to read the current directory.
    """

    def __init__(
        self, spark: SparkSession, root: str, employees: Callable[[], DataFrame]
    ):
        super().__init__(
            Table(spark, root, PRACTICE_SPEND), Table(spark, root, EMAIL_MONTH_SPEND)
        )
        self._employees = employees

    def terms(self, requests: DataFrame) -> DataFrame:
        return _select_usage_measures(
            requests, EMAIL_MONTH_SPEND, month_start("timestamp"), "email"
        )

    def _derive(self, sums: DataFrame) -> DataFrame:
        enriched = with_employees(sums, self._employees())
        return aggregate_usage(enriched, *PRACTICE_SPEND.key).select(
            *PRACTICE_SPEND.columns
        )


class HourlyErrorSummary(Summary):
    """``hourly_error_rate`` under ``root``. Each hourly row stores both the sums and the rate."""

    def __init__(self, spark: SparkSession, root: str):
        table = Table(spark, root, HOURLY_ERROR_RATE)
        super().__init__(table, table)

    def terms(self, requests: DataFrame, errors: DataFrame) -> DataFrame:
        calls = [
            requests.selectExpr(
                "timestamp", "1L AS request_count", "0L AS error_count"
            ),
            errors.selectExpr("timestamp", "0L AS request_count", "1L AS error_count"),
        ]
        hour_start = period_start("timestamp", SECONDS_PER_HOUR)
        return union_all(calls).withColumn("hour_start", hour_start).drop("timestamp")

    def add(self, terms: DataFrame, load_id: str) -> None:
        self._report.rewrite(
            load_id,
            lambda existing: self._derive(self.summed(union_all([existing, terms]))),
        )

    def replace(self, terms: DataFrame) -> None:
        self._report.replace(self._derive(self.summed(terms)))

    def _derive(self, sums: DataFrame) -> DataFrame:
        return sums.withColumn("error_rate", error_rate())


def write_activity_sketches(requests: DataFrame, root: str) -> DataFrame:
    """Overwrite the daily user and session sketches under ``root`` and return the stored table."""
    table = Table(requests.sparkSession, root, ACTIVITY_SKETCHES)
    table.replace(daily_activity_sketches(requests))
    return table.read()
