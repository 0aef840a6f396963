"""Reporting periods relative to the latest request date rather than the current date."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyard.functions.dates import date_literal
from tallyard.operators.filters import filter_dates
from tallyard.operators.joins import union_all
from tallyard.reports.usage import date_range, overview_metrics

TRAILING_DAYS = (7, 30)


class Period(NamedTuple):
    """An inclusive range of UTC dates."""

    start_date: datetime.date
    end_date: datetime.date

    def trailing(self, days_back: int) -> "Period":
        """Return the trailing period ending on ``end_date``. ``days_back=7`` covers 8 dates."""
        return Period(self.end_date - datetime.timedelta(days=days_back), self.end_date)


def get_request_period(requests: DataFrame) -> Period | None:
    """Return the period from the first to the last request, or None if there are no requests.

    Collecting the dates up front lets downstream filters prune partitions at planning time.
    """
    period = Period(*date_range(requests).first())
    return period if period.end_date else None


def trailing_days_overview(
    requests: DataFrame, days_back: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Return overview metrics for each trailing period, or no rows if there are no requests."""
    full_period = get_request_period(requests)

    def build_overview(days: int) -> DataFrame:
        start_date, end_date = (
            full_period.trailing(days) if full_period else (None, None)
        )
        return overview_metrics(filter_dates(requests, start_date, end_date)).select(
            lit(days).alias("days_back"),
            date_literal(start_date).alias("start_date"),
            date_literal(end_date).alias("end_date"),
            "*",
        )

    overviews = union_all(map(build_overview, days_back)).where(
        col("end_date").isNotNull()
    )
    return overviews.drop("total_input_tokens", "total_output_tokens")
