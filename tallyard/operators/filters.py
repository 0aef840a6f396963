"""Date filters that prune partitions."""

from collections.abc import Set

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit

from tallyard.functions.dates import DateBound, date_literal, utc_day_start


def filter_dates(
    df: DataFrame,
    start_date: DateBound = None,
    end_date: DateBound = None,
    time_column: str = "timestamp",
) -> DataFrame:
    """Filter rows to a UTC date range. Both bounds are optional and inclusive.

    The filter is applied to the raw timestamp, so that it is pushed down to the Parquet scan, and
    to the ``event_date`` partition column, if present, to enable partition pruning.
    """
    is_partitioned = "event_date" in df.columns
    if start_date is not None:
        lower_bound = date_literal(start_date)
        df = df.where(col(time_column) >= utc_day_start(lower_bound))
        if is_partitioned:
            df = df.where(col("event_date") >= lower_bound)
    if end_date is not None:
        upper_bound = date_literal(end_date)
        df = df.where(col(time_column) < utc_day_start(date_add(upper_bound, 1)))
        if is_partitioned:
            df = df.where(col("event_date") <= upper_bound)
    return df


def collect_distinct_dates(df: DataFrame, column: str) -> set[str | None]:
    """Collect a column's distinct dates to the driver, which is safe given their low cardinality.

    Dates are returned as ISO strings, which round-trip through Python for any year. Clients with
    a zeroed clock do send dates in year 1.
    """
    return {
        row[0] for row in df.select(col(column).cast("string")).distinct().collect()
    }


def is_in_dates(column: str, dates: Set[str | None]) -> Column:
    """Check whether a date is in a set from :func:`collect_distinct_dates`. Null matches None."""
    date_string = col(column).cast("string")
    return date_string.isin(sorted(dates - {None})) | (
        date_string.isNull() & lit(None in dates)
    )
