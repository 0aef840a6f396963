"""Operators on time series that are already aggregated to one row per period.

``by`` lists the columns that identify a series. A series has at most one row per day or week,
so window partition size is bounded by the date range rather than by event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    explode,
    lag,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
)

# Values more than this many standard deviations from the mean are flagged as anomalies.
ANOMALY_THRESHOLD = 2.5

_DAYS_PER_CHUNK = 10_000


def moving_average(
    value_col: str, order_col: str, by: Sequence[str] = (), points: int = 7
) -> Column:
    """Return the mean of the last ``points`` rows, allowing partial windows and ignoring nulls."""
    return avg(value_col).over(
        Window.partitionBy(*by).orderBy(order_col).rowsBetween(1 - points, 0)
    )


def cumulative_sum(value_col: str, order_col: str, by: Sequence[str] = ()) -> Column:
    """Return the sum of all rows up to and including the current row."""
    return F.sum(value_col).over(Window.partitionBy(*by).orderBy(order_col))


def previous_value(value_col: str, order_col: str, by: Sequence[str] = ()) -> Column:
    """Return the value from the previous row in the series."""
    return lag(value_col).over(Window.partitionBy(*by).orderBy(order_col))


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change (0.1 means 10%), or null if ``previous`` is null or 0."""
    return try_divide(current - previous, previous)


def detect_anomalies(
    series_df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Add absolute ``z_score`` and ``is_anomaly``, using each series' mean and sample stddev.

    Constant and single-point series get a null score and are never flagged.
    """
    series_window = Window.partitionBy(*by)
    abs_deviation = F.abs(col(value_col) - avg(value_col).over(series_window))
    scored_df = series_df.withColumn(
        "z_score", try_divide(abs_deviation, stddev_samp(value_col).over(series_window))
    )
    return scored_df.withColumn(
        "is_anomaly", (col("z_score") > threshold).eqNullSafe(True)
    )


def build_date_spine(
    bounds_df: DataFrame, first_date: Column | str, last_date: Column | str
) -> DataFrame:
    """Return every ``date`` between a single-row DataFrame's bounds, or no rows if they are null.

    An outlier year can make the range very large, so it is generated in parallel chunks.
    """
    last_day = unix_date(last_date)
    chunk_starts = sequence(unix_date(first_date), last_day, lit(_DAYS_PER_CHUNK))
    chunks_df = bounds_df.select(
        explode(chunk_starts).alias("start"), last_day.alias("last")
    )
    days_sql = (
        f"explode(sequence(start, least(start + {_DAYS_PER_CHUNK - 1}, last))) AS day"
    )
    days_df = chunks_df.repartition("start").selectExpr(days_sql)
    return days_df.select(date_from_unix_date("day").alias("date"))
