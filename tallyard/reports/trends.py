"""Usage time series: smoothing, growth, anomaly detection, weekly seasonality and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
)

from tallyard.functions.dates import day_of_week, utc_date, week_start
from tallyard.operators.percentiles import exact_percentiles
from tallyard.operators.series import (
    ANOMALY_THRESHOLD,
    cumulative_sum,
    detect_anomalies,
    growth_rate,
    moving_average,
    previous_value,
)
from tallyard.operators.smoothing import (
    FORECAST_DAYS,
    build_series,
    forecast,
    with_fitted_parameters,
    with_fixed_parameters,
)
from tallyard.reports.measures import avg_latency_ms, aggregate_usage, with_employees
from tallyard.reports.usage import date_range


def _daily_tokens(requests: DataFrame, *by: str) -> DataFrame:
    daily_usage = aggregate_usage(requests, *by, utc_date("timestamp").alias("date"))
    return daily_usage.select(*by, "date", "total_tokens")


def _date_bound(requests: DataFrame, bound_col: str) -> Column:
    return date_range(requests).select(bound_col).scalar()


def user_token_moving_average(requests: DataFrame, window_size: int = 7) -> DataFrame:
    """Return daily tokens per user with a trailing moving average over active days only."""
    moving_avg = moving_average("total_tokens", "date", ["user_id"], window_size)
    return _daily_tokens(requests, "user_id").withColumn(
        "moving_avg_tokens", moving_avg
    )


def daily_token_anomalies(
    requests: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return daily token totals with unusually high or low values flagged."""
    return detect_anomalies(
        _daily_tokens(requests), "total_tokens", threshold=threshold
    )


def user_token_anomalies(
    requests: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return daily tokens per user, with anomalies flagged against that user's baseline."""
    daily_tokens = _daily_tokens(requests, "user_id")
    return detect_anomalies(daily_tokens, "total_tokens", ["user_id"], threshold)


def practice_weekly_growth(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Return weekly tokens per practice and the growth rate since its previous active week."""
    usage_by_email = aggregate_usage(
        requests, "email", week_start("timestamp").alias("week_start")
    )
    return (
        aggregate_usage(
            with_employees(usage_by_email, employees), "practice", "week_start"
        )
        .select("practice", "week_start", "total_tokens")
        .withColumn(
            "previous_tokens",
            previous_value("total_tokens", "week_start", ["practice"]),
        )
        .withColumn(
            "growth_rate", growth_rate(col("total_tokens"), col("previous_tokens"))
        )
    )


def model_daily_trends(requests: DataFrame) -> DataFrame:
    """Return daily, moving average and cumulative cost per model, with mean and p95 latency."""
    daily_stats = exact_percentiles(
        requests.withColumn("date", utc_date("timestamp")),
        col("duration_ms"),
        [95],
        by=["model", "date"],
        total_cost=(F.sum, "cost_usd"),
        total_latency_ms=(F.sum, "duration_ms"),
    )
    return daily_stats.withColumnRenamed("value_count", "request_count").select(
        "model",
        "date",
        "request_count",
        "total_cost",
        moving_average("total_cost", "date", ["model"]).alias("moving_avg_cost"),
        cumulative_sum("total_cost", "date", ["model"]).alias("cumulative_cost"),
        avg_latency_ms(),
        col("p95").alias("p95_latency_ms"),
    )


def usage_seasonality(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the mean ratio of tokens to their centered 7-day average, per practice and weekday.

    Each active day is exploded into the windows that contain it, so inactive periods need no rows.
    """
    usage_by_email = aggregate_usage(
        requests, "email", utc_date("timestamp").alias("date")
    )
    exploded_usage = aggregate_usage(
        with_employees(usage_by_email, employees), "practice", "date"
    ).withColumn("offset", explode(sequence(lit(-3), lit(3))))
    has_full_window = col("date").between(
        date_add(_date_bound(requests, "min_date"), 3),
        date_sub(_date_bound(requests, "max_date"), 3),
    )
    return (
        exploded_usage.groupBy("practice", date_add("date", "offset").alias("date"))
        .agg(
            expr("sum(if(offset = 0, total_tokens, 0)) AS tokens"),
            expr("sum(total_tokens) / 7 AS trend"),
        )
        .where(has_full_window & (col("trend") > 0))
        .groupBy("practice", day_of_week(col("date")).alias("day_of_week"))
        .agg(
            count("*").alias("day_count"),
            avg(col("tokens") / col("trend")).alias("seasonal_index"),
        )
    )


def forecast_tokens(
    requests: DataFrame,
    per: str = "user_id",
    alpha: float = 0.5,
    beta: float = 0.1,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily tokens per user, or per any other column, with fixed smoothing factors.

    Each series runs from its first request to the latest request overall, with gaps zero-filled.
    """
    series = build_series(
        _daily_tokens(requests, per),
        "total_tokens",
        [per],
        _date_bound(requests, "max_date"),
    )
    return forecast(with_fixed_parameters(series, alpha, beta), days).select(
        per, "horizon", "forecast_date", col("forecast").alias("forecast_tokens")
    )


def fit_token_forecast(requests: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast daily tokens per model with fitted parameters. A null model is the overall total."""
    daily_tokens = (
        _daily_tokens(requests, "model")
        .groupingSets([["model", "date"], ["date"]], "model", "date")
        .agg(F.sum("total_tokens").alias("total_tokens"))
    )
    series = build_series(
        daily_tokens, "total_tokens", ["model"], _date_bound(requests, "max_date")
    )
    return forecast(with_fitted_parameters(series, ["model"]), days).select(
        "model",
        "horizon",
        "forecast_date",
        col("forecast").alias("forecast_tokens"),
        "alpha",
        "beta",
        "start_level",
        "start_trend",
        "sse",
    )
