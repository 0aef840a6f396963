"""Distribution statistics for latency, tokens and cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from tallyard.functions.dates import week_start
from tallyard.operators.clipping import sigma_clip
from tallyard.operators.percentiles import (
    DEFAULT_PERCENTS,
    exact_percentiles,
    percentile_name,
)
from tallyard.operators.series import ANOMALY_THRESHOLD
from tallyard.reports.measures import measure


def request_percentiles(
    requests: DataFrame, percents: Sequence[float] = DEFAULT_PERCENTS
) -> DataFrame:
    """Return exact latency, token and cost percentiles per model and overall (null model)."""
    measures = ["duration_ms", "total_tokens", "cost_usd"]
    unpivoted = requests.select(
        "model", "duration_ms", measure(requests, "total_tokens"), "cost_usd"
    ).unpivot("model", measures, "measure", "value")
    percentiles = exact_percentiles(
        unpivoted, col("value"), percents, by=["model", "measure"], also_across="model"
    )
    return percentiles.withColumnRenamed("value_count", "request_count")


def approx_tool_duration_percentiles(
    results: DataFrame,
    percents: Sequence[float] = DEFAULT_PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate weekly duration percentiles per tool in a single pass with bounded-size sketches."""
    fractions = [percent / 100 for percent in percents]
    estimates = percentile_approx(
        col("duration_ms").cast("double"), fractions, round(1 / rank_error)
    )
    return results.groupBy(
        "tool_name", week_start("timestamp").alias("week_start")
    ).agg(
        count("*").alias("executions"),
        *(
            estimates[i].alias(percentile_name(percent))
            for i, percent in enumerate(percents)
        ),
    )


def clipped_latency_baseline(
    requests: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each model's baseline latency, sigma-clipped until no outliers remain.

    One pass is not enough: extreme outliers inflate the standard deviation and mask smaller ones.
    """
    renames = {name: f"{name}_ms" for name in ("mean", "stddev", "min", "max")}
    clipped = sigma_clip(requests, "duration_ms", ["model"], threshold)
    return clipped.withColumnsRenamed({"row_count": "request_count", **renames})
