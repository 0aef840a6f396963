"""Cost driver reports: estimated token prices and prompt cache usage per model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from tallyard.operators.least_squares import fit_least_squares
from tallyard.operators.nulls import zero_for_null

_TOKEN_KINDS = ("input", "output", "cache_creation", "cache_read")


def fit_token_prices(requests: DataFrame) -> DataFrame:
    """Estimate USD per million tokens for each model and token type using least squares.

    A token type that a model never uses, or that is collinear with the others, gets a price of 0.
    """
    token_cols = [f"{kind}_tokens" for kind in _TOKEN_KINDS]
    fitted = fit_least_squares(
        zero_for_null(requests, *token_cols), token_cols, "cost_usd", ["model"]
    )
    price_cols = [
        (col("weights")[i] * 1e6).alias(f"{kind}_price")
        for i, kind in enumerate(_TOKEN_KINDS)
    ]
    return fitted.select(
        "model", col("row_count").alias("request_count"), *price_cols, "rmse"
    )


def cache_usage_by_model(requests: DataFrame) -> DataFrame:
    """Aggregate cache tokens per model. These are billed but excluded from token totals.

    ``cache_hit_rate`` is the fraction of all prompt tokens that were read from the cache, and
    ``reads_per_write`` is the average number of times a cached token was reused.
    """
    totals = requests.groupBy("model").agg(
        count("*").alias("request_count"),
        count_if(col("cache_read_tokens") > 0).alias("cached_requests"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("input_tokens", "cache_creation_tokens", "cache_read_tokens")
        ),
    )
    write_tokens = col("cache_creation_tokens")
    read_tokens = col("cache_read_tokens")
    return totals.withColumns(
        {
            "cache_hit_rate": try_divide(
                read_tokens, col("input_tokens") + write_tokens + read_tokens
            ),
            "reads_per_write": try_divide(read_tokens, write_tokens),
        }
    ).orderBy(read_tokens.desc(), "model")
