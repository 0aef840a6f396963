"""Look up rows in a Parquet table by key without a full scan.

Keys such as session ids are random, so min/max statistics cannot prune files. Per-row-group Bloom
filters are used instead: Parquet skips any row group whose filter matches none of the keys in a
pushed-down ``IN`` list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.filters import collect_distinct_dates, is_in_dates
from tallyard.operators.joins import broadcast_if_small

# The IN list ships with every task. At this size, a few percent of row groups are false positives.
MAX_LISTED_KEYS = 5_000


def bloom_filter_options(column: str | None) -> dict[str, str]:
    """Return the write options for a Bloom filter on a column, which costs 5 to 10 bytes per row.

    A row group is read if any key matches, so the per-key false positive rate must be very low.
    """
    if column is None:
        return {}
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.000001",
        # Each filter uses the smallest size that fits its rows. Candidates halve from 8 MB to 4 KB.
        f"parquet.bloom.filter.candidates.number#{column}": "12",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(8 * 2**20),
    }


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str, partition_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose string column ``key_col`` matches a value in ``keys_df``.

    Up to :data:`MAX_LISTED_KEYS` keys are pushed down as an ``IN`` list. Larger key sets are
    semi-joined against the key column alone, and full rows are then read only from the matching
    date partitions. ``df`` is not shuffled unless the keys are too large to broadcast.
    """
    lookup_keys = keys_df.select(key_col).dropna().distinct()
    hex_keys = lookup_keys.select(F.hex(key_col)).take(MAX_LISTED_KEYS + 1)
    if len(hex_keys) <= MAX_LISTED_KEYS:
        # Hex literals need no escaping, and a SQL string passes the list to Spark in one call.
        in_list = ", ".join(f"string(X'{hex_key}')" for (hex_key,) in hex_keys)
        return df.where(f"`{key_col}` IN ({in_list})" if hex_keys else "false")
    lookup_keys = broadcast_if_small(lookup_keys)
    dates = collect_distinct_dates(
        df.join(lookup_keys, key_col, "left_semi"), partition_col
    )
    return df.where(is_in_dates(partition_col, dates)).join(
        lookup_keys, key_col, "left_semi"
    )
