"""Draw a size-limited sample of labelled rows for model training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

MAX_TRAINING_ROWS = 20_000

_HASH_RANGE = 2**40


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows.

    Rows are ranked by a hash of their values, so the sample does not depend on partitioning.
    A pre-filter on the hash limits the shuffle to about twice ``max_rows`` for any table size.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    (distinct_count,) = df.agg(approx_count_distinct(row_hash)).first()
    candidates_df = df.where(
        row_hash < _HASH_RANGE * 2.0 * max_rows / max(distinct_count, 1)
    )
    return candidates_df.distinct().orderBy(row_hash).limit(max_rows)


def collect_examples(
    sample_df: DataFrame, features: Sequence[str], label: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's features and labels, sorted so that training is reproducible."""
    columns = [col(name).cast("double") for name in (*features, label)]
    matrix = np.array(sorted(sample_df.select(*columns).collect()), float).reshape(
        -1, len(columns)
    )
    return matrix[:, :-1], matrix[:, -1]
