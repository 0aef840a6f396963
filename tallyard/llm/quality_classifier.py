"""Score document quality with histogram gradient-boosted trees over text statistics.

The only features are the :data:`STATISTICS` of the full text; ID, language and source are not
used. The model is a few small arrays serialized with each task, so scoring is a single pass with
no shuffle. Null or empty text has all-zero statistics and is scored like any other.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyard.llm.frames import encode_utf8
from tallyard.llm.kernels.arrays import pieces, map_sub_batches
from tallyard.llm.kernels.measures import STATISTICS, compute_text_statistics
from tallyard.llm.kernels.text import TextBuffer
from tallyard.llm.kernels.trees import Ensemble, fit_boosted_trees
from tallyard.llm.training import MAX_TRAINING_ROWS, bounded_sample, collect_examples

MIN_QUALITY_SCORE = 0.5


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sub_batch in pieces(batches):
        features = dict(
            zip(STATISTICS, compute_text_statistics(TextBuffer(sub_batch["text"])).T)
        )
        yield pa.record_batch({**features, "quality": sub_batch["quality"]})


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> Ensemble:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Features are extracted and collected for a hash-based sample of at most ``max_training_rows``.
    Labels with any other ``quality`` are ignored. With no labels, every document scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).where(
        "quality IN (0, 1)"
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, max_training_rows))
    columns = (*STATISTICS, "quality")
    examples = (
        docs.select("doc_id", encode_utf8())
        .join(sampled_labels, "doc_id")
        .mapInArrow(_extract_features, ", ".join(f"{name} double" for name in columns))
    )
    # Reapply the limit, since duplicate document IDs can fan out the join.
    sampled_examples = examples.orderBy(xxhash64(*columns)).limit(max_training_rows)
    return fit_boosted_trees(*collect_examples(sampled_examples, STATISTICS, "quality"))


def quality_score(model: Ensemble, text_col: str = "text") -> Column:
    """Return the predicted probability, from 0 to 1, that a text is of good quality."""

    def score_sub_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(compute_text_statistics(TextBuffer(texts))))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_sub_batches(score_sub_batch, texts)

    return score(encode_utf8(text_col))


def filter_by_quality(
    docs: DataFrame, model: Ensemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.where(quality_score(model) >= min_score)
