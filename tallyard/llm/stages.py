"""Pipeline stages that turn raw documents into a training mixture.

Each stage takes the output of the previous one, and a dataset directory with the labels and the
benchmark. All but the last preserve the input columns, whatever their names.

Empty input gives empty output. Null and empty texts are scored by the classifier, and no later
stage removes them. Rows with a null ``doc_id`` are dropped by the first stage that compares
documents. If rows share a ``doc_id``, :func:`deduplicate_documents` keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.frames import WORD_CHARACTER
from tallyard.llm.line_dedup import remove_repeated_lines
from tallyard.llm.minhash_dedup import drop_near_duplicates
from tallyard.llm.mixing import mix_sources, compute_temperature_weights
from tallyard.llm.quality_classifier import filter_by_quality
from tallyard.llm.queries import quality_model, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects. Keep all of them if none are labelled."""
    return filter_by_quality(docs, quality_model(spark, docs, data_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop the documents that lose every word."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("others")
    deduplicated = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    is_unchanged = col("n_removed") == 0
    updated_doc = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    filtered = deduplicated.where(is_unchanged | col("text").rlike(WORD_CHARACTER))
    return filtered.select(updated_doc.alias("doc")).select("doc.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, unless it is a common word or phrase."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the input, weighting sources by the square root of their size.

    Adds each row's ``position`` in the mixture and its ``epoch``, the number of previous uses.
    To match the weights, small sources are oversampled and large sources are downsampled, so some
    documents appear more than once and some clean documents do not appear at all.
    """
    return mix_sources(docs, compute_temperature_weights(docs))
