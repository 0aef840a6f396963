"""Queries that run each corpus operator on the full tables in a dataset directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``), each stored as ``<name>.parquet``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from tallyard.llm.decontamination import contamination_report, find_contamination
from tallyard.llm.kernels.similarity import Similarity
from tallyard.llm.kernels.trees import Ensemble
from tallyard.llm.line_dedup import remove_repeated_lines
from tallyard.llm.minhash_dedup import near_duplicate_components
from tallyard.llm.mixing import schedule_mixture, compute_temperature_weights
from tallyard.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    quality_score,
    train_quality_model,
)
from tallyard.llm.quality_rules import RULES, base_counts, clean_lines, fails_base_rules
from tallyard.llm.substring_dedup import remove_repeated_words
from tallyard.llm.suffix_array_dedup import remove_repeated_bytes
from tallyard.llm.url_filter import (
    Rule,
    classify_urls,
    label_by_content,
    train_url_model,
)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def duckdb_sql(query_name: str) -> str:
    """Load a query's independent DuckDB reference implementation from the ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def _is_held_out(id_col: str = "doc_id") -> Column:
    return crc32(col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Ensemble:
    """Train a quality model on the dataset's labels, holding out a third for testing."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that also occur earlier, and summarize the result per document."""
    deduped_docs = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_docs.select(
        "doc_id", "n_words", "n_removed", digest, size("spans").alias("n_spans")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and summarize each document."""
    deduped_docs = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = size("spans").cast("bigint").alias("n_spans")
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_docs.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are at least 80% similar to an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), similarity
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with 80% of a benchmark item's five-word shingles, and identify the item."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, matches)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a mixture that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return schedule_mixture(docs, compute_temperature_weights(docs))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, removed-line counts, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_failed = fails_base_rules(col("counts"))
    return clean_lines(docs.withColumn("counts", base_counts())).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & col("passes_rules")).alias("kept"),
        *(f"{rule}_lines" for rule in RULES),
        "lost_share",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(quality_model(spark, docs, data_dir))
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rules, falling back to a model that predicts low-quality URLs.

    Training labels are derived from page content, independently of the rules. A third of the
    pages are held out for testing.
    """
    pages = read_table(spark, data_dir, "pages")
    model = train_url_model(label_by_content(pages.where(~_is_held_out("page_id"))))
    return classify_urls(pages, model, URL_RULES).drop("url")
