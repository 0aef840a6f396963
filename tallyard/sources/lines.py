"""Read raw text as rows of ``line_id``, ``file_name`` and ``line``.

A path refers either to text files (a file, directory tree or glob, optionally compressed) or, if
it ends in ``.parquet``, to an archive that already holds one row per line with those columns.

For text files, ``file_name`` is the file's full path. A task cannot know how many lines precede
its split, so ``line_id`` is initially sequential only within the split starting at byte offset
``split_start``. :func:`with_line_numbers` converts it to the line number within the file.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from tallyard.sources.file_streams import stream_files
from tallyard.sources.files import escape_glob
from tallyard.sources.scratch import materialize

LINE_SCHEMA = "line_id bigint, file_name string, line string"

# Keeps a small delivery from turning into thousands of tasks on a large cluster.
_MAX_TASKS_PER_SPLIT = 16


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _to_line_rows(text_df: DataFrame) -> DataFrame:
    """Convert raw text to line rows. Streams cannot number rows, so their ``line_id`` is a hash."""
    file_name = col("_metadata.file_path")
    lines = text_df.select(
        xxhash64(file_name, "value").alias("line_id"),
        file_name.alias("file_name"),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("split_start"),
    )
    return lines if lines.isStreaming else with_sequential_line_ids(lines)


def source_position_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify each row's source line."""
    return [
        name for name in ("line_id", "file_name", "split_start") if name in df.columns
    ]


def with_sequential_line_ids(lines: DataFrame) -> DataFrame:
    """Assign an increasing ``line_id`` to text file lines, which must still be in read order."""
    if "split_start" not in lines.columns:
        return lines
    return lines.withColumn("line_id", monotonically_increasing_id())


def with_line_numbers(df: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Convert ``line_id`` to the 1-based line number in its text file. Other input is unchanged.

    ``df`` must derive from ``all_lines``, a materialized table with at least one row per line.
    """
    if "split_start" not in df.columns:
        return df
    keys = ["file_name", "split_start"]
    split_stats = all_lines.groupBy(*keys).agg(
        F.max("line_id").alias("last"),
        (F.max("line_id") - F.min("line_id") + 1).alias("lines"),
    )
    last_line_number = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(*keys, (last_line_number - col("last")).alias("shift"))
    numbered_df = df.join(offsets, keys).withColumn(
        "line_id", col("line_id") + col("shift")
    )
    return numbered_df.select(*df.drop("split_start").columns)


def numbered(lines: DataFrame) -> DataFrame:
    """Apply :func:`with_line_numbers` to all lines, materializing text file input first."""
    if "split_start" not in lines.columns:
        return lines
    materialized = materialize(lines)
    return with_line_numbers(materialized, materialized)


def repartition_for_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition the lines if their input splits would use fewer than half the cores.

    Logs compress very well, so a file that is too small to split, or is gzipped, can hold a
    large amount of JSON. Input with enough splits is returned unchanged.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    splits = lines.rdd.getNumPartitions()
    if 0 < 2 * splits < cores:
        return lines.repartition(min(cores, splits * _MAX_TASKS_PER_SPLIT))
    return lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under a path."""
    if is_archive(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return _to_line_rows(spark.read.text(path, recursiveFileLookup=True))


def read_log_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under a path, or only ``file_names``, repartitioning for parsing if needed."""
    if file_names is None:
        return repartition_for_parallelism(read_lines(spark, path))
    if is_archive(path):
        return repartition_for_parallelism(
            read_lines(spark, path).where(col("file_name").isin(list(file_names)))
        )
    # File names are URIs, but the reader expects unencoded paths and treats them as globs.
    paths = [escape_glob(unquote(name)) for name in file_names]
    return repartition_for_parallelism(_to_line_rows(spark.read.text(paths)))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name`` and ``file_bytes`` for each file under a path, without reading any text.

    ``file_bytes`` is null for files in an archive.
    """
    if is_archive(path):
        file_names = read_lines(spark, path).select("file_name").distinct()
        return file_names.withColumn("file_bytes", lit(None).cast("bigint"))
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS file_name", "length AS file_bytes")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the files under a path, picking up new files as they arrive."""
    if is_archive(path):
        return stream_files(spark, path, "parquet", LINE_SCHEMA, files_per_batch)
    return _to_line_rows(
        stream_files(spark, path, "text", "value string", files_per_batch)
    )
