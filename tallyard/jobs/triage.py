"""Diagnose parse and validation errors in a delivery without loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallyard.feed.decoding import (
    BODY_ONLY,
    FACT_PART_SCHEMAS,
    decode_entries,
    decode_events,
)
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.feed.screening import validate_entries
from tallyard.sources.files import STATIC_OVERWRITE_OPTIONS, own_output
from tallyard.sources.lines import (
    numbered,
    source_position_columns,
    read_log_lines,
    with_line_numbers,
)
from tallyard.sources.scratch import Scratch
from tallyard.tables import QUARANTINE


def split_events(
    lines: DataFrame, folder: str, namespace: str = DEFAULT_NAMESPACE
) -> tuple[DataFrame, DataFrame]:
    """Write each event with its raw message and return the clean and quarantined events.

    A single pass writes the ``verdict=clean`` and ``verdict=quarantined`` partitions under
    ``folder``, and a rerun overwrites both. Quarantined events include the rejection ``stage``
    and ``reasons``.
    """
    with own_output(lines.sparkSession, folder, "triage"), Scratch(lines.sparkSession):
        validated = validate_entries(
            decode_events(numbered(lines), FACT_PART_SCHEMAS, namespace)
        )
        verdict = when(col("stage").isNull(), "clean").otherwise("quarantined")
        events = validated.select(*QUARANTINE.columns, verdict.alias("verdict"))
        events.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
            folder, "overwrite", "verdict"
        )

    stored_events = lines.sparkSession.read.schema(events.schema).parquet(folder)
    clean, quarantined = (
        stored_events.where(col("verdict") == name).drop("verdict")
        for name in ("clean", "quarantined")
    )
    return clean.drop("stage", "reasons"), quarantined


def locate_parse_errors(spark: SparkSession, log_path: str) -> DataFrame:
    """Return each JSONL parse failure with its ``file_name``, ``line_number`` and ``entry_pos``.

    Line numbers are 1-based and include blank lines. Files are read once, regardless of input
    splits. ``file_path`` distinguishes files with the same name in different directories.
    """
    entries = decode_entries(read_log_lines(spark, log_path), BODY_ONLY)
    is_failure = col("failure").isNotNull()
    with Scratch(spark) as scratch:
        all_lines = scratch.table(
            entries.where(is_failure | (coalesce("entry_pos", lit(0)) <= 0)).select(
                *source_position_columns(entries),
                "entry_pos",
                "failure",
                when(is_failure, col("raw_text")).alias("raw_text"),
            )
        )
        parse_errors = scratch.keep(
            scratch.table(with_line_numbers(all_lines.where(is_failure), all_lines))
        )
    path = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return parse_errors.select(
        substring_index(path, "/", -1).alias("file_name"),
        col("line_id").alias("line_number"),
        "entry_pos",
        col("failure").alias("stage"),
        "raw_text",
        path.alias("file_path"),
    )
