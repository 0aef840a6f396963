"""Export warehouse tables in the formats used for ingestion.

A rerun overwrites the output folder. The export fails if the folder contains anything other than
a previous export of the same kind.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyard.feed.encoding import MAX_BATCH_SIZE, FRAGMENT_SEPARATOR, encode_log_text
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.feed.roster import CSV_OPTIONS, CSV_SCHEMA
from tallyard.sources.files import own_output
from tallyard.tables import ROSTER_COLUMNS

# Log text repeats its keys and IDs in every entry, so it is many times the size of the tables.
LOG_COMPRESSION = "gzip"

# An explicit line separator stops the reader from normalizing carriage returns inside fields.
_CSV_FILES = {**CSV_OPTIONS, "header": "true", "encoding": "UTF-8", "lineSep": "\n"}


def write_log_batches(
    facts: Mapping[str, DataFrame],
    folder: str,
    batch_size: int = MAX_BATCH_SIZE,
    namespace: str = DEFAULT_NAMESPACE,
    compression: str | None = LOG_COMPRESSION,
) -> None:
    """Write the rows of the given fact tables as JSONL files with one log batch per line.

    Files are gzipped by default and can be ingested directly. Use ``compression="none"`` for plain
    text. Entries are ordered by timestamp within a batch, but not across batches.

    The format stores timestamps at millisecond precision and omits nulls, so null numeric values
    are replaced by their column defaults when the files are reloaded.
    """
    log_text = encode_log_text(facts, batch_size, namespace)
    with own_output(log_text.sparkSession, folder, "logs"):
        # Rows are batch fragments, so a per-file record limit could split a batch across files.
        writer = log_text.write.mode("overwrite").option("maxRecordsPerFile", 0)
        writer.text(folder, compression, FRAGMENT_SEPARATOR)


def write_employees_csv(employees: DataFrame, folder: str) -> None:
    """Write the employee roster as CSV files, each with a header row."""
    with own_output(employees.sparkSession, folder, "roster"):
        employees.select(*ROSTER_COLUMNS).write.options(**_CSV_FILES).csv(
            folder, mode="overwrite"
        )


def read_employees_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a roster export losslessly, preserving empty fields and embedded line breaks."""
    reader = spark.read.options(
        **_CSV_FILES, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(CSV_SCHEMA).csv(folder).fillna("")
