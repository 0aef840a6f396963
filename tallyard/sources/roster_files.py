"""Read staff roster files, using each file's header to determine its column order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, min_by, sort_array, split, transform

from tallyard.operators.joins import join_lookup
from tallyard.sources.lines import is_archive, numbered, read_lines
from tallyard.sources.scratch import materialize
from tallyard.tables import ROSTER_COLUMNS


class RosterHeaderError(ValueError):
    """A roster file's header does not match the expected columns. Raised before any write."""


def _validate_headers(headers: DataFrame, path: str) -> None:
    is_valid = sort_array("header_names") == lit(sorted(ROSTER_COLUMNS))
    header_row = (
        headers.withColumn("is_right", is_valid)
        .orderBy("is_right", "header_of")
        .first()
    )
    if header_row is None:
        raise RosterHeaderError(f"{path} has no file with a header")
    if not header_row.is_right:
        columns = header_row.header_names
        errors = {
            "lacks": [name for name in ROSTER_COLUMNS if name not in columns],
            "repeats": [name for name in ROSTER_COLUMNS if columns.count(name) > 1],
            "has the unknown": [name for name in columns if name not in ROSTER_COLUMNS],
        }
        details = " and ".join(
            f"{error} {names}" for error, names in errors.items() if names
        )
        raise RosterHeaderError(f"the header of {header_row.header_of} {details}")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV lines, adding each file's ``header`` and its parsed ``header_names``.

    The header is the first non-blank line of a file. Columns may appear in any order, but
    missing, duplicate or unknown columns raise :class:`RosterHeaderError`. Records in a line
    archive use the standard column order and need no header.
    """
    if is_archive(path):
        return read_lines(spark, path)
    lines = numbered(read_lines(spark, path))
    header = min_by("line", "line_id")
    header_names = transform(split(header, ","), lambda name: btrim(name, lit('"')))
    headers = materialize(
        lines.where(col("line").rlike(r"\S"))
        .groupBy(col("file_name").alias("header_of"))
        .agg(header.alias("header"), header_names.alias("header_names"))
    )
    _validate_headers(headers, path)
    return join_lookup(lines, "file_name", headers, "header_of").drop("header_of")
