"""Structured Streaming file source."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import files

# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """Stream a file, or all existing and new files under a folder, including late arrivals."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so convert the file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.load(path)
