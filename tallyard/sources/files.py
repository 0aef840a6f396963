"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Write options that override the session's partition overwrite mode. The values are uppercase
# because Spark's case conversion depends on the system locale.
STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "STATIC"}
DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "DYNAMIC"}

# With the v2 committer, each task commits its own files instead of the driver renaming them all
# serially. A failed job leaves partial output, so use it only for folders with no readers yet.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

MAX_CONCURRENT_MOVES = 32

# Raised when reading a file that is being replaced, or whose writer crashed before closing it.
_CONCURRENT_WRITE_ERRORS = (
    "FileNotFoundException",
    "EOFException",
    "ChecksumException",
)


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    is_folder = file_system.isDirectory(hadoop_path)
    return is_folder and not file_system.listStatusIterator(hadoop_path).hasNext()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file with the given text."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_marker_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker via a temp file and rename, so no reader or stream sees a partial write."""
    folder, name = posixpath.split(path)
    write_note(spark, f"{folder}/_{name}", text)
    file_system, temp_path = locate(spark, f"{folder}/_{name}")
    if not file_system.rename(temp_path, locate(spark, path)[1]):
        raise OSError(f"{path} could not be written")


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker written by :func:`write_note`. Return ``""`` if it is missing or incomplete."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            not in _CONCURRENT_WRITE_ERRORS
        ):
            raise
        return ""


def has_parquet_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder that directly contains Parquet files."""
    file_system, pattern = locate(spark, f"{path}/*.parquet")
    return file_system.isFile(pattern.getParent()) or bool(
        file_system.globStatus(pattern)
    )


def list_parquet_files(
    spark: SparkSession, table: str, partitioned: bool
) -> dict[str, list[str]]:
    """Return a table's file names keyed by partition folder, or by ``""`` if unpartitioned."""
    partition_glob = "*=*/" if partitioned else ""
    file_system, pattern = locate(
        spark, f"{escape_glob(table)}/{partition_glob}*.parquet"
    )
    statuses = file_system.globStatus(pattern)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetching a joined string takes one Py4J call. Iterating the array would take several per file.
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    files_by_partition: dict[str, list[str]] = {}
    for path in filter(None, listing.split("\0")):
        *_, folder, name = path.split("/")
        files_by_partition.setdefault(folder if partitioned else "", []).append(name)
    return files_by_partition


def move_parquet_files(
    spark: SparkSession, source: str, target: str, partitioned: bool
) -> None:
    """Move the source table's files into the matching partition folders of the target table.

    Partitions missing from the target are moved as whole folders, and all other files are moved
    concurrently. If interrupted at any point, calling it again moves the remaining files.
    """
    file_system, _ = locate(spark, target)
    path_cls = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")
    source_files = list_parquet_files(spark, source, partitioned)

    def move(rel_path: str) -> None:
        _rename(
            file_system,
            path_cls(f"{source}/{rel_path}"),
            path_cls(f"{target}/{rel_path}"),
        )

    def get_paths_to_move(folder: str) -> list[str]:
        if folder and not file_system.exists(path_cls(f"{target}/{folder}")):
            return [folder]
        return [posixpath.join(folder, name) for name in source_files[folder]]

    with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
        rel_paths = [
            path
            for paths in pool.map(get_paths_to_move, source_files)
            for path in paths
        ]
        list(pool.map(move, rel_paths))


def _rename(file_system, source, target) -> None:
    # Object stores rename by copy and delete, so an interrupted move may have left both copies.
    if not file_system.isFile(target) and not file_system.rename(source, target):
        raise OSError(f"{source.toString()} could not be moved to {target.toString()}")


@contextmanager
def own_output(spark: SparkSession, folder: str, kind: str) -> Iterator[None]:
    """Guard a block that overwrites a folder, and write an ownership marker for this ``kind``.

    Raises ``FileExistsError`` unless the folder is new, empty or already has that marker. Spark's
    ``_temporary`` folder is ignored, since it is all that a killed job leaves behind.
    """
    file_system, path = locate(spark, folder)
    marker_path = f"{folder}/_tallyard_{kind}"
    if file_system.exists(path) and not exists(spark, marker_path):
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            if entries.next().getPath().getName() != "_temporary":
                raise FileExistsError(
                    f"{folder} holds files that are not earlier {kind} output"
                )
    write_note(spark, marker_path)
    try:
        yield
    finally:
        write_note(spark, marker_path)
