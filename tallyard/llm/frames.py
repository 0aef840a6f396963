"""DataFrame helpers shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyard.sources.scratch import Scratch

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUM_SALTS = 64

# Per session: the number of active staging scopes, and the original config value to restore.
_active_cleanup_scopes: dict[SparkSession, tuple[int, str]] = {}
_active_cleanup_scopes_lock = threading.Lock()


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame, precedence: Column | int = 0) -> DataFrame:
    """Return each ``doc_id`` with its lowest-``precedence`` row as the struct ``doc``.

    Ties are broken by a hash of all columns, so a retried task picks the same row.
    """
    rows = drop_null_ids(docs).select(
        "doc_id", struct("*").alias("doc"), lit(precedence).alias("precedence")
    )
    return keep_first_per_id(rows, "precedence")


def keep_first_per_id(rows: DataFrame, precedence_column: str) -> DataFrame:
    """Like :func:`deduplicate_by_id`, for rows that already have ``doc`` and a precedence column."""
    # Spark cannot hash map columns, but it can cast any column to a string.
    tie_breaker = xxhash64("doc.text", col("doc").dropFields("text").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(precedence_column, tie_breaker)
    )
    # Filtering directly on row_number = 1 would make Spark also sort every text before the shuffle.
    return (
        rows.withColumn("before", row_number - 1)
        .where("before = 0")
        .select("doc_id", "doc")
    )


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, aliased to ``text``. Nulls become empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias("text")


def get_column_type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def make_rowwise_udf(func: Callable, ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to the Python values of each row."""
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [*map(func, *(column.to_pylist() for column in columns))], result_type
        )

    return arrow_udf(apply_rowwise, ddl)


def concat_ordered(text: Column, *sort_keys: str) -> Column:
    """Concatenate a group's texts in ``sort_keys`` order. The result must fit in a single task.

    Null and empty texts are not collected, so a group may have any number of them.
    """
    non_empty = when(text != "", struct(*sort_keys, text.alias("joined")))
    return array_join(sort_array(collect_list(non_empty))["joined"], "")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last active scope exits, in any thread."""
    with _active_cleanup_scopes_lock:
        ref_count, original_value = _active_cleanup_scopes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_cleanup_scopes[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_cleanup_scopes_lock:
            ref_count, original_value = _active_cleanup_scopes.pop(spark)
            if ref_count > 1:
                _active_cleanup_scopes[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Scratch]:
    """Open a scratch scope that deletes each step's shuffle files once its table is written.

    Later steps read only the tables. Spark would otherwise keep the files until its next
    garbage collection, and a job would need disk space for all its steps at once.
    """
    with _enable_shuffle_cleanup(spark), Scratch(spark) as scratch:
        yield scratch


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    spread_by: str,
    having: str = "true",
    **totals: Column,
) -> DataFrame:
    """Add the group aggregates in ``totals`` to each row, keeping groups that satisfy ``having``.

    Totals are partially aggregated in each task before the shuffle. They are joined back on the
    group key and a salt, which splits skewed groups, and are replicated only to the salts that
    their group uses. Group keys must not be null.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(_NUM_SALTS)))
    salts_used = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    group_totals = (
        salted.groupBy(*by)
        .agg(
            expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .where(having)
        .select(*by, *totals, explode(expr(salts_used)).alias("_salt"))
    )
    return salted.join(group_totals, [*by, "_salt"]).drop("_salt")
