"""Serialize fact rows back into log lines in the raw feed format."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    dayofmonth,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    month,
    parse_json,
    rtrim,
    struct,
    to_json,
    unix_millis,
    when,
    year,
)

from tallyard.feed.format import (
    DEFAULT_NAMESPACE,
    EVENT_TYPES,
    REQUIRED_KEYS,
    attribute_key,
    event_body,
)
from tallyard.functions.dates import utc_date
from tallyard.operators.joins import union_all
from tallyard.tables import FACT_TABLES

MAX_BATCH_SIZE = 10

# Separator written between log fragments. A space is safe because JSON ignores it between tokens.
FRAGMENT_SEPARATOR = " "

_ENTRY_ID_DIGITS = 56
_EXPORTER = "tallyard-export"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def _encode_attribute(row: Column, table: str, column: str) -> Column:
    """Encode a column as a string attribute, omitting nulls unless validation requires the key."""
    spec = FACT_TABLES[table]
    key = attribute_key(column)
    if spec.columns[column] == "timestamp":
        return row[column].alias(key)
    value = row[column].cast("string")
    if key in REQUIRED_KEYS[table] and column not in spec.required:
        value = coalesce(value.cast("variant"), parse_json(lit("null")))
    return value.alias(key)


def _encode_message(row: Column, table: str, namespace: str) -> Column:
    attributes = [
        _encode_attribute(row, table, column) for column in FACT_TABLES[table].columns
    ]
    event = struct(
        lit(event_body(table, namespace)).alias("body"),
        struct(lit(EVENT_TYPES[table]).alias("event.name"), *attributes).alias(
            "attributes"
        ),
        struct(lit(_EXPORTER).alias("name")).alias("scope"),
        struct().alias("resource"),
    )
    return to_json(event, _JSON_TIMESTAMP_OPTIONS)


def _encode_batch_header(row: Column) -> Column:
    """Build the JSON prefix before a batch's first entry, using that entry's date."""
    date = utc_date(row["timestamp"])
    header = struct(
        lit("DATA").alias("messageType"),
        *(lit(_EXPORTER).alias(name) for name in ("owner", "logGroup", "logStream")),
        lit([_EXPORTER]).alias("subscriptionFilters"),
        year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
    )
    return concat(rtrim(to_json(header), lit("}")), lit(',"logEvents":['))


def _encode_table(
    df: DataFrame, table: str, batch_size: int, namespace: str
) -> DataFrame:
    """Encode each row as a JSON fragment, plus one closing fragment per input partition.

    Rows are batched by date and session, then ordered by timestamp within each batch. This keeps
    a session's long IDs close together so they compress well, however many sessions overlap.

    Sorting by all columns keeps row numbering deterministic across task retries.
    """
    row, row_id = col("row"), col("number")
    event_time = row["timestamp"]
    partition_offset = row_id.bitwiseAND(2**33 - 1)
    batch_start = partition_offset - partition_offset % batch_size
    with_sentinel = when(partition_offset == 0, array(row, lit(None))).otherwise(
        array(row)
    )
    numbered_df = (
        df.select(struct(*FACT_TABLES[table].columns).alias("row"))
        .withColumn("number", monotonically_increasing_id())
        .select(explode(with_sentinel).alias("row"))
        .withColumn("date", utc_date(event_time))
        .sortWithinPartitions(asc_nulls_last("date"), row["session_id"], row)
        .select(row, monotonically_increasing_id().alias("number"))
        .sortWithinPartitions(batch_start, asc_nulls_last(event_time), row_id)
        .withColumn("number", monotonically_increasing_id())
    )

    id_prefix = lit(str(list(FACT_TABLES).index(table) + 1))
    entry = struct(
        concat(id_prefix, lpad(row_id.cast("string"), _ENTRY_ID_DIGITS - 1, "0")).alias(
            "id"
        ),
        unix_millis(event_time).alias("timestamp"),
        _encode_message(row, table, namespace).alias("message"),
    )
    entry_prefix = (
        when(partition_offset % batch_size != 0, ",")
        .when(partition_offset == 0, _encode_batch_header(row))
        .otherwise(concat(lit("]}\n"), _encode_batch_header(row)))
    )
    fragment = when(row.isNull(), "]}").otherwise(concat(entry_prefix, to_json(entry)))
    return numbered_df.select(fragment.alias("piece"))


def encode_log_text(
    facts: Mapping[str, DataFrame],
    batch_size: int = MAX_BATCH_SIZE,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Encode the given fact tables as fragments of JSONL text, with one batch per line.

    A partition's fragments form a complete file when written in order and separated by
    :data:`FRAGMENT_SEPARATOR`. This batches adjacent rows without the shuffle that aggregating
    them into a single value would require.
    """
    return union_all(
        _encode_table(df, table, batch_size, namespace) for table, df in facts.items()
    )
