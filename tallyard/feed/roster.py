"""Parse roster CSV lines into employee records and upsert them into the employee directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    current_timestamp,
    element_at,
    expr,
    from_csv,
    lit,
    nullif,
    struct,
    when,
)

from tallyard.operators.evaluation import with_pushdown_barrier
from tallyard.operators.joins import with_group_totals
from tallyard.tables import ROSTER_COLUMNS

HEADER = ",".join(ROSTER_COLUMNS)
CSV_SCHEMA = ", ".join(f"{name} string" for name in ROSTER_COLUMNS)

# Standard CSV: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_FIVE_FIELD_PATTERN = rf"\A{CSV_FIELD}(?:,{CSV_FIELD}){{4}}\z"

_NON_KEY_COLUMNS = ROSTER_COLUMNS[1:]


def parse_roster(lines_df: DataFrame) -> DataFrame:
    """Parse roster lines into one row per record, skipping blank lines and headers.

    Fields are mapped by each line's ``header_names``, falling back to the default column order.
    Empty fields become null. Only records with ``has_five_fields`` set reach the CSV parser, which
    would fail the job on a line with many thousands of commas. ``is_complete`` is true if no field
    is empty.
    """
    if "header" not in lines_df.columns:
        default_header_cols = {
            "header": lit(HEADER),
            "header_names": lit(list(ROSTER_COLUMNS)),
        }
        lines_df = lines_df.withColumns(default_header_cols)
    line, record = col("line"), col("record")
    field_values = array(*(record[name] for name in ROSTER_COLUMNS))

    def get_field(name: str) -> Column:
        position = array_position("header_names", name).cast("int")
        return nullif(element_at(field_values, position), lit("")).alias(name)

    records_df = with_pushdown_barrier(
        lines_df.where(line.rlike(r"\S") & (line != col("header"))),
        record=when(
            line.rlike(_FIVE_FIELD_PATTERN), from_csv(line, CSV_SCHEMA, CSV_OPTIONS)
        ),
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in ROSTER_COLUMNS))
    return records_df.select(
        "line_id",
        "file_name",
        line.alias("raw_text"),
        *map(get_field, ROSTER_COLUMNS),
        record.isNotNull().alias("has_five_fields"),
    ).withColumn("is_complete", is_complete)


def validate_roster(lines_df: DataFrame) -> DataFrame:
    """Parse a roster and add a rejection ``reason`` column, which is null for valid records.

    Complete records that share an email but have conflicting values are all rejected, because
    there is no way to tell which is correct.
    """
    non_key_values = when(col("is_complete"), struct(*_NON_KEY_COLUMNS))
    min_max_df = with_group_totals(
        parse_roster(lines_df),
        by="email",
        spread_by="line_id",
        least=(F.min, non_key_values),
        greatest=(F.max, non_key_values),
    )
    reason = (
        when(~col("has_five_fields"), "wrong_field_count")
        .when(~col("is_complete"), "empty_field")
        .when(col("least") != col("greatest"), "conflicting_records")
    )
    return min_max_df.select(
        "line_id", "file_name", "raw_text", *ROSTER_COLUMNS, reason.alias("reason")
    )


def get_accepted_employees(validated_df: DataFrame) -> DataFrame:
    """Return the valid records, deduplicated to one row per email."""
    return validated_df.where(col("reason").isNull()).select(*ROSTER_COLUMNS).distinct()


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source position, reason and raw text."""
    rejected_df = validated_df.where(col("reason").isNotNull())
    return rejected_df.select("line_id", "file_name", "reason", "raw_text")


def merge_employees(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming employees into the existing ones, recording the outcome in ``merge_action``.

    Employees missing from the incoming data are retained so their historical usage can still be
    attributed. Existing rows keep their ``created_at``.
    """
    old, new = col("old"), col("new")
    joined_df = existing_df.select(
        "email", struct(*_NON_KEY_COLUMNS).alias("old"), "created_at"
    ).join(
        incoming_df.select("email", struct(*_NON_KEY_COLUMNS).alias("new")),
        "email",
        "full",
    )
    created_at = when(old.isNull(), current_timestamp()).otherwise(col("created_at"))
    merge_action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(
        "email",
        *(coalesce(new, old)[name].alias(name) for name in _NON_KEY_COLUMNS),
        created_at.alias("created_at"),
        merge_action.alias("merge_action"),
    )
