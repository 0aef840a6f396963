"""Validate decoded events against the feed's rules.

An error makes an event invalid. A warning flags a suspicious value without affecting the event.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tallyard.feed.extraction import attribute, has_attribute
from tallyard.feed.format import (
    COUNT_KEYS,
    EXPECTED_VALUES,
    NUMERIC_KEYS,
    REQUIRED_KEYS,
    attribute_key,
)
from tallyard.functions.dates import is_standard_timestamp
from tallyard.functions.values import is_negative_number, is_number
from tallyard.operators.evaluation import with_pushdown_barrier


def _collect_findings(checks: Sequence[tuple[Column, Column | str]]) -> Column:
    """Return an array of the values whose conditions are true.

    Spark evaluates ``array_compact`` and its children without codegen. Nearly all events have no
    findings, so a code-generated check short-circuits those first.
    """
    has_findings = reduce(operator.or_, (condition for condition, _ in checks))
    findings = array_compact(array(*(when(*check) for check in checks)))
    return when(has_findings, findings).otherwise(array())


def collect_matching_codes(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the codes whose conditions are true."""
    return _collect_findings([(conditions[code], code) for code in sorted(conditions)])


def build_required_conditions(
    names_by_table: Mapping[str, tuple[str, ...]],
) -> dict[str, Column]:
    """Map each field name to a condition that is true if the event's target table requires it."""
    tables_by_name: dict[str, list[str]] = {}
    for table, names in names_by_table.items():
        for name in names:
            tables_by_name.setdefault(name, []).append(table)
    return {
        name: col("target_table").isin(tables)
        for name, tables in tables_by_name.items()
    }


@cache
def _build_errors_column() -> Column:
    missing = {
        f"missing_{key}": ~has_attribute(key) & is_required
        for key, is_required in build_required_conditions(REQUIRED_KEYS).items()
    }
    invalid = {
        f"invalid_{key}": has_attribute(key) & ~is_number(attribute(key))
        for key in NUMERIC_KEYS
    }
    codes = collect_matching_codes(missing | invalid)
    return when(col("has_body"), codes).otherwise(lit(["missing_body"]))


@cache
def _build_warnings_column() -> Column:
    time_key = attribute_key("timestamp")
    timestamp = attribute(time_key)
    rules = [
        (
            time_key,
            "nonstandard_timestamp",
            (timestamp != "") & ~is_standard_timestamp(timestamp),
        ),
        *(
            (key, "negative_value", is_negative_number(attribute(key)))
            for key in COUNT_KEYS
        ),
    ]
    for key, values in EXPECTED_VALUES.items():
        is_expected = attribute(key).isin(*values).eqNullSafe(True)
        rules.append((key, "unexpected_value", has_attribute(key) & ~is_expected))

    def build_warning(key: str, code: str) -> Column:
        return struct(
            lit(key).alias("attribute"),
            lit(code).alias("warning"),
            attribute(key).alias("raw_value"),
        )

    findings = _collect_findings(
        [(cond, build_warning(key, code)) for key, code, cond in rules]
    )
    return when(col("has_body"), findings).otherwise(array())


def with_errors(events: DataFrame) -> DataFrame:
    """Add ``errors``, the sorted error codes, and ``is_valid``.

    An absent required key produces ``missing_<key>``; a key with a null value counts as present.
    A numeric key with a non-numeric value produces ``invalid_<key>``. An event without a
    body key gets ``missing_body`` and no further checks.
    """
    validated_df = with_pushdown_barrier(events, errors=_build_errors_column())
    return validated_df.withColumn("is_valid", size("errors") == 0)


def with_warnings(events: DataFrame) -> DataFrame:
    """Add ``warnings``, an array of ``struct<attribute, warning, raw_value>``."""
    return events.withColumn("warnings", _build_warnings_column())


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that have no validation errors."""
    return with_errors(events).where("is_valid")


def list_warnings(events: DataFrame) -> DataFrame:
    """Return one row per event and attribute with a warning."""
    validated_df = with_pushdown_barrier(events, warnings=_build_warnings_column())
    return validated_df.select("line_id", "entry_pos", inline("warnings"))


def validation_summary(validated_df: DataFrame) -> DataFrame:
    """Summarize events with error and warning columns in one row, all zeros for empty input."""
    total = count("*")
    valid = count_if("is_valid")
    return validated_df.agg(
        total.alias("total_records"),
        valid.alias("valid_records"),
        (total - valid).alias("invalid_records"),
        F.sum(size("warnings")).alias("warnings_count"),
        try_divide(valid, total).alias("validity_rate"),
    ).fillna(0)


def errors_by_type(validated_df: DataFrame) -> DataFrame:
    """Count events per error code, most frequent first."""
    return (
        validated_df.select(explode("errors").alias("error_type"))
        .groupBy("error_type")
        .agg(count("*").alias("error_count"))
        .orderBy(desc("error_count"), "error_type")
    )
