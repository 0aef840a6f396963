"""Strict parsing of the numbers and booleans that the feed sends as strings.

Spark's casts accept values that the feed does not allow, such as ``12d`` or control characters
around the digits, so each cast is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NON_FINITE = r"(?i:nan|inf|infinity)"


def _signed_pattern(pattern: str) -> str:
    return rf"\A *[+-]?(?:{pattern}) *\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer. Return null for fractions, exponents, non-numbers and overflow."""
    return when(text.rlike(_signed_pattern(r"\d+")), text.try_cast("int"))


def parse_finite(text: Column) -> Column:
    """Parse a finite double. Return null for anything else."""
    value = text.try_cast("double")
    return when(
        text.rlike(_signed_pattern(_DECIMAL)) & (F.abs(value) < math.inf), value
    )


def parse_flag(text: Column) -> Column:
    """Return true for ``true`` (case-insensitive) and false for anything else, including null."""
    return text.rlike(r"(?i)\Atrue\z").eqNullSafe(True)


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number, NaN or infinity. Return false for null."""
    return text.rlike(_signed_pattern(f"{_DECIMAL}|{_NON_FINITE}")).eqNullSafe(True)


def is_negative_number(text: Column) -> Column:
    """Check whether text is a negative number. A cheap minus-sign test short-circuits most rows."""
    return text.contains("-") & is_number(text) & (text.try_cast("double") < 0)
