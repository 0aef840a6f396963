"""Format values for reports. ``format_number`` ignores the locale and uses half-even rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit


def thousands(count: Column | str) -> Column:
    """Format a count with thousands separators, such as ``1,234``."""
    return format_number(count, 0)


def dollars(amount: Column | str) -> Column:
    """Format an amount in dollars, such as ``$1,234.56``."""
    return concat(lit("$"), format_number(amount, 2))


def percentage(rate: Column) -> Column:
    """Format a rate from 0 to 1 as a percentage, such as ``93.3%``, or ``N/A`` if it is null."""
    return coalesce(concat(format_number(rate * 100, 1), lit("%")), lit("N/A"))
