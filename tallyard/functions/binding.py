"""Bind a local variable inside a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark's subexpression elimination only covers expressions that are always evaluated, so it
    does not apply inside a conditional branch or a lambda.
    """
    return transform(array(value), body)[0]
