"""Test the DataFrame helpers shared by the corpus operators."""

from contextlib import ExitStack
from contextvars import copy_context

import pytest
from pyspark.sql.functions import col

from tallyard.llm.frames import concat_ordered, staging
from tallyard.sources.literals import create_literal_df
from tests.support import assert_rows

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("found", ["false", "true"])
def test_shuffle_cleanup_stays_enabled_until_last_concurrent_job_ends(
    spark, settings, found
):
    settings({SHUFFLE_CLEANUP_CONF: found})
    jobs = [(copy_context(), ExitStack()) for _ in range(2)]
    conf_values = []
    for context, stack in jobs:
        context.run(stack.enter_context, staging(spark))
    for context, stack in jobs:
        context.run(stack.close)
        conf_values.append(spark.conf.get(SHUFFLE_CLEANUP_CONF))
    assert conf_values == ["true", found]


def test_concat_ordered_sorts_texts_and_skips_null_and_empty_values(spark):
    rows = [
        (1, 3, "c"),
        (1, 2, None),
        (1, 0, "a"),
        (1, 1, ""),
        (1, 2, " "),
        (2, 0, None),
    ]
    texts_df = create_literal_df(spark, rows, "id int, place int, text string")
    concatenated_df = texts_df.groupBy("id").agg(concat_ordered(col("text"), "place"))
    assert_rows(concatenated_df, [(1, "a c"), (2, "")])
