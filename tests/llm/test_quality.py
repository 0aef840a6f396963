"""Test that line rules preserve prose and the quality classifier learns from its labels."""

import pytest
from pyspark.sql.functions import col, expr

from tallyard.llm import queries
from tallyard.llm.quality_classifier import (
    filter_by_quality,
    quality_score,
    train_quality_model,
)
from tallyard.llm.quality_rules import (
    LineRules,
    base_counts,
    clean_lines,
    fails_base_rules,
)
from tallyard.llm.training import bounded_sample
from tallyard.sources.literals import create_literal_df
from tests.llm.brute_force import split_words
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows, get_physical_plan, rows_of

LINE_RULE_CASES = {
    "The river rose by two metres overnight.": None,
    "“Is it safe?” she asked": None,
    "雨が降った。": None,
    "Wait... what?!": None,
    " \t": None,
    f"The court read the privacy policy. {generate_text(1, 60, 60)}": None,
    "Home | News | Sport | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Back to top": "navigation",
    "© Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
}

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_line_rules_report_expected_violations(spark):
    lines_df = create_literal_df(
        spark, [(line,) for line in LINE_RULE_CASES], "line string"
    )
    assert (
        dict(rows_of(lines_df.select("line", LineRules().broken_by(col("line")))))
        == LINE_RULE_CASES
    )


def test_rejects_documents_by_fraction_of_text_removed(spark):
    texts = [
        "Menu\nIt rained.\n\nShare this.\nAll day long.",
        "Yes.\nnope",
        "No.\nnope",
        "",
        None,
    ]
    result_df = clean_lines(
        make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    ).drop("text")
    expected = [
        (0, "It rained.\n\nAll day long.", 1, 1, 0, 15 / 38, True),
        (1, "Yes.", 0, 0, 1, 0.5, True),
        (2, "No.", 0, 0, 1, 4 / 7, False),
        (3, "", 0, 0, 0, 0.0, False),
        (4, "", 0, 0, 0, 0.0, False),
    ]
    assert_rows(result_df, expected)


def test_quality_rules_handle_edge_case_rows_without_a_shuffle(
    odd_docs, odd_rows, no_docs
):
    def apply_rules(docs_df):
        counts_df = clean_lines(docs_df).withColumn("counts", base_counts())
        return counts_df.withColumn("fails", fails_base_rules(col("counts")))

    assert "Exchange" not in get_physical_plan(apply_rules(odd_docs))
    rows = apply_rules(odd_docs).collect()
    assert len(rows) == len(odd_rows) and apply_rules(no_docs).collect() == []
    assert all(row.counts.n_words == len(split_words(row.text)) for row in rows)
    rows_by_text = {row.text: row for row in rows}
    assert rows_by_text[None].fails and rows_by_text["la " * 300].fails
    longest = rows_by_text[generate_text(3, 30_000, 500)]
    assert (
        longest.passes_rules
        and not longest.fails
        and longest.clean_text == longest.text
    )


@pytest.mark.parametrize(
    ("query", "judged", "verdict"),
    [
        (queries.quality_classifier, "held_out", "predicted"),
        (queries.quality_rules, "n_words >= 20", "int(kept)"),
    ],
)
def test_predictions_match_held_out_labels(spark, sample_dir, query, judged, verdict):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    predictions_df = query(spark, sample_dir).where(judged).join(labels_df, "doc_id")
    pass_rates = dict(
        predictions_df.groupBy("quality").agg(expr(f"avg({verdict})")).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1


def test_training_and_scoring_handle_edge_case_rows_and_labels(
    spark, odd_docs, odd_rows
):
    label_rows = [(doc_id, int(len(text or "") > 500)) for doc_id, text in odd_rows]
    labels_df = create_literal_df(
        spark, [*label_rows, (-50, None), (-43, 7), (123_456, 1)], LABEL_SCHEMA
    )
    model = train_quality_model(odd_docs, labels_df, max_training_rows=120)
    scores = rows_of(odd_docs.select("text", quality_score(model)))
    assert len(scores) == len(odd_rows) and all(0 <= score <= 1 for _, score in scores)
    is_correct = [(score >= 0.5) == (len(text or "") > 500) for text, score in scores]
    assert sum(is_correct) > 0.9 * len(is_correct)
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert filtered_df.count() == sum(score >= 0.5 for _, score in scores)


def test_untrained_model_keeps_all_documents(spark, odd_docs, no_docs):
    model = train_quality_model(no_docs, create_literal_df(spark, [], LABEL_SCHEMA))
    assert filter_by_quality(odd_docs, model).count() == odd_docs.count()


def test_training_sample_is_bounded_deterministic_and_robust_to_duplicates(spark):
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    sample = rows_of(bounded_sample(skewed_df, 100))
    assert len(set(sample)) == 100
    assert sample == rows_of(bounded_sample(skewed_df.repartition(3), 100))
