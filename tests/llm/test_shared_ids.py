"""Test that rows sharing a doc_id are treated as one document, even if their texts differ."""

from tallyard.concurrency import run_concurrently
from tallyard.llm.frames import deduplicate_by_id
from tallyard.llm.line_dedup import remove_repeated_lines
from tallyard.llm.minhash_dedup import drop_near_duplicates
from tallyard.llm.mixing import mix_sources
from tallyard.llm.substring_dedup import remove_repeated_words
from tallyard.llm.suffix_array_dedup import remove_repeated_bytes
from tallyard.sources.literals import create_literal_df
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import rows_of


def test_dedup_operators_treat_rows_with_same_id_as_one_document(spark):
    article = generate_text(1, 30)
    rows = [(1, article), (2, article), (2, "short one"), (3, "short one")]
    docs_df = make_documents_df(spark, rows).selectExpr("int(doc_id) AS doc_id", "text")

    def make_job(operator):
        return lambda: sorted(
            rows_of(operator(docs_df).selectExpr("doc_id", "string(text)"))
        )

    operators = (
        remove_repeated_words,
        remove_repeated_bytes,
        remove_repeated_lines,
        drop_near_duplicates,
    )
    word_result, byte_result, line_result, doc_result = run_concurrently(
        spark, {op: make_job(op) for op in operators}
    ).values()
    assert (
        word_result
        == byte_result
        == [(1, article), (2, ""), (2, "short one"), (3, "short one")]
    )
    assert line_result == [
        (1, article),
        (2, article.split("\n")[0]),
        (2, "short one"),
        (3, ""),
    ]
    assert doc_result == [(1, article)]


def test_repeated_spans_are_removed_per_text_for_shared_id(spark):
    old_text, new_text, shared_text = (
        " ".join(f"{word}{n}" for n in range(30)) for word in ("old", "new", "both")
    )
    texts = [
        f"{old_text} {new_text}",
        f"{old_text} {new_text}",
        f"{shared_text} {old_text}",
        shared_text,
        None,
    ]
    docs_df = make_documents_df(spark, [(1, old_text), *((2, text) for text in texts)])

    def collect_texts(deduped_df) -> list[str]:
        rows = rows_of(deduped_df.where("doc_id = 2").selectExpr("string(text)"))
        return sorted(text.strip() for (text,) in rows)

    jobs = {
        "words": lambda: collect_texts(remove_repeated_words(docs_df, shard_words=25)),
        "bytes": lambda: collect_texts(remove_repeated_bytes(docs_df, shard_bytes=100)),
    }
    assert run_concurrently(spark, jobs) == {
        "words": ["", "", shared_text, new_text, new_text],
        "bytes": ["", shared_text, shared_text, new_text, new_text],
    }


def test_mixture_selects_row_from_scheduled_source(spark):
    rows = [
        (i, f"{source} {i}", source) for i in range(20) for source in ("web", "books")
    ]
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, source string"
    )
    mixture_df = mix_sources(docs_df, {"books": 1, "web": 0})
    assert sorted(rows_of(mixture_df.select("doc_id", "source"))) == [
        (i, "books") for i in range(20)
    ]


def test_deduplicate_by_id_breaks_ties_independently_of_row_order(spark):
    def get_selected_langs(langs: list) -> list:
        rows = [(1, "one text", lang) for lang in langs]
        docs_df = create_literal_df(
            spark, rows, "doc_id bigint, text string, lang string"
        ).coalesce(1)
        name_collision_df = docs_df.selectExpr(
            "*", "map('a', 1) AS precedence", "0 AS doc"
        )
        return rows_of(deduplicate_by_id(name_collision_df).select("doc.lang"))

    (selected_row,) = get_selected_langs(["en", "fr", None])
    assert get_selected_langs([None, "fr", "en"]) == [selected_row]
