"""Test that every pipeline stage affects the final mixture and handles edge-case input."""

from pathlib import Path

import corpus_pipeline
from tallyard.sources.literals import create_literal_df
from tallyard.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    words,
)

FOOTER = "Thanks for reading and see you again soon."
LEAKED_TEXT = generate_text(77, 20)

# Deliberately corrupted documents and clean prose. Half of each set is labelled.
JUNK_DOCUMENTS = {doc_id: "### ".join(words(doc_id, 80)) for doc_id in range(100, 160)}
CLEAN_DOCUMENTS = {
    doc_id: f"{generate_text(doc_id, 60 + doc_id % 90)}\n{FOOTER}"
    for doc_id in range(200, 300)
}

EDGE_CASE_DOCUMENTS = {
    300: CLEAN_DOCUMENTS[201],
    301: replace_random_words(CLEAN_DOCUMENTS[269].replace("\n", " "), 1, 1),
    302: f"{generate_text(302, 60)} {LEAKED_TEXT}",
    303: generate_text(303, 20_000),
    304: None,
    305: "",
}


def _write_dataset(spark, data_dir: Path, rows: list) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCUMENTS))
        for doc_id in (*JUNK_DOCUMENTS, *CLEAN_DOCUMENTS)
        if doc_id % 2
    ]
    tables = {
        "documents": make_documents_df(spark, rows, clashing=True).replace(
            ["source0", "source1", "source2"], None, "source"
        ),
        "labels": create_literal_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_literal_df(
            spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, scratch_folder):
    rows = [
        *(JUNK_DOCUMENTS | CLEAN_DOCUMENTS | EDGE_CASE_DOCUMENTS).items(),
        (250, CLEAN_DOCUMENTS[250]),
        (None, generate_text(9, 70)),
    ]
    mixture_df = corpus_pipeline.run(spark, _write_dataset(spark, tmp_path, rows))
    assert set(mixture_df.columns) == set(
        make_documents_df(spark, [], clashing=True).columns
    )

    result = mixture_df.collect()
    assert sorted(row.position for row in result) == list(range(len(result)))
    retained_docs = {row.doc_id: row for row in result if row.text}
    assert sorted(retained_docs) == [*CLEAN_DOCUMENTS, 303]
    assert [doc_id for doc_id, row in retained_docs.items() if FOOTER in row.text] == [
        200
    ]
    assert all(
        row.n_chars == len(row.text) and row.others == "others"
        for row in retained_docs.values()
    )
    assert retained_docs[303].text == EDGE_CASE_DOCUMENTS[303]
    assert len(list(scratch_folder.iterdir())) == 1


def test_downstream_stages_preserve_blank_texts_and_mix_multiple_sources(
    spark, tmp_path
):
    sizes = {"web": 64, "books": 16, None: 4}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [*(generate_text(i + 400, 30) for i in range(80)), None, None, "", " "]
    schema = "doc_id bigint, source string, text string"
    docs_df = create_literal_df(spark, zip(range(84), sources, texts), schema)
    data_dir = _write_dataset(spark, tmp_path, [])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = materialize(stage(spark, docs_df, data_dir))

    assert dict(docs_df.groupBy("source").count().collect()) == {
        "web": 48,
        "books": 24,
        None: 12,
    }
    blank_rows = {
        (row.doc_id, row.text) for row in docs_df.where("source IS NULL").collect()
    }
    assert blank_rows == {(80, None), (81, None), (82, ""), (83, " ")}


def test_empty_input_returns_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_dataset(spark, tmp_path, [])).collect() == []
    )
