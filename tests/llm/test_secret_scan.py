"""Test secret candidate extraction and the random forest's use of each feature type.

All keys and passwords in this file are synthetic test data.
"""

import random
import string

from pyspark.sql.functions import lit

from tallyard.llm import secret_scan
from tallyard.llm.secret_scan import find_candidates, scan_secrets, train_secret_model
from tallyard.sources.literals import create_literal_df
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows, get_physical_plan, rows_of


def _make_synthetic_file(number: int) -> tuple[int, str, str, bool]:
    rng = random.Random(number)
    digest = f"{rng.getrandbits(160):040x}"
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    is_secret, path, line = rng.choice(
        [
            (True, "app/main.py", f'token = "{digest}"'),
            (True, "app/main.py", f"secret: {key}"),
            (True, "app/main.py", f"password='{key[:9]}!'"),
            (False, "app/main.py", f'commit = "{digest}"'),
            (False, "tests/test_main.py", f"secret: {key}"),
            (False, "app/main.py", 'token = "replace_with_your_token"'),
        ]
    )
    return number, path, f"Notes on the weather.\n{line}\nMore notes.", is_secret


def test_candidates_include_offset_and_surrounding_context(spark):
    key = "Zx81" * 5
    text = f"é😀\x00 A_VERY_LONG_KEY_NAME = '{key}' and pw: \"s3cr3t!\" $1 {key}=="
    candidates = find_candidates(
        make_documents_df(spark, [(1, text), (2, f"{key} " * 20_000)])
    ).collect()
    first_doc_candidates = sorted(
        (row.start, row.value) for row in candidates if row.doc_id == 1
    )
    assert [value for _, value in first_doc_candidates] == [
        "A_VERY_LONG_KEY_NAME",
        key,
        "s3cr3t!",
        f"{key}==",
    ]
    for row in (row for row in candidates if row.doc_id == 1):
        assert text[: row.start].endswith(row.before.replace("😀 ", "😀\x00"))
        assert text[row.start :].startswith(row.value + row.after)
    assert sorted(row.start for row in candidates if row.doc_id == 2) == list(
        range(0, 420_000, 21)
    )


def test_extracts_assigned_values_of_any_length_without_truncation(spark):
    # These passwords are synthetic test data.
    long_value, huge_value = "aB3!x#9Qz$" * 9, "k3y!" * 30_000
    cases = [
        (f'password = "{long_value}"', [long_value]),
        (f"other: '{huge_value}'", [huge_value]),
        (f'pwd="{huge_value}" token={huge_value}', [huge_value, huge_value]),
        ("DB_PASSWORD=s3cr3t!Xy9\nDB_PORT=5432", ["s3cr3t!Xy9"]),
        ("A_VERY_LONG_PASSWORD=s3c'r3t!", ["A_VERY_LONG_PASSWORD=", "s3c'r3t!"]),
        ("db.pwd  :  x1! and more", ["x1!"]),
        ('{"key":1,"secret":"it\'s a \\"b\\" c"}', ["1,", 'it\'s a \\"b\\" c']),
        ("auth: password: s3cr3t!Xy9", ["s3cr3t!Xy9"]),
        ("Credentials: password = s3cr3t!Xy9", ["s3cr3t!Xy9"]),
        ("colour=d4rk!red, the key is lost\npassword=\nnext", []),
        ("key." * 50_000, []),
        ("see postgres://admin:s3cr3t!@db/x or http://db:5432/a@b", ["s3cr3t!"]),
        ('dsn = "redis://:s3cr3t!@db"', ["s3cr3t!"]),
        ("curl -u 'me:p4ss!' x --password h1dd3n sort-u a:b", ["p4ss!", "h1dd3n"]),
    ]
    docs_df = make_documents_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    candidates = sorted(
        find_candidates(docs_df).select("doc_id", "start", "value").collect()
    )
    for i, (text, expected) in enumerate(cases):
        assert [row.value for row in candidates if row.doc_id == i] == expected
        assert all(
            text.startswith(row.value, row.start)
            for row in candidates
            if row.doc_id == i
        )


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    values_df = create_literal_df(
        spark, [("xxPASSWORDS1key",), ("ke-y",), ("keys",)], "value string"
    )
    coverage_col = secret_scan._count_covered_characters(
        ["pass", "sword", "words", "key"]
    )
    assert rows_of(values_df.select(coverage_col)) == [(12,), (0,), (3,)]


def _compute_expected_features(value: str, dictionary: list[str]) -> list[float]:
    def count_transitions(first_class: str, second_class: str) -> int:
        directions = ((first_class, second_class), (second_class, first_class))
        return sum(
            a in x and b in y for a, b in zip(value, value[1:]) for x, y in directions
        )

    offset_word_pairs = [
        (offset, w) for offset in range(len(value)) for w in dictionary
    ]
    word_spans = [
        range(offset, offset + len(w))
        for offset, w in offset_word_pairs
        if value.lower().startswith(w, offset)
    ]
    char_classes = (string.digits, string.ascii_uppercase, string.hexdigits, "-_/.")
    counts = [
        *(
            sum(character in char_class for character in value)
            for char_class in char_classes
        ),
        len(set(value)),
        count_transitions(string.ascii_letters, string.digits),
        count_transitions(string.ascii_lowercase, string.ascii_uppercase),
        sum(a == b for a, b in zip(value, value[1:])),
        len(set().union(*word_spans)),
    ]
    return [float(len(value)), *(count / len(value) for count in counts)]


def test_value_features_match_brute_force(spark):
    rng = random.Random(0)
    dictionary = ["pass", "sword", "key", "assay"]
    fragments = [*dictionary, "KEY", *"aaFz09_/.!é😀"]
    values = ["".join(rng.choices(fragments, k=rng.randint(1, 15))) for _ in range(300)]
    values_df = create_literal_df(spark, zip(values), "value string")
    candidates_df = values_df.withColumns(
        dict.fromkeys(("path", "before", "after"), lit(""))
    )
    features_df = candidates_df.withColumns(secret_scan._build_features(dictionary))
    expected = [
        tuple(_compute_expected_features(value, dictionary)) for value in values
    ]
    assert_rows(features_df.select(*secret_scan.FEATURES[:10]), expected, ordered=True)


def test_random_forest_rejects_false_positives_in_held_out_files(spark):
    schema = "doc_id bigint, source string, text string, is_secret boolean"
    files_df = create_literal_df(
        spark, map(_make_synthetic_file, range(900)), schema
    ).repartition(2)
    labelled_df = find_candidates(files_df).join(
        files_df.select("doc_id", "is_secret"), "doc_id"
    )
    model = train_secret_model(
        labelled_df.where("doc_id >= 200"), max_training_rows=600
    )
    assert "weather" in model.dictionary

    result_df = scan_secrets(files_df.where("doc_id < 200"), model)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    expected = [(doc_id, _make_synthetic_file(doc_id)[3]) for doc_id in range(200)]
    assert_rows(result_df.select("doc_id", "is_secret"), expected)


def test_untrained_model_flags_every_candidate_in_edge_case_rows(
    spark, odd_docs, no_docs
):
    model = train_secret_model(
        find_candidates(no_docs).withColumn("is_secret", lit(True))
    )
    assert rows_of(scan_secrets(no_docs, model)) == []
    blob_df = make_documents_df(
        spark, [(None, f"{generate_text(1, 5)} {'Qk9' * 40_000}")] * 2, clashing=True
    )
    result_df = scan_secrets(odd_docs.union(blob_df), model).select(
        "length", "preview", "is_secret"
    )
    expected = [(49, "xxxx"), (50, "xxxx"), (15_000, "xxxx"), *[(120_000, "Qk9Q")] * 2]
    assert_rows(result_df, [(*candidate, True) for candidate in expected])
