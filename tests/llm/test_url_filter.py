"""Tests for URL filtering: the longest matching rule applies, with a tree model as the fallback."""

import math
import random
import zlib
from collections import Counter
from statistics import mean

from tallyard.llm import queries, url_filter
from tallyard.llm.queries import URL_RULES
from tallyard.llm.url_filter import apply_rules, classify_urls, train_url_model
from tallyard.sources.literals import create_literal_df
from tests.llm.corpus import generate_text, words
from tests.support import assert_rows, get_physical_plan, rows_of

LABELLED_URL_SCHEMA = "page_id bigint, url string, verdict string"

URL_RULE_CASES = [
    ("https://Shop.COM/a?b=/c#d", "shop.com", "/a", "com/", "allow"),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("ftp://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://example.com", "example.com", "", None, None),
    ("http://É.org?next=http://a.com/", "É.org", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("http://a.org/" + "é9" * 50_000, "a.org", "/" + "é9" * 50_000, None, None),
    *[("example.com/en/", "", "", None, None)] * 2,
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def _make_synthetic_url(number: int) -> tuple[int, str, str]:
    """Build a labelled URL: allow articles; block trackers, generated hosts and ``.invalid``."""
    rng, (site, page) = random.Random(number), words(number, 2)
    random_host = f"{rng.getrandbits(rng.randint(40, 90)):x}"
    verdict, url = rng.choice(
        [
            ("allow", f"https://{site}.example/{page}"),
            ("allow", f"https://www.{site}.example/{number}/{page}.html?page=2"),
            ("block", f"https://{site}.invalid/{page}"),
            ("block", f"https://{random_host}.example/{page}"),
            ("block", f"https://{site}.example/{page}?a=1&b={page}&c=3&d=4"),
        ]
    )
    return number, url, verdict


def test_longest_matching_rule_takes_precedence(spark):
    urls_df = create_literal_df(
        spark, [row[:1] for row in URL_RULE_CASES], "url string"
    )
    assert_rows(apply_rules(urls_df, URL_RULES), URL_RULE_CASES)


def test_model_classifies_unseen_urls_without_python_udfs(spark):
    labelled_df = create_literal_df(
        spark, map(_make_synthetic_url, range(1500)), LABELLED_URL_SCHEMA
    )
    model = train_url_model(labelled_df.where("page_id >= 300"), max_training_rows=800)
    classified_df = classify_urls(
        labelled_df.where("page_id < 300").repartition(2), model
    )
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    is_correct = [
        row.verdict == _make_synthetic_url(row.page_id)[2]
        for row in classified_df.collect()
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 294


def test_empty_training_set_applies_rules_and_defaults_to_allow(spark):
    empty_df = create_literal_df(spark, [], LABELLED_URL_SCHEMA)
    model = train_url_model(empty_df)
    urls_df = create_literal_df(
        spark, [(None, row[0], "stale") for row in URL_RULE_CASES], LABELLED_URL_SCHEMA
    )
    conflicting_columns_df = urls_df.selectExpr(
        "*", "1 AS host", "2 AS id", "3 AS suffix"
    )
    classified_df = classify_urls(conflicting_columns_df, model, URL_RULES)
    assert_rows(
        classified_df,
        [(None, *row[:4], row[4] or "allow", 0.5) for row in URL_RULE_CASES],
    )
    assert classify_urls(empty_df, model).collect() == []


def _compute_expected_features(url: str, host: str, path: str) -> tuple[float, ...]:
    def digit_ratio(text: str) -> float:
        return sum(map(text.count, "0123456789")) / max(len(text), 1)

    def entropy(text: str) -> float:
        return sum(
            n / len(text) * math.log2(len(text) / n) for n in Counter(text).values()
        )

    query = url.partition("#")[0].partition("?")[2]
    extension = path.rpartition(".")[2] if "." in path else ""
    features = (
        *(len(url), len(host)),
        *(len([*filter(None, parts)]) for parts in (host.split("."), path.split("/"))),
        *(
            digit_ratio(url),
            digit_ratio(host),
            host.count("-"),
            entropy(url),
            entropy(host),
        ),
        *(len([*filter(None, query.replace(";", "&").split("&"))]), len(query)),
        len(extension)
        * (extension.isascii() and extension.isalnum() and len(extension) <= 8),
        len(host.split(".")[-1].partition(":")[0]),
    )
    return tuple(map(float, features))


def test_lexical_features_match_python_reference(spark):
    urls = [
        *(row[0] for row in URL_RULE_CASES),
        *(_make_synthetic_url(page_id)[1] for page_id in range(50)),
    ]
    parsed_df = apply_rules(create_literal_df(spark, zip(urls), "url string"), [])
    features = (
        column.cast("double") for column in url_filter._lexical_features().values()
    )
    expected = [
        _compute_expected_features(row.url or "", row.host, row.path)
        for row in parsed_df.collect()
    ]
    assert_rows(parsed_df.select(*features), expected, ordered=True)


def test_unique_suffix_does_not_leak_label(spark):
    labelled_df = spark.range(2000).selectExpr(
        "id AS page_id",
        "'http://a.' || left(md5(string(id)), 12) AS url",
        "if(id % 2 = 0, 'allow', 'block') AS verdict",
    )
    classified_df = classify_urls(labelled_df, train_url_model(labelled_df))
    assert classified_df.where("(page_id % 2 = 0) = (verdict = 'allow')").count() < 1500


def test_query_derives_labels_from_page_content_and_applies_rules(spark, tmp_path):
    article = f"<script>{'a|b;' * 99}</script><p>{generate_text(1, 40)} &amp; more"
    html_by_verdict = {"allow": article, "block": f"<p>{'win### ' * 40}</p>"}
    synthetic_urls = [_make_synthetic_url(page_id) for page_id in range(900)]
    pages = [
        (page_id, url, html_by_verdict[verdict])
        for page_id, url, verdict in synthetic_urls
    ]
    pages += [
        (page_id, row[0], None) for page_id, row in enumerate(URL_RULE_CASES, 900)
    ]
    pages_df = create_literal_df(
        spark, pages, "page_id bigint, url string, html string"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    classified_rows = sorted(rows_of(queries.url_filter(spark, str(tmp_path))))
    holdout_ids = [
        page_id for page_id in range(900) if zlib.crc32(b"%d" % page_id) % 3 == 1
    ]
    assert (
        mean(
            classified_rows[page_id][4] == synthetic_urls[page_id][2]
            for page_id in holdout_ids
        )
        > 0.97
    )
    for actual, (_, *expected_fields, verdict) in zip(
        classified_rows[900:], URL_RULE_CASES, strict=True
    ):
        assert list(actual[1:4]) == expected_fields and verdict in (None, actual[4])
