"""Tests for URL rule matching and tree-based classification. All URLs are synthetic."""

import pytest

from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.url_filter import UrlRule, classify_urls, url_features
from tests.llm.support import generate_text, table
from tests.support import rows_of


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string")


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/es/" + "a/" * 20_000
    cases = [
        (
            "https://WWW.Example.org/es/1?x",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#a/b",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "x://com/fr/http://a.com/de/",
            "com",
            "/fr/http://a.com/de/",
            "com/fr/",
            "allow",
        ),
        ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("http://ab.com/fr/", "ab.com", "/fr/", "ab.com/", "block"),
        (
            f"http://example.org{deep_path}",
            "example.org",
            deep_path,
            "example.org/es/",
            "block",
        ),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = [(None, cases[0]), *enumerate(cases), (len(cases) - 1, cases[-1])]
    urls_df = pages(spark, [(page_id, case[0]) for page_id, case in rows])
    actual = rows_of(classify_urls(urls_df, [*URL_RULES, UrlRule("block", "ab.com")]))
    assert [r[:5] if r[3] else r[:4] for r in actual] == [
        (n, *case[1:]) for n, case in rows
    ]
    assert {row[4] for row in actual} == {"allow", "block"}


def test_url_features_match_expected_values(spark):
    rows = [
        (1, "x://a-b.c.de/12/f.js?p=1&q#r&s"),
        (2, "x://e.de/"),
        (3, "aabc"),
        (4, None),
    ]
    first, _, letters_only, _ = sorted(url_features(pages(spark, rows)).collect())
    assert (first.length, first.host_depth, first.host_hyphens, first.path_depth) == (
        30,
        3,
        1,
        2,
    )
    assert (first.digit_ratio, first.parameters, first.query_length) == (0.1, 2, 5)
    assert (first.top_level_share, first.domain_share, first.extension_share) == (
        0.5,
        0.25,
        0.25,
    )
    assert letters_only.entropy == pytest.approx(1.5)


def test_tree_model_classifies_unlabelled_urls_by_lexical_features(spark):
    def make_url(n):
        if n % 3:
            return f"https://{generate_text(n, 1)}.test/{generate_text(n, n % 4).replace(' ', '/')}"
        return f"http://{generate_text(n, 1)}{n**3}.test/{n * 7919}" + "?a=1&b=2" * (
            n % 2
        )

    labels_df = spark.createDataFrame(
        [(n, n % 3 == 0) for n in range(200)], ["page_id", "blocked"]
    )
    predictions_df = classify_urls(
        pages(spark, [(n, make_url(n)) for n in range(300)]), labels=labels_df
    )
    held_out = rows_of(predictions_df.filter("page_id >= 200"), "page_id", "verdict")
    assert sum((verdict == "block") == (n % 3 == 0) for n, verdict in held_out) >= 98


def test_allows_urls_without_training_examples_of_both_classes(spark):
    predictions_df = classify_urls(pages(spark, [(1, "http://a.test/")]))
    assert rows_of(predictions_df) == [(1, "a.test", "/", None, "allow", None)]
    assert rows_of(classify_urls(pages(spark, []), URL_RULES)) == []
