"""Test URL filtering rules and learned templates on synthetic URLs."""

from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns, random_words
from tests.sessions import as_if_large
from viewrank.llm.queries import URL_RULES
from viewrank.llm.urls import UrlRule, filter_urls, learn_templates

PAGES_SCHEMA = "page_id long, url string, junk boolean"


@pytest.fixture(scope="module")
def no_templates(spark):
    return learn_templates(make_df_with_conflicting_columns(spark, [], PAGES_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, no_templates):
    cases = {
        "https://M.Example.ORG/es/a?x=/": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/2": ("example.org", "/ES/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "ftp://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df_with_conflicting_columns(
        spark, [(None, url, None) for url in cases] * 2, PAGES_SCHEMA
    )
    actual_df = filter_urls(pages_df, no_templates, URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(actual_df, [*cases.values()] * 2)


def test_first_rule_takes_precedence_when_lengths_tie(spark, no_templates):
    rules = [UrlRule("block", "net", "/ab"), UrlRule("allow", "x.net", "/")]
    pages_df = make_df_with_conflicting_columns(
        spark, [(1, "http://x.net/ab", None)], PAGES_SCHEMA
    )
    assert filter_urls(pages_df, no_templates, rules).first().rule == "net/ab"
    assert filter_urls(pages_df.limit(0), no_templates, rules).isEmpty()


def test_templates_aggregate_labels_and_classify_unlabelled_pages(spark):
    names = random_words(Random(1), 30, "ghijklmnopqrstuvwxyz")
    labelled = [(f"http://a.net/news/{n}/story.html", False) for n in range(60)]
    labelled += [(f"http://a.net/sport/{n}/story.html", False) for n in range(5)]
    labelled += [(f"http://a.net/tag/{name}/feed", True) for name in names]
    labelled += [(f"http://b.net/tag/{name}/feed", False) for name in names]
    labelled += [(f"http://spam.org/{name}", True) for name in names]
    labelled += [("http://once.net/x", True), (None, True), (None, False)]
    expected = {
        "http://a.net/news/777/story.html": ("/*/*/story.html", "allow"),
        "http://a.net/sport/3fa85f64-5717-4562/story.html": (
            "/*/*/story.html",
            "allow",
        ),
        "http://a.net/tag/unlabelled/feed": ("/tag/*/feed", "block"),
        "http://b.net/tag/unlabelled/feed": ("/tag/*/feed", "allow"),
        "http://spam.org/allowed-by-rule": ("/*", "allow"),
        "http://once.net/y": ("/*", "allow"),
        "http://deep.net" + "/a" * 20_000: ("/*" * 20_000, "allow"),
    }
    rows = [(0, *row) for row in labelled] + [
        (n, url, None) for n, url in enumerate(expected, 1)
    ]
    pages_df = make_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA)
    with as_if_large(spark):
        classified = filter_urls(
            pages_df, learn_templates(pages_df), URL_RULES
        ).collect()
    assert len(classified) == len(rows)
    actual = sorted(
        (row.page_id, row.template, row.verdict) for row in classified if row.page_id
    )
    assert [row[1:] for row in actual] == list(expected.values())
