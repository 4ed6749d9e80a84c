import random

import pytest

from nightrate.llm.url_filter import UrlRule, classify_urls, train_url_classifier
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/es/1"),
]


def synthetic_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Blocked URLs contain a spam keyword in the host or path."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        host, page = ("".join(rng.choices("bdfgklmnprst", k=6)) for _ in range(2))
        kind = rng.randrange(4)
        urls.append(
            (
                f"https://{host}{'-casino' * (kind == 0)}.test/{page}{'/cheap-pills' * (kind == 1)}",
                kind < 2,
            )
        )
    return urls


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*synthetic_urls(1, 400), (None, False), ("https://unlabelled.test/", None)]
    return train_url_classifier(documents(spark, rows, "url string, blocked boolean"))


def test_classifies_held_out_urls_by_host_and_path_without_python_udfs(
    spark, classifier
):
    classified_df = classify_urls(
        documents(spark, synthetic_urls(2, 300), "url string, blocked boolean"),
        classifier,
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 297
    )
    assert_no_python_udfs(classified_df)


def test_parses_urls_and_applies_longest_matching_rule(spark, classifier):
    expected = {
        "HTTP://WWW.Example.ORG/es/X?q=/de/#top": (
            "www.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "https://a.example.org/es/12": (
            "a.example.org",
            "/es/12",
            "a.example.org/es/1",
            "allow",
        ),
        "https://big-casinoexample.org/es/": (
            "big-casinoexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        "https://org/": ("org", "/", "org/", "allow"),
        "https://example.org?x=http://b/": ("example.org", "", None, "allow"),
        "https://É.org:80/a\nb://c": ("É.org:80", "/a\nb://c", None, "allow"),
        f"https://x.test/{'z' * 200_000}/cheap-pills": (
            "x.test",
            f"/{'z' * 200_000}/cheap-pills",
            None,
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = with_conflicting_columns(
        documents(spark, [(url,) for url in expected] * 2, "url string"), "host", "rule"
    )
    rows = classify_urls(urls_df, classifier, RULES).collect()
    assert len(rows) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url] for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input_trains_neutral_model_and_returns_no_rows(spark):
    neutral_model = train_url_classifier(
        documents(spark, [], "url string, blocked boolean"), steps=1
    )
    (row,) = classify_urls(
        documents(spark, [("https://a.test/",)], "url string"), neutral_model
    ).collect()
    assert (row.block_probability, row.verdict) == (0.5, "allow")
    assert (
        classify_urls(
            documents(spark, [], "url string"), neutral_model, RULES
        ).collect()
        == []
    )
