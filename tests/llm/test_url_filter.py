from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from ledgerloom.llm.queries import run_url_verdicts
from ledgerloom.llm.url_filter import apply_url_rules
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora


def judge(spark, urls, rules, **options):
    pages = corpora.with_conflicting_columns(
        literal_table(spark, zip(urls), "url string"), "host", "rule"
    )
    rules = literal_table(spark, rules, "host string, path string, verdict string")
    return corpora.collect_as_dicts(apply_url_rules(pages, rules, **options))


def test_crawl_rules_handle_edge_case_urls(spark, tmp_path):
    cases = {
        "http://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?u=/en/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.example.com/de/a://b": (
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "://org/fr/\U0010ffff\n": ("org", "/fr/\U0010ffff\n", "org/fr/", "allow"),
        "http://a.net./": ("a.net.", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://net/" + "a" * 100_000: ("net", "/" + "a" * 100_000, "net/", "block"),
    }
    pages = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    result = run_url_verdicts(spark, corpora.write_corpus(tmp_path, pages=pages))
    expected = [(page_id, *cases[url]) for page_id, url in pages]
    assert corpora.to_sorted_tuples(result.collect()) == corpora.to_sorted_tuples(
        expected
    )
    assert "Python" not in corpora.get_executed_plan(result)


def test_nested_rules_match_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-", "b", "é"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/.", k=5)))[: rng.randint(0, 6)]

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(3000)]
    rows = judge(spark, urls, [(*rule, verdict) for rule, verdict in rules.items()])
    assert sorted(row["url"] for row in rows) == sorted(urls)
    corpora.assert_conflicting_columns_preserved(rows)
    for row in rows:
        matches = [
            (len(host + path), len(host), host + path, verdict)
            for (host, path), verdict in rules.items()
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matches, default=(0, 0, None, "allow")
        )[2:]


def test_edge_case_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
        ("c.org", "/", None),
        (None, "/", "allow"),
        ("", "", "allow"),
    ]
    rows = judge(
        spark, ["x://a.org", "x://b.org/", "x://c.org/"], rules, default="block"
    )
    expected = [("a.org", "allow"), ("b.org/", "block"), (None, "block")]
    assert corpora.to_sorted_tuples(rows, "rule", "verdict") == expected
    with pytest.raises(PySparkException, match="unknown verdict"):
        judge(spark, ["x://a.org"], [("org", "/", "maybe")])


def test_empty_tables(spark):
    assert judge(spark, [], [("org", "/", "block")]) == []
    assert [row["verdict"] for row in judge(spark, ["x://a.org/"], [])] == ["allow"]


def test_sample_pages_match_reference_sql(spark, small_dir):
    corpora.assert_matches_sql(
        run_url_verdicts(spark, small_dir), "url_verdicts", small_dir
    )
