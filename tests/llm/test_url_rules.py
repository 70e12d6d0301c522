"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

from fnmatch import fnmatchcase
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocktake.llm import frames
from stocktake.llm.queries import SITE_RULES, URL_VERDICTS_SQL, classify_page_urls
from stocktake.llm.url_rules import (
    RULE_SCHEMA,
    host_and_path,
    index_rules,
    classify_urls,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, assert_same_rows, table

PAGE_SCHEMA = "page_id long, url string"

CASES = {
    "http://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://É\n.NET/\n#://org/fr/": ("É\n.net", "/\n", "net/", "block"),
    "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
    "http://example-com/de/": ("example-com", "/de/", None, "allow"),
    "://org/fr/" + "a/" * 50_000: ("org", "/fr/" + "a/" * 50_000, "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_classification_matches_hand_computed_cases(spark):
    pages = with_conflicting_columns(table(spark, PAGE_SCHEMA, [*enumerate(CASES)] * 2))
    rules = table(
        spark, RULE_SCHEMA, [*SITE_RULES * 2, (None, "/", "block"), ("com", "/", None)]
    )
    assert_rows(
        classify_urls(pages, rules),
        [(i, *expected) for i, expected in enumerate(CASES.values())],
    )
    assert classify_urls(pages.limit(0), rules).isEmpty()
    assert_rows(
        classify_urls(pages, rules.limit(0), "block").select("verdict").distinct(),
        [("block",)],
    )


@pytest.mark.parametrize("broadcast_bytes", [10**9, 0])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(9)

    def random_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    urls = [
        (random_string("aab.-", 6), "/" + random_string("aab/+(", 6))
        for _ in range(600)
    ]
    rules = [
        (
            random_string("aab.*", 4),
            rng.choice(["", "/", "/" + random_string("ab/+(*", 4)]),
            verdict,
        )
        for verdict in ["allow", "block"] * 40
    ]

    def reference_classify(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]

    pages = table(
        spark, PAGE_SCHEMA, [(i, f"http://{h}{p}") for i, (h, p) in enumerate(urls)]
    )
    result_df = classify_urls(pages, table(spark, RULE_SCHEMA, rules))
    assert_rows(
        result_df, [(i, *reference_classify(*url)) for i, url in enumerate(urls)]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = ["http://shop.test/en/", "http://news.test/en/", "http://news.test/ads/"]
    rules = [
        ("shop.test", "/en/"),
        ("news.test", "/ads/"),
        ("news.test", "/ads"),
        ("*shop*", ""),
    ]
    index = index_rules(
        table(spark, RULE_SCHEMA, [(*rule, "block") for rule in rules]),
        table(spark, PAGE_SCHEMA, enumerate(urls)).select(*host_and_path("url")),
    )
    assert_rows(
        index.select("rule", "token"),
        zip(map("".join, rules), ["shop", "ads", "news", ""]),
    )


def test_sample_results_match_duckdb_reference(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{sample_folder}/pages.parquet"))
        expected = pa.table(connection.sql(URL_VERDICTS_SQL))
    assert_same_rows(classify_page_urls(spark, sample_folder).toArrow(), expected)
