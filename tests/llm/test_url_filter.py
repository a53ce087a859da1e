from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.url_filter import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.helpers import values
from tests.llm import corpus


def make_pages(spark, urls: list[str | None]):
    """Build a pages DataFrame from synthetic URLs."""
    return corpus.make_df(
        spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string()
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://me@WWW.Site.test.:443/a//b/./?z=1&utm_source=x&a=2#top": "site.test/a/b?a=2&z=1",
        "http://site.test:80/A/?ref=x": "site.test/A",
        "http://site.test:8080?refs=1": "site.test:8080?refs=1",
        "http://site.test/#a?b=1": "site.test",
        "site.test/a": None,
        "file:///a": None,
        None: None,
    }
    canonical_df = make_pages(spark, list(expected)).select(
        "url", canonical_url(F.col("url"))
    )
    assert dict(values(canonical_df, "*")) == expected


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "site.test", "/en/1"),
        UrlRule("allow", "a.site.test", "/en"),
    ]
    expected = {
        "http://WWW.Site.test/en/12?x#y": (
            "www.site.test",
            "/en/12",
            "site.test/en/1",
            "block",
        ),
        "http://a.site.test/en/1": ("a.site.test", "/en/1", "site.test/en/1", "block"),
        "http://mysite.test/en/1": ("mysite.test", "/en/1", "test/", "allow"),
        "http://site.test/EN/1": ("site.test", "/EN/1", "test/", "allow"),
        "http://site.test?next=/en/1": ("site.test", "", None, "allow"),
        "https://bad.example/x/#a": ("bad.example", "/x/", None, "block"),
        "a://É.example/b://c\n": ("É.example", "/b://c\n", None, "allow"),
        "bad.example/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages(
        spark, ["http://bad.example/x", "http://site.test/EN/1", "", None] * 2
    )
    classified_df = classify_urls(
        make_pages(spark, list(expected)), blocklist_df, rules
    )
    assert values(classified_df, "host", "path", "rule", "verdict", by="page_id") == [
        *expected.values()
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(30_000).select("id", F.col("id").cast("string").alias("name"))
    bloom_filter = build_bloom_filter(keys_df.filter("id < 10000").select("name"))
    candidate_ids = values(
        probe_bloom_filter(keys_df, F.col("name"), bloom_filter).filter("is_possible"),
        "id",
    )
    assert set(range(10_000)) <= set(candidate_ids) and len(candidate_ids) < 10_100


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_verdicts_are_exact_regardless_of_bloom_filter_saturation(
    spark, max_filter_bytes
):
    urls = [f"http://site.example/{i}" for i in range(3000)]
    classified_df = classify_urls(
        make_pages(spark, urls), make_pages(spark, urls[::3]), [], 16, max_filter_bytes
    )
    assert (
        values(classified_df, "verdict", by="page_id")
        == ["block", "allow", "allow"] * 1000
    )


def test_handles_duplicate_rows_null_ids_long_urls_and_colliding_columns(spark):
    long_url = "http://site.example/" + "a" * 1_000_000
    rows = [
        (None, long_url + "1"),
        (1, long_url + "2"),
        *[(2, "http://hot.example/")] * 500,
    ]
    pages_df = corpus.make_df(spark, rows, page_id=pa.int64(), url=pa.string())
    blocklist_df = make_pages(spark, [long_url + "1", "https://hot.example"])
    classified_df = classify_urls(
        corpus.with_colliding_columns(pages_df, "verdict", "host", "is_possible"),
        blocklist_df,
    )
    corpus.assert_colliding_columns_preserved(corpus.collect_records(classified_df))
    assert values(classified_df, "verdict", by="page_id") == [
        "block",
        "allow",
        *["block"] * 500,
    ]


def test_handles_empty_inputs(spark):
    pages_df = make_pages(spark, ["http://site.example/"])
    empty_df = make_pages(spark, [])
    assert values(classify_urls(pages_df, empty_df), "verdict") == ["allow"]
    assert corpus.collect_records(classify_urls(empty_df, pages_df)) == []
