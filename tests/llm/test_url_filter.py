"""Tests for URL canonicalization, site rules and the Bloom prefilter, which must never change a verdict."""

import pytest
from pyspark.sql.functions import col, count_if, format_string, lit

from jobtally.llm.url_filter import (
    SiteRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.building import make_df, values
from tests.llm.corpora import get_physical_plan


def make_pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://me@WWW.Shop.Test.:80/a/./b/../c%20d//index.html?z=1&utm_source=x&&a=2#top": "shop.test/a/c d?a=2&z=1",
        "https://shop.test:443/": "shop.test",
        "https://shop.test:8080/A+b/%zz?": "shop.test:8080/A+b/%zz",
        "https://www.www.test/../../x#y?z": "www.test/x",
        "shop.test/a": None,
        None: None,
    }
    assert values(
        make_pages(spark, cases).select("page_id", canonical_url(col("url")))
    ) == list(enumerate(cases.values()))


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        SiteRule("block", "test"),
        SiteRule("allow", "a.test", "/en/"),
        SiteRule("allow", "test"),
    ]
    long_path = "/x" * 100_000
    cases = {
        "http://M.A.test/en/1?q#f": ("m.a.test", "/en/1", "a.test/en/", "allow"),
        "http://aa.test/en/": ("aa.test", "/en/", "test/", "block"),
        "http://a.test/EN/": ("a.test", "/EN/", "test/", "block"),
        "http://a.test?/en/": ("a.test", "", None, "allow"),
        "x://É.example/bad/?u=y://z": ("É.example", "/bad/", None, "block"),
        f"http://b.example{long_path}": ("b.example", long_path, None, "allow"),
        "a.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = make_pages(
        spark,
        [
            "http://m.a.test/en/1?q",
            *["https://É.example/bad?u=y://z"] * 2,
            None,
            "",
            "a.test/en/",
        ],
    )
    pages = make_pages(spark, cases).withColumns(
        {name: lit(name) for name in ("host", "verdict", "entry", "block")}
    )
    classified = classify_urls(pages.union(pages), blocklist, rules)
    expected = sorted(
        [(page_id, *case, "entry") for page_id, case in enumerate(cases.values())] * 2
    )
    assert (
        values(classified, "page_id", "host", "path", "rule", "verdict", "entry")
        == expected
    )
    assert "Python" not in get_physical_plan(classified)


def test_saturated_bloom_filter_still_gives_exact_verdicts(spark):
    urls = spark.range(6_000).select(
        "id", format_string("http://hot.example/%d", "id").alias("url")
    )
    classified = classify_urls(urls, urls.filter("id % 3 = 0"), max_blocks=1)
    assert values(classified.filter("verdict = 'block'"), "id") == [
        (url_id,) for url_id in range(0, 6_000, 3)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000)
    hits = probe_bloom_filter(
        keys, "id", build_bloom_filter(keys.filter("id < 3200"), 100), 100, "hit"
    ).filter("hit")
    true_positives, false_positives = hits.agg(
        count_if(col("id") < 3_200), count_if(col("id") >= 3_200)
    ).first()
    assert true_positives == 3_200 and false_positives < 300


def test_handles_empty_inputs(spark):
    non_empty_df = make_pages(spark, ["http://a.example/"])
    empty_df = make_pages(spark, [])
    assert classify_urls(empty_df, non_empty_df).collect() == []
    assert values(classify_urls(non_empty_df, empty_df), "verdict") == [("allow",)]


def test_site_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        SiteRule("deny", "test")
