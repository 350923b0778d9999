"""Tests for URL filtering against manually derived verdicts for synthetic URLs."""

import pytest

from duebook.llm.queries import url_verdicts
from duebook.llm.recipe import SITE_RULES
from duebook.llm.url_filter import Rule, Vocabulary, classify_urls, filter_allowed_urls
from tests.comparison import assert_same_rows
from tests.llm.corpora import table, with_clashing_columns


def make_pages(spark, *urls):
    return with_clashing_columns(
        table(spark, "page_id url", [(None, url) for url in urls])
    )


@pytest.mark.parametrize(
    ("url", "blocked"),
    [
        ("http://CASINO24.test/", True),
        ("http://a.test/?q=%70orn", True),
        ("http://free-bets.test/", True),
        ("http://a.test/free/cheap/win", True),
        ("http://a.test/" + "x/" * 200_000 + "viagra", True),
        ("http://a.test/specialist/essex/alphabets", False),
        ("http://adult.test/adult-education/adult", False),
        ("http://a.test/free/cheap", False),
        (None, False),
    ],
    ids=range(9),
)
def test_blocks_on_one_strict_term_or_enough_distinct_soft_terms(url, blocked):
    assert Vocabulary().judge(url)["block"] == blocked


def test_longest_matching_rule_takes_precedence_over_vocabulary(spark):
    expected = {
        "http://M.Example.ORG/en/12?/b": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#casino": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.com/fr/\nx": ("casino.com", "/fr/\nx", "com/fr/", "allow"),
        "http://casino.com/FR/": ("casino.com", "/FR/", None, "block"),
        "x://É.org?u=http://com/de/": ("É.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(make_pages(spark, *expected, *expected), SITE_RULES)
    result = classified_df.select("host", "path", "rule", "verdict").collect()
    assert_same_rows(result, [*expected.values()] * 2)


def test_production_config_blocks_ad_tracking_and_adult_sites(spark, tmp_path):
    # All of these URLs are synthetic test data.
    expected = {
        "http://m.ads-track.test/en/1": "block",
        "http://pixel.adverts.test/": "block",
        "http://adserver.test/": "block",
        "http://tracker.test/click/beacon": "block",
        "http://adult-x.test/en/1": "block",
        "http://uncensored-erotica.test/": "block",
        "http://free-bets.test/": "block",
        "http://school.test/adult-education?utm_source=feed": "allow",
        "http://parcels.test/track?tracking=1&ref=x": "allow",
        "http://tools.test/free/win-x64": "allow",
        "http://paper.test/classified-ads?page=2&ref=x": "allow",
    }
    pages = table(spark, "page_id url", list(enumerate(expected)))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result = url_verdicts(spark, str(tmp_path)).select("page_id", "verdict").collect()
    assert_same_rows(result, list(enumerate(expected.values())))


def test_filter_preserves_columns_and_blocks_on_conflicting_rules(spark):
    rules = [Rule("allow", "a.test"), Rule("block", "a.test")]
    pages = make_pages(spark, "http://a.test/", "http://casino.test/")
    allowed_df = filter_allowed_urls(pages, rules, Vocabulary(strict=(), soft={}))
    assert allowed_df.collect() == pages.where("url LIKE '%casino%'").collect()
    assert classify_urls(make_pages(spark)).isEmpty()
    with pytest.raises(ValueError, match="not deny"):
        classify_urls(pages, [Rule("deny", "a.test")])
