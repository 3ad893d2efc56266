"""Tests for URL parsing, rule matching, word segmentation and classification. All hosts are fictitious."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfrank.llm import jobs
from shelfrank.llm.kernels.segmentation import segment
from shelfrank.llm.urls import Segmenter, UrlFilter, label_by_words, extract_page_texts
from tests.llm.corpora import with_clashing_columns
from tests.support import frame, rows

EXAMPLES = {
    "http://bestcasino.test/win": (True, "best casino test win"),
    "http://luckycasino.test/": (True, "lucky casino test"),
    "http://cheappills.test/lucky": (True, "cheap pills test lucky"),
    "http://citynews.test/garden": (False, "city news test garden"),
    "http://bestgarden.test/news": (False, "best garden test news"),
    "http://cheapbooks.test/": (False, "cheap books test"),
    "http://city-books.test/2020": (False, "city books test"),
}


def make_pages_df(spark, urls):
    return frame(spark, enumerate(urls), "page_id bigint, url string")


@pytest.fixture(scope="module")
def segmenter(spark):
    html = "<p class='luckywin'>The best city news: win cheap garden books.</p><script>luckywin()</script> Lucky test"
    pages_df = frame(
        spark,
        [("http://rare-coins.test/", html), (None, None)],
        "url string, html string",
    )
    return Segmenter.fit(extract_page_texts(pages_df), listed=["casino", "pills"])


@pytest.fixture(scope="module")
def url_filter(spark, segmenter):
    records = [(url, blocked) for url, (blocked, _) in EXAMPLES.items()]
    records += [records[0], (None, True), ("http://garden.test/", None)]
    return UrlFilter.fit(
        spark.createDataFrame(records, "url string, blocked boolean"), segmenter
    )


@settings(deadline=None)
@given(
    st.text("ab", max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(0.1, 20)),
)
def test_viterbi_finds_minimum_cost_segmentation(text, costs):
    def word_cost(word):
        return costs.get(word, 12 + math.log(26) * len(word))

    def min_cost(suffix):
        return min(
            (
                word_cost(suffix[:i]) + min_cost(suffix[i:])
                for i in range(1, len(suffix) + 1)
            ),
            default=0,
        )

    words = segment(text, costs, 12)
    assert "".join(words) == text and sum(map(word_cost, words)) == pytest.approx(
        min_cost(text)
    )


def test_segments_hosts_into_learned_blocklisted_and_unknown_words(spark, segmenter):
    pages_df = make_pages_df(spark, ["LuckyWin24.test", "rarecoins", "qzvpills", None])
    words = [
        row[1]
        for row in rows(pages_df.select("page_id", segmenter.words(spark, col("url"))))
    ]
    assert words == [["lucky", "win", "test"], ["rare", "coins"], ["qzv", "pills"], []]
    labelled_df = label_by_words(
        make_pages_df(spark, ["http://bestcasino.test/", "http://news.test/casino"]),
        segmenter,
    )
    assert [row[1] for row in rows(labelled_df)] == [True, False]


def test_scores_match_multinomial_naive_bayes_and_generalize_to_unseen_hosts(
    spark, url_filter
):
    word_counts = {True: Counter(), False: Counter()}
    for label, words in EXAMPLES.values():
        word_counts[label].update(words.split())
    vocab_size = len(word_counts[True] | word_counts[False])

    def likelihood(words, label):
        total = word_counts[label].total() + 0.01 * vocab_size
        return math.prod(
            (word_counts[label][word] + 0.01) / total for word in words.split()
        )

    unseen_urls = {
        "http://luckywin.test/": "lucky win test",
        "https://gardenbooks.test/zzz": "garden books test",
    }
    classified_rows = sorted(
        url_filter.judge(make_pages_df(spark, unseen_urls)).collect()
    )
    assert [row.verdict for row in classified_rows] == ["block", "allow"]
    for row in classified_rows:
        block_weight = 4 * likelihood(unseen_urls[row.url], True)
        allow_weight = 5 * likelihood(unseen_urls[row.url], False)
        assert row.block_score == pytest.approx(
            block_weight / (block_weight + allow_weight)
        )


def test_parses_urls_and_applies_longest_matching_rule(spark, url_filter):
    expected = {
        "https://WWW.Example.com/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://luckycasino.com/": ("luckycasino.com", "/", "com/", "allow"),
        "http://luckycasino.com": ("luckycasino.com", "", None, "block"),
        "http://news.com:80/": ("news.com:80", "/", None, "allow"),
        "x://net/fr/\n://com/": ("net", "/fr/\n://com/", "net/fr/", "block"),
        "http://planet/es/": ("planet", "/es/", None, "allow"),
        "http://ÄB.net#/es/": ("Äb.net", "", None, "allow"),
        "http://" + "news" * 5000: ("news" * 5000, "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_rows = url_filter.judge(
        make_pages_df(spark, expected), jobs.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, url_filter):
    pages_df = with_clashing_columns(
        make_pages_df(spark, ["http://casino.test/"] * 2), "fitting", "host"
    )
    assert (
        rows(url_filter.judge(pages_df).select("fitting", "host", "verdict"))
        == [("own", "casino.test", "block")] * 2
    )
    empty_df = frame(spark, [], "url string, html string")
    segmenter = Segmenter.fit(extract_page_texts(empty_df))
    untrained_filter = UrlFilter.fit(label_by_words(empty_df, segmenter), segmenter)
    assert untrained_filter.judge(empty_df).count() == 0
    assert rows(untrained_filter.judge(pages_df).select("verdict")) == [("allow",)] * 2


def test_report_blocks_only_unwanted_hosts_when_no_rule_matches(spark, sample_dir):
    unmatched_rows = (
        jobs.url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    )
    blocked_keywords = ("casino", "pills", "bets", "adult", "spam", "ads-")
    outcomes = {
        (any(word in row.host for word in blocked_keywords), row.verdict)
        for row in unmatched_rows
    }
    assert outcomes == {(True, "block"), (False, "allow")}
