from collections import Counter
from itertools import product

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from feedwright import SpecError
from feedwright.llm import jobs
from feedwright.llm.expected import URL_VERDICTS_SQL
from feedwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    contains_any_word,
)
from feedwright.llm.url_templates import TreeSettings, path_shape
from tests.llm.corpus import collect_row_counts, pages, with_conflicting_columns

# All URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://planet/",
    "https://A.Example.NET/en/x?y#z",
    "http://notexample.net/en/",
    "http://example.net/EN/",
    "http://example.com/de",
    "http://a.org:80/fr/",
    "ftp://É.example.com/de/\n?://org/fr/",
    "http://a.org#/fr/",
    "http://a.org/fr/" + "long/" * 20_000,
]
NAMES = ["".join(letters) for letters in product("ghijk", repeat=3)]


def run_reference_sql(table) -> Counter:
    return Counter(
        duckdb.connect().register("pages", table).sql(URL_VERDICTS_SQL).fetchall()
    )


def collect_verdicts(df) -> Counter:
    assert set(collect_row_counts(df.select("verdict"))) <= {(ALLOW,), (BLOCK,)}
    return collect_row_counts(
        df.select(
            "page_id",
            "host",
            "path",
            "rule",
            when(col("rule").isNotNull(), col("verdict")),
        )
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Classify (URL, optional spam label) pairs from two hosts and return the rows keyed by host and path."""
    labelled = [
        *((f"a.test/user/{name}/links", True) for name in NAMES[:30]),
        *((f"a.test/user/{name}/about", False) for name in NAMES[:30]),
        *((f"a.test/user/newcomer/{page}", None) for page in ("links", "about")),
        *(
            (f"a.test/{section}/{number}", True)
            for section in ("deals", "offers")
            for number in range(5)
        ),
        *(
            (f"a.test/{section}/{number}.html", False)
            for section in ("news", "sport")
            for number in range(20)
        ),
        *((f"a.test/unseen/{number}", None) for number in range(20)),
        ("a.test/once", True),
        *((f"b.test/deals/{number}", number % 2 == 0) for number in range(40)),
        ("b.test/user/newcomer/links", None),
    ]
    rows = [
        (page_id, f"http://{url}", label)
        for page_id, (url, label) in enumerate(labelled)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    rules = [
        UrlRule(ALLOW, "a.test", "/deals/4"),
        UrlRule(ALLOW, "b.test", "/deals/"),
        UrlRule(BLOCK, "test", "/deals/39"),
    ]
    return {
        row.host + row.path: row
        for row in classify_urls(pages_df, rules, col("spam")).collect()
    }


def test_wildcard_templates_classify_unlabelled_urls(judged):
    links = judged["a.test/user/newcomer/links"]
    about = judged["a.test/user/newcomer/about"]
    assert (links.template, links.purity, links.verdict) == (
        "a.test/user/*/links",
        32 / 34,
        BLOCK,
    )
    assert (about.template, about.verdict) == ("a.test/user/*/about", ALLOW)
    assert judged["b.test/user/newcomer/links"].verdict == ALLOW


def test_similar_branches_merge_and_combine_label_counts(judged):
    assert judged["a.test/deals/1"].template == judged["a.test/offers/2"].template
    assert (judged["a.test/deals/1"].purity, judged["a.test/deals/1"].verdict) == (
        12 / 14,
        BLOCK,
    )
    assert (
        judged["a.test/news/1.html"].template == judged["a.test/sport/2.html"].template
    )
    assert judged["a.test/news/1.html"].verdict == ALLOW


def test_allows_urls_with_sparse_mixed_or_missing_labels(judged):
    assert [
        judged[url].verdict
        for url in ("a.test/once", "b.test/deals/2", "a.test/unseen/1")
    ] == [ALLOW] * 3
    assert judged["a.test/unseen/1"].template == "a.test/unseen/{n}"


def test_sparse_branches_are_blocked_only_on_all_spam_hosts(spark):
    cases = [
        *(
            (f"spam.test/{section}/{number}", True, BLOCK)
            for section in ("en", "fr")
            for number in range(2)
        ),
        ("tiny.test/only", True, BLOCK),
        *((f"mostly.test/bets/{number}", True, BLOCK) for number in range(50)),
        ("mostly.test/about", False, ALLOW),
        *((f"unknown.test/news/{number}", None, ALLOW) for number in range(10)),
        ("unknown.test/once", True, ALLOW),
    ]
    rows = [
        (page_id, f"http://{url}", label)
        for page_id, (url, label, _) in enumerate(cases)
    ]
    result_df = classify_urls(
        spark.createDataFrame(rows, "page_id long, url string, spam boolean"),
        [],
        col("spam"),
    )
    assert {row.host + row.path: row.verdict for row in result_df.collect()} == {
        url: expected for url, _, expected in cases
    }


def test_rule_overrides_template_and_block_wins_ties(judged):
    assert (judged["a.test/deals/4"].rule, judged["a.test/deals/4"].verdict) == (
        "a.test/deals/4",
        ALLOW,
    )
    assert (judged["b.test/deals/39"].rule, judged["b.test/deals/39"].verdict) == (
        "test/deals/39",
        BLOCK,
    )


def test_same_grade_branches_are_not_merged_if_significantly_different(spark):
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id",
        "format_string('http://h/%s/%d', if(id < 2000, 'x', 'y'), id) AS url",
    )
    is_bad = col("page_id") % 100 < when(col("page_id") < 2000, 86).otherwise(64)
    verdicts = collect_row_counts(
        classify_urls(pages_df, [], is_bad).select("template", "verdict")
    )
    assert verdicts == {("h/x/{n}", BLOCK): 2000, ("h/y/{n}", ALLOW): 2000}


@pytest.mark.parametrize("depth", [6, 2000])
def test_distinguishes_branches_at_any_depth(spark, depth):
    prefix = "h" + "/level" * depth
    urls = [
        f"http://{prefix}/{section}/{number}"
        for section in ("casino", "news")
        for number in range(20)
    ]
    result_df = classify_urls(
        pages(spark, enumerate([*urls, "http://h/level"])),
        [],
        contains_any_word(col("url"), ["casino"]),
    )
    expected = {
        (prefix + "/casino/{n}", BLOCK): 20,
        (prefix + "/news/{n}", ALLOW): 20,
        ("h/level", ALLOW): 1,
    }
    assert collect_row_counts(result_df.select("template", "verdict")) == expected


@pytest.mark.parametrize(
    "path, shape",
    [
        ("", "h"),
        ("//a/12/p3.html/", "h/a/{n}/p{n}.html"),
        ("/123e4567-e89b-12d3-a456-426614174000/0af3c9d2e1b47a88", "h/{id}/{id}"),
        ("/a/b/c/d/e", "h/a/b/c/**"),
    ],
)
def test_numbers_and_identifiers_are_masked(spark, path, shape):
    assert (
        spark.range(1)
        .select(path_shape(lit("h"), lit(path), TreeSettings(max_depth=3)))
        .first()[0]
        == shape
    )


def test_contains_any_word_matches_whole_words_only(spark):
    pages_df = pages(
        spark, enumerate(["http://Free-Bets.test/", "http://alphabets.test/", None])
    )
    assert [
        row[0]
        for row in pages_df.select(contains_any_word(col("url"), ["bets"])).collect()
    ] == [True, False, None]


def test_template_is_blocked_only_when_keyword_matches_are_frequent(spark):
    news_urls = [
        f"http://h/news/{name}-{'bets' if i % 10 == 0 else 'story'}"
        for i, name in enumerate(NAMES)
    ]
    promo_urls = [
        f"http://h/promo/{name}-{'story' if i % 10 == 0 else 'bets'}"
        for i, name in enumerate(NAMES)
    ]
    result_df = classify_urls(
        pages(spark, enumerate(news_urls + promo_urls)),
        [],
        contains_any_word(col("url"), ["bets"]),
    )
    assert set(collect_row_counts(result_df.select("template", "verdict"))) == {
        ("h/news/*", ALLOW),
        ("h/promo/*", BLOCK),
    }


def test_edge_case_verdicts_match_reference_sql(spark):
    pages_df = pages(
        spark,
        [*enumerate(EDGE_CASE_URLS), (4, "http://NET/"), (None, "http://org/fr/")],
    )
    result_df = classify_urls(
        with_conflicting_columns(pages_df),
        jobs.URL_RULES,
        lit(None),
        TreeSettings(max_depth=1),
    )
    assert collect_verdicts(result_df) == run_reference_sql(pages_df.toArrow())


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), jobs.URL_RULES, lit(None)).collect() == []


def test_rejects_rule_with_invalid_verdict():
    with pytest.raises(SpecError):
        UrlRule("deny", "test")


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_verdicts(
        jobs.filter_page_urls(spark, sample_dir)
    ) == run_reference_sql(pq.read_table(f"{sample_dir}/pages.parquet"))
