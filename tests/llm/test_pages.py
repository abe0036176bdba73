"""Tests for main text extraction on synthetic HTML, and for URL filtering against brute force."""

import html
import random
import re
from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from starlens.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    fit_token_weights,
    extract_main_text,
)
from starlens.llm.prefix_join import join_prefixes
from starlens.llm.queries import URL_RULES, page_texts, read_table, url_verdicts
from starlens.llm.queries_sql import URL_VERDICTS_SQL
from starlens.llm.url_filter import drop_blocked, classify_urls, build_rule_table
from starlens.session import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, sql_rows

FIRST, SECOND, CHATTER = (
    " ".join(generate_text(seed, 40).split()) for seed in range(3)
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\n{SECOND}\nEnd."
COMMENTS = f"<div id='userComments'>{f'<p>{CHATTER}' * 9}</div>"
BODY_WITH_ADS = BODY.replace("</p>", "</p><div class=ad>Buy now</div>")
MENU = "<ul>" + "<li><a href='/'>Some page</a></li>" * 6 + "</ul>"
UNSPACED_TEXT = "这是一段没有空格的文字。" * 20

PAGES = {
    None: "",
    "": "",
    "<nav>Home</nav><script>let p = '<p>no</p>'</script><!-- <p>no</p> -->": "",
    "just  words": "just words",
    "<p>caf&eacute; &amp;lt;\n\t<b>bo</b>ld&#33;<br>next<p>open": "café &lt; bold!\nnext\nopen",
    f"<header><h1>Site</h1></header><article>{BODY}</article><footer>{CHATTER}": ARTICLE,
    f"<div><p>{CHATTER}</p></div><article>{BODY}</article><div><p>{CHATTER}</p></div>": ARTICLE,
    f"<div>{MENU}</div><div>{BODY}</div><div>All rights reserved</div>": ARTICLE,
    f"<div class='has-sidebar'>{BODY}</div>{COMMENTS}": ARTICLE,
    f"<main>{BODY_WITH_ADS}<form>Sign up</form></main>": ARTICLE,
    f"<form>{MENU}<div>{BODY}</div></form>": ARTICLE,
    f"<article>{BODY}<article class=comment>Nice!</article></article><aside><article>x": ARTICLE,
    "<article><header><h2>A</h2></header><ul><li>b<li>c</ul><table><tr><td>d<td>e": "A\nb\nc\nd\ne",
    "<div>" * 3000 + "<p>word</p>" * 20_000: "\n".join(["word"] * 20_000),
    "<div class=nav>" * 20_000 + BODY: ARTICLE,
    f"<div><p>{UNSPACED_TEXT}</p></div><div>{MENU}</div><div><p>All rights are reserved": UNSPACED_TEXT,
    "<p>one <![stray]>two<![ ]> <?php ?></ >three<!--> 4 < 5": "one two three 4 < 5",
    f"<p>far &#{'9' * 5000}; out &#{'0' * 5000}65;": "far \ufffd out A",
    "<P title='a > b'>one<SCRIPT>if (a<b) '</p>'</SCRIPT > two<script src='x'/>": "one two",
    "<p>cut off" + "<a " * 100_000: "cut off",
    "<p>cut off" + "<!--" * 100_000: "cut off",
}


def make_pages_df(spark, pages):
    df = create_local_df(spark, [(page,) for page in pages], "html string").coalesce(2)
    return df.selectExpr("*", "'other' AS truth", "'other' AS text")


def extract_marked_text(page: str) -> str:
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("</?b>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for size in range(60):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(
            sum(scores[a:b]) for a in range(size + 1) for b in range(a, size + 1)
        )
        assert (
            sum(scores[position] for position in find_max_subarray(scores)) == max_sum
        )
    assert find_max_subarray([2, -9, 2]) == range(1)


def test_extracts_main_text_from_varied_layouts(spark, sample):
    pages_df = make_pages_df(spark, [*PAGES, *PAGES])
    for train_df in (pages_df, read_table(spark, sample, "pages")):
        actual = pages_df.select(
            "html", extract_main_text("html", fit_token_weights(train_df))
        ).collect()
        assert len(actual) == 2 * len(PAGES) and dict(actual) == PAGES


def test_extracts_exact_article_text_from_sample(spark, sample):
    pages = read_table(spark, sample, "pages").collect()
    expected = [
        (n, url, text := extract_marked_text(page), len(text)) for n, url, page in pages
    ]
    assert_rows_equal(page_texts(spark, sample), expected)


def test_fitted_weights_extract_articles_without_semantic_tags(spark, sample):
    def mask_layout_tags(page: str) -> str:
        return re.sub(r"(</?)(?:article|nav|footer|div)\b[^>]*", r"\1section", page)

    pages = read_table(spark, sample, "pages").collect()
    rows = [
        (mask_layout_tags(page.html), extract_marked_text(page.html)) for page in pages
    ]
    train_df, test_df = (
        create_local_df(spark, split, "html string, text string")
        for split in (rows[:100], rows[100:])
    )

    def exact_match_rate(weights: TokenWeights) -> float:
        return (
            test_df.filter(extract_main_text("html", weights) == col("text")).count()
            / test_df.count()
        )

    assert (
        exact_match_rate(fit_token_weights(train_df, label="text"))
        > 0.98
        > exact_match_rate(TokenWeights())
    )


def test_training_sample_uses_only_labelled_pages_even_when_rare(spark):
    def fit_weights(rows, max_pages: int) -> TokenWeights:
        pages_df = create_local_df(spark, rows, "html string, text string").coalesce(2)
        return fit_token_weights(pages_df, "text", max_pages)

    labelled = [(f"<div>{n}</div>{BODY}", ARTICLE) for n in range(4)]
    labelled += [
        (f"{n}<{tag}>{BODY}", None)
        for n in range(4)
        for tag in ("article", "MAIN id=x")
    ]
    layouts = (
        "<p>{}",
        "<article>{}</article><article>x",
        "<!-- <main> -->{}",
        "<nav><article>{}",
    )
    unlabelled = [(layout.format(n), None) for n in range(500) for layout in layouts]
    for max_pages in (5, 20):
        weights = fit_weights(unlabelled + labelled, max_pages)
        n_pages = min(max_pages, len(labelled))
        assert weights.counts.get((True, "unmarked", "h1")) == (n_pages, n_pages)
        assert weights == fit_weights(labelled, max_pages)


def test_url_classification_matches_sql_on_sample_and_edge_cases(spark, sample):
    expected = sql_rows(URL_VERDICTS_SQL, pages=read_table(spark, sample, "pages"))
    assert_rows_equal(url_verdicts(spark, sample), expected)
    urls = """a.net/x :// http://NET/ http://a.net http://a.net?q=/ http://internet/
        http://a.net:80/ HTTP://WWW.Example.NET/en/x#y http://example.net/EN/ http://É.net/é
        http://myexample.net/en/ http://example.com/de http://a.org/?u=http://b.net/ x://org/fr/
        http://a..net// http://net./"""
    urls = [None, "", "x://a.net/" + "y" * 10**6, *urls.split()]
    rows = [(n % 3 or None, url) for n, url in enumerate(urls)]
    pages_df = create_local_df(spark, rows * 2, "page_id long, url string")
    conflicting_df = pages_df.selectExpr("*", "1 AS host", "2 AS key", "3 AS verdict")
    classified_df = classify_urls(
        conflicting_df, build_rule_table(spark, URL_RULES)
    ).drop("url")
    assert_rows_equal(classified_df, sql_rows(URL_VERDICTS_SQL, pages=pages_df))


def test_drops_blocked_pages_and_preserves_columns(spark):
    allowed = [
        (1, "http://example.net/en/a", "x"),
        (None, None, "y"),
        (2, "http://a.edu/", None),
    ]
    blocked = [(1, "http://example.net/de/a", "z"), (None, "http://b.net/", "z")]
    pages_df = create_local_df(
        spark, (allowed + blocked) * 2, "page_id long, url string, verdict string"
    )
    assert_rows_equal(
        drop_blocked(pages_df, build_rule_table(spark, URL_RULES)), allowed * 2
    )


def test_nested_url_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/😀", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = [
        generate_host_path() if n % 3 else ("ab.a", "/x/") for n in range(900)
    ]

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matches, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "block")
        )

    urls = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)]
    invalid_rules = [(None, "/", "allow"), ("a", "/", None)]
    rules_df = create_local_df(
        spark, rules + invalid_rules, "host string, path string, verdict string"
    )
    classified_df = classify_urls(
        create_local_df(spark, urls, "page_id long, url string"), rules_df, "block"
    )
    assert_rows_equal(
        classified_df,
        [
            (*url, *parts, *classify_brute_force(*parts))
            for url, parts in zip(urls, host_paths)
        ],
    )


def test_prefix_join_spreads_skewed_key_across_partitions(spark):
    points_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) key", "struct(id) point"
    )
    prefixes_df = create_local_df(
        spark, [("h", 1), ("hot", 2), ("hots", 3)], "prefix string, value int"
    )
    rows = (
        join_prefixes(points_df, prefixes_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert all(row["values"] == ([] if row.point.id % 3 else [1, 2]) for row in rows)
    assert (
        max(Counter(row.task for row in rows).values()) < 0.2 * 9000 == 0.2 * len(rows)
    )
