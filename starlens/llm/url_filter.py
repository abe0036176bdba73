"""Filter URLs by host and path against allowlists and blocklists of any size.

Reversing the labels of "blog.example.com" gives "com.example.blog.", so matching a host and its
subdomains is a prefix match, like matching a path. A first prefix join (see `prefix_join`) finds
the rule hosts that match each URL's host or its parent domains. Only URLs with a match enter the
second prefix join, which matches their paths against those hosts' rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
)

from starlens.llm.frames import temp_column_name, sanitize_text
from starlens.llm.prefix_join import join_prefixes
from starlens.operators.lookups import MaterializedLookup
from starlens.session import create_local_df
from starlens.sources.storage import spill

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Parse rules such as ("block", "example.com/de/") into `host`, `path` and `verdict`."""
    parsed_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [
        (host, slash + path, verdict) for verdict, host, slash, path in parsed_rules
    ]
    return create_local_df(spark, rows, "host string, path string, verdict string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, matching `rule` and `verdict`.

    The host spans from the first "://" to the next "/", "?" or "#", with A-Z lowercased. The path
    spans from there to "?" or "#". Both are empty if the URL is null or has no "://".

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host, then to "block". If no rule matches,
    `rule` is null and the verdict is `default`. A rule with a null path matches every path, and
    rules without a host or a verdict are ignored. Duplicate pages are preserved, URLs may have any
    length, other columns are not read, and either table may be empty.
    """
    rules = spill(_normalize_rules(rules))
    page_struct = struct(
        "page_id", "url", monotonically_increasing_id().alias("row_no")
    )
    host, path = _extract_host_and_path("point.url")
    keyed_pages = spill(
        pages.select(page_struct.alias("point")).withColumn("key", _reverse_host(host))
    )

    rule_hosts = rules.selectExpr("host_key AS prefix", "host_key AS value").distinct()
    host_matches = join_prefixes(keyed_pages, rule_hosts)
    candidates = spill(
        host_matches.select("point", explode_outer("values").alias("host_key"))
    )
    path_matches = join_prefixes(
        candidates.filter("host_key IS NOT NULL").select(
            _path_key(path).alias("key"), "point"
        ),
        rules.select(_path_key(col("path")).alias("prefix"), "value"),
    )
    best_matches = path_matches.groupBy("point").agg(
        F.max(array_max("values")).alias("best")
    )
    unmatched = candidates.filter("host_key IS NULL").select("point")
    return best_matches.unionByName(unmatched, allowMissingColumns=True).select(
        "point.page_id",
        "point.url",
        host.alias("host"),
        path.alias("path"),
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages that `classify_urls` allows, with their columns unchanged."""
    key_col = temp_column_name(pages)
    page_key = struct("page_id", "url")
    blocked = classify_urls(pages, rules, default).filter("verdict = 'block'")
    blocked_keys = MaterializedLookup(
        blocked.select(page_key.alias(key_col)).distinct()
    )
    return pages.join(blocked_keys.hinted, page_key == col(key_col), "anti")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, adding a `value` struct that sorts by precedence."""
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL")
    deduplicated = valid_rules.groupBy(
        _lowercase_host(sanitize_text("host")).alias("host"), sanitize_text("path")
    ).agg(F.max("verdict").alias("verdict"))
    value = expr(
        "struct(length(host || path) AS length, length(host) AS host_length,"
        " host || path AS rule, verdict) AS value"
    )
    return deduplicated.select(
        _reverse_host(col("host")).alias("host_key"), "path", value
    )


def _extract_host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text(url_col), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lowercase_host(host), path


def _lowercase_host(host: Column) -> Column:
    return translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(path: Column) -> Column:
    """Build the path join key. Hosts never contain "?", so a prefix cannot match another host."""
    return concat("host_key", lit("?"), path)
