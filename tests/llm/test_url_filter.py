"""Test sweep-based URL rule matching against a brute-force scan of all rules."""

import random
import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from shelfledger.llm import queries
from shelfledger.llm.url_filter import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_sorted, run_sql

RULES_SCHEMA = "host string, path string, verdict string"


def _evaluate_url_rules(url, rules):
    match = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(rule_host + prefix),
            verdict == "block",
            -len(rule_host),
            rule_host + prefix,
            verdict,
        )
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "block"))[-2:]


def test_nested_rules_match_urls_across_range_partitions(spark):
    rng = random.Random(3)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "Ž"], k=rng.randint(1, max_labels))
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(3), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host(4)}{generate_path()}{rng.choice(['', '?a/b', '#c'])}"
        for _ in range(1_500)
    ]
    urls += [None, "", "a.ab/x", "://", "x://A.AB/X://b", "x://a?/x", "x://.a./x\n/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = collect_sorted(
        apply_url_rules(pages, spark.createDataFrame(rules, RULES_SCHEMA), "block"),
        "page_id",
    )
    assert [tuple(row)[2:] for row in rows] == [
        _evaluate_url_rules(url, rules) for url in urls
    ]


def test_skewed_url_is_distributed_across_partitions(spark):
    url_expr = "if(id % 2 = 0, 'http://hot.org/', concat('http://', id, '.org/'))"
    pages = spark.range(8_000).selectExpr("id AS page_id", f"{url_expr} AS url")
    verdicts_df = apply_url_rules(
        pages, spark.createDataFrame([("hot.org", "/", "block")], RULES_SCHEMA)
    )
    partition_counts = (
        verdicts_df.groupBy(spark_partition_id())
        .agg(count("*"), count("rule"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 2_000
    assert sum(blocked_count for _, _, blocked_count in partition_counts) == 4_000


def test_handles_null_rule_fields_and_rejects_unknown_verdicts(spark):
    pages = spark.createDataFrame(
        [(1, "x://a.org"), (2, "x://b.org/")], "page_id long, url string"
    )
    rules = [("A.org", None, "block"), (None, "/", "block"), ("b.org", "/", None)]
    rows = collect_sorted(
        apply_url_rules(pages, spark.createDataFrame(rules, RULES_SCHEMA)), "page_id"
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.org", "block"),
        (None, "allow"),
    ]
    with pytest.raises(Exception, match="Unknown verdict: deny"):
        apply_url_rules(
            pages, spark.createDataFrame([("org", "/", "deny")], RULES_SCHEMA)
        ).collect()


def test_url_verdicts_query_matches_reference(spark, corpus_dir):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    expected = run_sql(queries.URL_VERDICTS_SQL, pages=pages)
    assert_same_rows(queries.url_verdicts(spark, corpus_dir), expected)
