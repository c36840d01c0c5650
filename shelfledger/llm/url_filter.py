"""URL allowlist and blocklist matching, implemented as a sort-merge range join.

Reversing the domain labels maps a host and all its subdomains to one key interval, such as
[`org.example.`, `org.example/`). Rules and URLs are sorted together, and a single scan tracks the
open intervals on a stack. The rules DataFrame can be any size and is never broadcast.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from shelfledger.llm.batches import columns_except, text_or_empty, with_arrow_columns

VERDICTS = ("allow", "block")
URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)"
RESULT_COLUMNS = ("host", "path", "rule", "verdict")

# URLs sampled per range partition to choose the boundaries. Only affects load balancing.
SAMPLES_PER_RANGE = 40


class HostRules(NamedTuple):
    """Rules for one host: a path to (name, verdict) mapping and the distinct path lengths."""

    key: str
    by_path: dict[str, tuple[str, str]]
    path_lengths: set[int]


class RuleStack:
    """Tracks the rules whose hosts cover the current key, outermost first. Keys must be sorted."""

    def __init__(self) -> None:
        self._open: list[HostRules] = []

    def _advance(self, key: str) -> None:
        while self._open and not key.startswith(self._open[-1].key):
            self._open.pop()

    def push(self, key: str, path: str, name: str, verdict: str) -> None:
        """Add a rule. If two rules have the same host and path, "block" takes precedence."""
        self._advance(key)
        if not self._open or self._open[-1].key != key:
            self._open.append(HostRules(key, {}, set()))
        host_rules = self._open[-1]
        if verdict == "block" or path not in host_rules.by_path:
            host_rules.by_path[path] = name, verdict
            host_rules.path_lengths.add(len(path))

    def longest_match(self, key: str, path: str) -> tuple[str | None, str | None]:
        """Return the name and verdict of the longest rule matching a URL, or (None, None)."""
        self._advance(key)
        matches = (
            rule
            for host_rules in self._open
            for length in host_rules.path_lengths
            if (rule := host_rules.by_path.get(path[:length]))
        )
        return max(
            matches,
            key=lambda rule: (len(rule[0]), rule[1] == "block"),
            default=(None, None),
        )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _build_url_entries(pages: DataFrame, url_col: str, salt_col: str) -> DataFrame:
    """Build URL entries, salting each key with a hash so that a skewed host can span partitions."""
    url = text_or_empty(url_col)
    host = _lower_ascii(regexp_extract(url, URL_PARTS, 1))
    return pages.select(
        concat(_host_key(host), lit("/"), F.hex(F.hash(url, salt_col))).alias("key"),
        regexp_extract(url, URL_PARTS, 2).alias("path"),
        struct(*columns_except(pages, RESULT_COLUMNS), host.alias("host")).alias(
            "page"
        ),
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    unknown_verdict_error = raise_error(concat(lit("Unknown verdict: "), "verdict"))
    return rules.dropna(subset=["host", "verdict"]).select(
        _host_key(host).alias("key"),
        path.alias("path"),
        concat(host, path).alias("rule"),
        when(col("verdict").isin(*VERDICTS), col("verdict"))
        .otherwise(unknown_verdict_error)
        .alias("verdict"),
    )


def _compute_range_boundaries(url_entries: DataFrame, n_partitions: int) -> list[str]:
    """Sample URL keys to choose the lower bound of every range partition except the first."""
    sample = (
        url_entries.select("key")
        .orderBy(xxhash64("key"))
        .take(n_partitions * SAMPLES_PER_RANGE)
    )
    return sorted({key for (key,) in sample})[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack = RuleStack()
    for batch in batches:
        rule_names, verdicts = [], []
        columns = (
            batch[col_name].to_pylist()
            for col_name in ("key", "path", "rule", "verdict")
        )
        for key, path, rule_name, verdict in zip(*columns):
            if rule_name is None:
                rule_name, verdict = stack.longest_match(key, path)
                rule_names.append(rule_name)
                verdicts.append(verdict)
            else:
                stack.push(key, path, rule_name, verdict)
        yield (
            batch.filter(batch["rule"].is_null())
            .select(["page", "path"])
            .append_column("rule", pa.array(rule_names, pa.string()))
            .append_column("verdict", pa.array(verdicts, pa.string()))
        )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    url_col: str = "url",
    salt_col: str = "page_id",
) -> DataFrame:
    """Add each page's `host`, `path`, matching `rule` and `verdict`.

    `rules` has the columns `host`, `path` and `verdict` ("allow" or "block"). A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest rule wins, with ties
    broken in favour of "block" and then the shorter host. Unmatched URLs get `default_verdict`.

    The host is parsed after the first `://` and ASCII-lowercased. A URL that is null or has no `://`
    gets an empty host and path. A rule with a null path matches every path; one with a null host or
    verdict is ignored. `salt_col` salts the sort key and should distinguish pages with the same URL.
    """
    if default_verdict not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url_entries = _build_url_entries(pages, url_col, salt_col)
    boundaries = _compute_range_boundaries(
        url_entries, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def assign_partitions(keys: pa.Array, rule_flags: pa.Array) -> dict:
        """Assign each URL to one partition, and each rule to all partitions its interval overlaps."""
        partition_ids = []
        for key, is_rule in zip(keys.to_pylist(), rule_flags.to_pylist()):
            first = bisect_right(boundaries, key)
            last = bisect_left(boundaries, key[:-1] + "/") if is_rule else first
            partition_ids.append(list(range(first, last + 1)))
        return {"ranges": partition_ids}

    entries = url_entries.unionByName(
        _build_rule_entries(rules).distinct(), allowMissingColumns=True
    )
    assigned_df = with_arrow_columns(
        entries, assign_partitions, "ranges array<int>", col("key"), isnotnull("rule")
    )
    result_df = (
        assigned_df.select(*entries.columns, explode("ranges").alias("range"))
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
        .mapInArrow(
            _match_rules, entries.select("page", "path", "rule", "verdict").schema
        )
    )
    verdict = coalesce("verdict", lit(default_verdict))
    return result_df.select("page.*", "path", "rule", verdict.alias("verdict"))
