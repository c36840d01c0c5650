"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same sources are interchangeable, so they are aggregated into one pool per
source combination. A minimum-cost flow then allocates the pools' words to the source quotas. Each
additional pass over a pool costs more than the last, so a source prefers unused text to repeated
text, and leaves shared text to the sources that have no alternative. Finally, documents are
sampled from each pool in a seeded order.

That order is split into blocks. Only blocks that contain a source boundary are grouped and
sampled. All other blocks are included a whole number of times, so their documents need no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from shelfledger.functions import named
from shelfledger.llm.batches import columns_except, create_local_df
from shelfledger.llm.flows import FlowNetwork
from shelfledger.operators.ranks import with_preceding_weight
from shelfledger.storage.scratch import materialize, staging

Source = str | None
SourceCombination = tuple[Source, ...]
Weights = Mapping[Source, float]

RESULT_COLUMNS = ("size", "taken_for", "copies", "taken")
PLAN_SCHEMA = "pattern array<string>, ends array<long>, pool_size long, blocks long"
REPORT_SCHEMA = "source string, source_size long, target double, routed long"

# Number of cost increments per pass over a pool, which balances usage across pools.
COST_STEPS = 4

# Pools are sampled in blocks of about this size, so no task has to load a whole pool.
BLOCK_DOCUMENTS = 1_000
BLOCK_WORDS = 500_000

# Running totals are computed in chunks of this many rows.
RUN_ROWS = 4096

# Pools are collected and broadcast. Exceeding this limit raises an error rather than dropping any.
MAX_POOLS = 200_000


class Pool(NamedTuple):
    """Count and total size of the documents that belong to exactly the same sources."""

    documents: int
    size: int


class MixResult(NamedTuple):
    """All documents with their sampling results, and one `REPORT_SCHEMA` row per source."""

    documents: DataFrame
    sources: DataFrame

    def rows(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy, labelled with its `mix_source`."""
        document_columns = columns_except(
            self.documents, ["mix_source", *RESULT_COLUMNS]
        )
        return self.documents.select(
            *document_columns, explode("taken_for").alias("mix_source")
        )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_repeats: int
) -> dict[Source, Fraction]:
    """Split the budget by weight, redistributing any source's shortfall among the others."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            budget_left * shares[source] / weight_left, max_repeats * sizes[source]
        )
        budget_left -= targets[source]
        weight_left -= shares[source]
    return targets


def allocate_quotas(
    pools: Mapping[SourceCombination, Pool],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[SourceCombination, list[int]]:
    """Return the number of words each pool allocates to each of its sources.

    Quotas are filled as far as the pools allow. Among such allocations, the result minimizes the
    sum of size * passes^2 over all pools, approximated with `COST_STEPS` linear steps per pass.
    """
    source_nodes = {source: len(pools) + i for i, source in enumerate(quotas)}
    start = len(pools) + len(quotas)
    sink = len(pools) + len(quotas) + 1
    network, arcs = FlowNetwork(sink + 1), {}
    for node, (pattern, (_, size)) in enumerate(pools.items()):
        for step in range(max_repeats * COST_STEPS):
            capacity = size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            network.add_arc(start, node, capacity, cost=2 * step + 1)
        arcs[pattern] = [
            network.add_arc(node, source_nodes[source], quotas[source])
            for source in pattern
        ]
    for source, quota in quotas.items():
        network.add_arc(source_nodes[source], sink, quota)
    network.send_cheapest_flow(start, sink)
    return {
        pattern: [network.flow(arc) for arc in pool_arcs]
        for pattern, pool_arcs in arcs.items()
    }


def _find_best_swap(
    sizes: np.ndarray, available: np.ndarray, selected: np.ndarray, gap: int
) -> list[int]:
    """Return the document to add, and optionally one to remove, that best close the gap."""
    by_size = selected[np.argsort(sizes[selected], kind="stable")]
    removal_sizes = np.append(0, sizes[by_size])
    upper = np.searchsorted(removal_sizes, sizes[available] - gap)
    candidates = np.stack([upper - 1, upper]).clip(0, len(by_size))
    errors = np.abs(gap - sizes[available] + removal_sizes[candidates])
    if errors.min(initial=gap) >= gap:
        return []
    best = np.unravel_index(errors.argmin(), errors.shape)
    return [available[best[1]], *by_size[: candidates[best]][-1:]]


def sample_documents(
    sizes: np.ndarray, demands: Sequence[int], passes: int
) -> list[np.ndarray]:
    """For each demand, return per-document copy counts whose total size approximates it.

    Documents are selected greedily in order, least used first, at most `passes` times each. Those
    larger than the remaining demand are skipped. One final swap may reduce the error.
    """
    usage = np.where(sizes > 0, 0, passes)
    samples = []
    for demand in demands:
        previous_usage = usage.copy()
        for use_count in range(passes):
            for i in np.flatnonzero(usage == use_count).tolist():
                if sizes[i] <= demand:
                    demand -= sizes[i]
                    usage[i] += 1
        removable = np.flatnonzero((usage > previous_usage) & (usage == passes))
        swap = _find_best_swap(sizes, np.flatnonzero(usage < passes), removable, demand)
        for i, delta in zip(swap, (1, -1)):
            usage[i] += delta
        samples.append(usage - previous_usage)
    return samples


def compute_block_demands(
    end_offsets: Sequence[int], pool_size: int, start: int, size: int
) -> list[int]:
    """Return each source's demand on the block at word offset `start` in its pool.

    Sources get consecutive ranges of the pool, wrapping around as often as needed. `end_offsets`
    are cumulative word counts, so rounding errors cannot accumulate across blocks.
    """
    boundaries = (divmod(end, pool_size) for end in (0, *end_offsets))
    cumulative = [
        passes * size + min(max(offset - start, 0), size)
        for passes, offset in boundaries
    ]
    return [after - before for before, after in pairwise(cumulative)]


def _draw_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("lot", "ascending"), ("size", "ascending")])
    (plan,) = (
        block.select(["pattern", "ends", "pool_size", "start"]).slice(0, 1).to_pylist()
    )
    sizes = block["size"].to_numpy()
    demands = compute_block_demands(
        plan["ends"], plan["pool_size"], plan["start"], int(sizes.sum())
    )
    passes = ceil(sum(demands) / sizes.sum())
    taken_for: list[list[Source]] = [[] for _ in sizes]
    for source, copies in zip(
        plan["pattern"], sample_documents(sizes, demands, passes)
    ):
        for sources, count in zip(taken_for, copies.tolist()):
            sources += [source] * count
    column = pa.array(taken_for, pa.list_(pa.string()))
    return block.select(["document", "size"]).append_column("taken_for", column)


def _collect_pools(entries: DataFrame) -> dict[SourceCombination, Pool]:
    rows = (
        entries.groupBy("pattern").agg(F.count("*"), F.sum("size")).take(MAX_POOLS + 1)
    )
    if len(rows) > MAX_POOLS:
        raise ValueError(
            f"More than {MAX_POOLS} combinations of sources; mix coarser sources."
        )
    rows.sort(key=lambda row: [source_order(source) for source in row.pattern])
    return {tuple(pattern): Pool(doc_count, size) for pattern, doc_count, size in rows}


def _build_sampling_plan(
    pools: Mapping[SourceCombination, Pool],
    weights: Weights | Callable[[list[Source]], Weights],
    budget: float | None,
    max_repeats: int,
) -> tuple[list[tuple], list[tuple]]:
    """Return the plan rows (`PLAN_SCHEMA`) and the report rows (`REPORT_SCHEMA`)."""
    sizes, allocated, plan = Counter(), Counter(), []
    for pattern, pool in pools.items():
        sizes.update(dict.fromkeys(pattern, pool.size))
    if callable(weights):
        weights = weights(sorted(sizes, key=source_order))
    if budget is None:
        budget = sum(pool.size for pool in pools.values())
    targets = compute_capped_targets(sizes, weights, budget, max_repeats)
    allocations = allocate_quotas(
        pools,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )
    for pattern, pool in pools.items():
        allocated.update(dict(zip(pattern, allocations[pattern])))
        num_blocks = ceil(
            max(pool.documents / BLOCK_DOCUMENTS, pool.size / BLOCK_WORDS)
        )
        plan.append(
            (
                list(pattern),
                list(accumulate(allocations[pattern])),
                pool.size,
                num_blocks,
            )
        )
    return plan, [
        (source, sizes[source], float(targets[source]), allocated[source])
        for source in sizes
    ]


def _find_skewed_keys(entries: DataFrame) -> DataFrame:
    """Return the sampling keys (`lot`) whose duplicate rows alone exceed the block size."""
    return (
        entries.groupBy("lot")
        .agg(*named(repeats="count(*)", words="sum(size)"))
        .filter(
            f"repeats > {BLOCK_DOCUMENTS} OR (repeats > 1 AND words > {BLOCK_WORDS})"
        )
        .select("lot")
    )


def _salt_skewed_keys(entries: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt skewed keys with a row number, so that each of their rows gets its own `lot`."""
    skewed_rows = entries.join(skewed_keys, "lot", "left_semi")
    # Materialize the generated ids so that a task retry cannot change them.
    with_ids = materialize(
        skewed_rows.withColumn("serial", monotonically_increasing_id())
    )
    chunked = with_ids.selectExpr("*", f"serial DIV {RUN_ROWS} AS run")
    numbered = with_preceding_weight(
        chunked, ["lot", "pattern", "size"], "serial", block="run"
    )
    salted = numbered.withColumn("lot", xxhash64("lot", "size", "weight_before"))
    return entries.join(skewed_keys, "lot", "left_anti").unionByName(
        salted.select(entries.columns)
    )


def _assign_blocks(entries: DataFrame, plans: DataFrame) -> DataFrame:
    return entries.join(broadcast(plans), "pattern").withColumn(
        "block", pmod("lot", "blocks")
    )


def _compute_source_boundaries(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """For each pool with words, return the boundaries (`cuts`) where its sources' ranges end.

    A boundary falls after `rounds` full passes over the pool, in the `block` at word offset `start`.
    """
    block_sizes = (
        _assign_blocks(entries, plans)
        .groupBy("pattern", "block")
        .agg(*named(size="sum(size)"))
    )
    chunked = block_sizes.selectExpr("*", f"block DIV {RUN_ROWS} AS run")
    boundary = (
        "struct(turn, turn_end DIV pool_size AS rounds, block, weight_before AS start)"
    )
    return (
        with_preceding_weight(chunked, ["pattern"], "block", "size", block="run")
        .join(broadcast(plans), "pattern")
        .selectExpr("*", "posexplode(ends) AS (turn, turn_end)")
        .filter("try_mod(turn_end, pool_size) - weight_before BETWEEN 0 AND size - 1")
        .groupBy("pattern")
        .agg(*named(cuts=f"sort_array(collect_list({boundary}))"))
    )


def _sample_entries(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Return (document, size, taken_for), sampling boundary blocks and replicating the others."""
    start = expr("get(cuts.start, int(array_position(cuts.block, block)) - 1)")
    assigned = _assign_blocks(entries, plans).withColumn("start", start)
    passes = "transform(cuts, cut -> int(cut.rounds) + int(block < cut.block))"
    copies = "array_repeat(source, passes[turn] - coalesce(get(passes, turn - 1), 0))"
    taken_for = f"if(size > 0, flatten(transform(pattern, (source, turn) -> {copies})), array())"
    whole_blocks = (
        assigned.filter("start IS NULL")
        .withColumn("passes", expr(passes))
        .select("document", "size", *named(taken_for=taken_for))
    )
    boundary_blocks = (
        assigned.filter("start IS NOT NULL").drop("cuts").groupBy("pattern", "block")
    )
    null_sources = lit(None).cast(ArrayType(StringType()))
    schema = whole_blocks.withColumn("taken_for", null_sources).schema
    return whole_blocks.union(boundary_blocks.applyInArrow(_draw_block, schema))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 0,
    sources: str = "source",
    size: Column | None = None,
    key: Sequence[str] = ("doc_id", "text"),
) -> MixResult:
    """Compute how many times to sample each document so that the sources match their weights.

    `sources` names a string column, or an array column for overlapping sources. Null is treated as
    a regular source. `weights` may be a function of the sorted sources; a source without a weight
    is not sampled. `size` defaults to the word count of `text`, and `budget` to the total size.
    No document is sampled more than `max_repeats` times across all of its sources.

    Adds the columns `size`, `taken_for` (the source of each copy), `copies` and `taken` (the words
    sampled). Documents with no words or an empty source array are never sampled. Duplicate rows
    count as separate documents, and heavily duplicated rows are distributed across tasks. The
    sample depends only on `seed`, the sizes and the nullable `key` columns, not on row order or
    partitioning. Rows with the same key, size and sources are interchangeable.
    """
    spark = docs.sparkSession
    is_array = isinstance(docs.select(sources).schema[0].dataType, ArrayType)
    source_array = (col(sources) if is_array else array(sources)).cast("array<string>")
    doc_size = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    entries = docs.select(
        sort_array(array_distinct(coalesce(source_array, array()))).alias("pattern"),
        doc_size.alias("size"),
        xxhash64(lit(seed), *key).alias("lot"),
        struct(*columns_except(docs, RESULT_COLUMNS)).alias("document"),
    )

    with staging(spark) as stage:
        metadata = stage(entries.drop("document"))
        skewed_keys = stage(_find_skewed_keys(metadata))
        if not skewed_keys.isEmpty():
            entries = _salt_skewed_keys(entries, materialize(skewed_keys))
            metadata = stage(entries.drop("document"))
        plan, report = _build_sampling_plan(
            _collect_pools(metadata), weights, budget, max_repeats
        )
        plans = create_local_df(spark, plan, PLAN_SCHEMA)
        sampled = _sample_entries(
            entries,
            materialize(
                plans.join(
                    _compute_source_boundaries(metadata, plans), "pattern", "left"
                )
            ),
        )

    copies = F.size("taken_for").alias("copies")
    sampled_size = (copies * col("size")).alias("taken")
    return MixResult(
        sampled.select("document.*", "size", "taken_for", copies, sampled_size),
        create_local_df(spark, report, REPORT_SCHEMA),
    )
