"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts collapse into one node. Nodes that match in a band share a bucket, and the texts in
a bucket are compared within a task, which returns only a spanning forest. The clusters are the
connected components of all forests. Candidate pairs are never materialized as a table.

A bucket too large for one task is split into blocks. Each block is first verified independently,
together with a shared anchor node, which merges a large group of duplicates in linear time. Nodes
still outside the bucket's largest cluster are then compared with the whole bucket, block by block,
so that no candidate is missed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from shelfledger.functions import named
from shelfledger.llm.batches import (
    columns_except,
    lengths_to_offsets,
    text_or_empty,
    with_arrow_columns,
)
from shelfledger.llm.probminhash import (
    compute_band_keys,
    compute_shingles,
    compute_signatures,
)
from shelfledger.llm.verification import BOUND_TOLERANCE, cluster_similar_texts
from shelfledger.operators import skew
from shelfledger.operators.graphs import find_connected_components
from shelfledger.storage.scratch import Stage, materialize, staging

# A block has about this many texts, or fewer if they exceed the shingle limit.
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 400_000

# Broadcast materialized id tables of up to this many rows to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 500_000

NO_ID = 2**63 - 1

TILE = ("bucket", "block", "other_block")

_LOT = "xxhash64(node, bucket)"


class SimilarityConfig(NamedTuple):
    """The near-duplicate threshold and the LSH parameters for candidate generation.

    A pair with similarity s is missed with probability (1 - s^band_size)^bands. With the defaults,
    that is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6


def _row_key(doc_id: str, text: str) -> list[Column]:
    return [
        coalesce(col(doc_id).cast("long"), lit(NO_ID)).alias("id"),
        unhex(substring(sha2(text_or_empty(text), 256), 1, 32)).alias("digest"),
    ]


def _broadcast_if_small(written: DataFrame) -> DataFrame:
    return broadcast(written) if written.count() <= MAX_BROADCAST_ROWS else written


def _with_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each text's LSH `buckets` and its `load`, the block capacity it uses."""
    min_load = BLOCK_SHINGLES // BLOCK_TEXTS

    def sketch_batch(batch: pa.Array) -> dict:
        shingles = compute_shingles(batch, similarity.shingle_words)
        signatures = compute_signatures(
            shingles, similarity.bands * similarity.band_size
        )
        return {
            "buckets": list(compute_band_keys(signatures, similarity.bands)),
            "load": [
                max(len(shingle_set.hashes), min_load) for shingle_set in shingles
            ],
        }

    return with_arrow_columns(
        texts, sketch_batch, "buckets array<long>, load long", col("text")
    )


def _get_bucket_members(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return (bucket, blocks, anchor, node) for multi-node buckets, deduplicated by membership."""
    members = nodes.select("node", "load", explode("buckets").alias("band_key"))
    buckets = members.groupBy("band_key").agg(
        *named(
            size="count(*)",
            bucket="bit_xor(xxhash64(node))",
            blocks=f"least(ceil(sum(load) / {BLOCK_SHINGLES}), count(*))",
            anchor="min(node)",
        )
    )
    shared_buckets = stage(buckets.filter("size > 1"))
    hot_keys = skew.select_hot_keys(
        shared_buckets.selectExpr("band_key", "size AS key_rows")
    )
    joined = skew.salted_join(
        members, shared_buckets, ["band_key"], ["node"], hot=hot_keys
    )
    return joined.select("bucket", "blocks", "anchor", "node").distinct()


def _build_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each `TILE` of (node, label) rows and return edges (a, b) between matching labels."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = compute_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        labels = tile["label"].to_numpy()
        min_labels = cluster_similar_texts(shingles, labels, similarity.threshold)
        return pa.table({"a": labels, "b": min_labels}).filter(labels != min_labels)

    grouped = skew.salted_join(tiles, texts, ["node"], TILE).groupBy(*TILE)
    return grouped.applyInArrow(verify_tile, "a long, b long").distinct()


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's anchor into each."""
    node_blocks = (
        f"if(node = anchor, sequence(0L, blocks - 1), array(pmod({_LOT}, blocks)))"
    )
    return members.selectExpr(
        "bucket",
        f"explode({node_blocks}) AS block",
        "0L AS other_block",
        "node",
        "node AS label",
    )


def _find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes with too much weight in unique shingles to match any other text."""

    def shingle_batch(batch: pa.Array) -> dict:
        hashes, shares = zip(*compute_shingles(batch, similarity.shingle_words))
        arrays = [np.concatenate(hashes).view(np.int64), np.concatenate(shares)]
        structs = pa.StructArray.from_arrays(arrays, ["shingle", "share"])
        return {
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, hashes))), structs
            )
        }

    schema = "shingles array<struct<shingle: long, share: double>>"
    return (
        with_arrow_columns(texts, shingle_batch, schema, col("text"))
        .select("node", inline("shingles"))
        .groupBy("shingle")
        .agg(*named(holders="count(*)", node="min(node)", share="min(share)"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(*named(own_share="sum(share)"))
        .filter(col("own_share") > 1 - similarity.threshold + BOUND_TOLERANCE)
    )


def _build_cross_block_tiles(members: DataFrame, stage: Stage) -> DataFrame:
    """Build tiles that pair each node outside its bucket's largest cluster with all other members.

    `members` has the columns (bucket, node, label, load). The largest cluster fills a bucket's last
    blocks and other nodes the first (outer) blocks. Each block pair with an outer block gets a tile.
    """
    clusters = members.groupBy("bucket", "label").agg(*named(load="sum(load)"))
    layouts = clusters.groupBy("bucket").agg(
        *named(
            main="max(struct(load, label)).label",
            outer_blocks=f"ceil((sum(load) - max(load)) / {BLOCK_SHINGLES})",
            main_blocks=f"ceil(max(load) / {BLOCK_SHINGLES})",
        )
    )
    node_block = f"if(label = main, outer_blocks + pmod({_LOT}, main_blocks), pmod({_LOT}, outer_blocks))"
    paired_blocks = "sequence(0L, outer_blocks + if(label = main, 0, main_blocks) - 1)"
    return (
        skew.salted_join(
            members, stage(layouts.filter("outer_blocks > 0")), ["bucket"], ["node"]
        )
        .selectExpr(
            "bucket",
            "node",
            "label",
            f"{node_block} AS own",
            f"explode({paired_blocks}) AS partner",
        )
        .withColumn("block", least("own", "partner"))
        .withColumn("other_block", greatest("own", "partner"))
        .drop("own", "partner")
    )


def _find_component_roots(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return (node, root) for every node connected to a lower-numbered node."""
    members = stage(_get_bucket_members(nodes, stage))
    candidates = nodes.join(members.select("node").distinct(), "node").drop(
        "buckets", "rows"
    )
    candidate_rows = rows.join(_broadcast_if_small(stage(candidates)), ["id", "digest"])
    texts = stage(candidate_rows.select("node", "load", "text").distinct())
    edges = stage(
        _build_verified_edges(_build_intra_block_tiles(members), texts, similarity)
    )
    roots = find_connected_components(edges, stage)

    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return roots
    multi_block_texts = stage(
        texts.join(multi_block_members.select("node").distinct(), "node")
    )
    labels = stage(
        multi_block_texts.join(
            _find_isolated_nodes(multi_block_texts, similarity), "node", "left_anti"
        )
        .join(roots, "node", "left")
        .selectExpr("node", "load", "coalesce(root, node) AS label")
    )
    tiles = _build_cross_block_tiles(
        stage(multi_block_members.join(labels, "node")), stage
    )
    new_edges = stage(
        _build_verified_edges(stage(tiles), multi_block_texts, similarity)
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_connected_components(new_edges.union(roots), stage)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (doc_id, class_id, class_size, is_first, digest) for each row of `docs`.

    A cluster is a connected component of pairs that meet the threshold; `class_id` is its lowest id.
    `is_first` marks the document with that id and its exact duplicates. Null and empty texts are
    treated as equal. Null ids sort last, so `class_id` is null only if no member has an id. Rows
    with the same id but different texts are separate documents, distinguished by `digest`.
    """
    rows = docs.select(*_row_key(doc_id, text), text_or_empty(text).alias("text"))
    with staging(docs.sparkSession) as stage:
        sketches = stage(_with_lsh_buckets(rows, similarity).drop("text"))
        distinct = sketches.groupBy("digest").agg(
            *named(
                id="min(id)",
                rows="count(*)",
                load="first(load)",
                buckets="first(buckets)",
            )
        )
        nodes = stage(distinct.withColumn("node", monotonically_increasing_id()))
        with_roots = stage(
            nodes.join(
                _find_component_roots(rows, nodes, similarity, stage), "node", "left"
            ).selectExpr("digest", "id", "rows", "coalesce(root, node) AS root")
        )
        clusters = with_roots.groupBy("root").agg(
            *named(leader="min(struct(id, digest))", class_size="sum(rows)")
        )
        by_text = skew.salted_join(
            with_roots.select("digest", "root"), clusters, ["root"], ["digest"]
        )
        by_row = skew.salted_join(
            sketches.select("id", "digest"), by_text, ["digest"], ["id"]
        )
        return materialize(
            by_row.select(
                *named(
                    doc_id=f"nullif(id, {NO_ID})",
                    class_id=f"nullif(leader.id, {NO_ID})",
                    class_size="class_size",
                    is_first="id = leader.id AND digest = leader.digest",
                    digest="digest",
                )
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per cluster: the one with the lowest id.

    Ties on id and text go to the row whose other columns sort first as JSON.
    """
    clusters = cluster_near_duplicates(docs, similarity, doc_id, text)
    duplicate_keys = materialize(
        clusters.filter("class_size > 1")
        .groupBy(coalesce("doc_id", lit(NO_ID)).alias("id"), "digest", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    rows = docs.select(
        *_row_key(doc_id, text), struct(*columns_except(docs, [])).alias("row")
    )
    deduped = rows.join(
        _broadcast_if_small(duplicate_keys), ["id", "digest"], "left_anti"
    ).select("row")
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(
            _broadcast_if_small(tied_keys), ["id", "digest"], "left_semi"
        )
        first_rows = tied_rows.groupBy("id", "digest").agg(
            *named(row="min_by(row, to_json(row))")
        )
        deduped = deduped.union(first_rows.select("row"))
    return deduped.select("row.*")
