"""Deduplicate lines across documents using a sharded perfect-hash index.

Distinct line hashes are counted across the corpus and partitioned into shards. In each shard, a
minimal perfect hash indexes three flat arrays: the fingerprint, the document count and the id of the
document that retains the line. This takes at most 21 bytes per line. Lines unique to one document
need no slot, since a fingerprint mismatch identifies them. Line text is never shuffled or joined.

An index that fits in `max_broadcast_bytes` is broadcast and probed map-side. A larger index stays
partitioned, and the line hashes are shuffled to their shards.
"""

import io
from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfledger.llm.batches import (
    columns_except,
    build_list_array,
    text_or_empty,
    with_arrow_columns,
)
from shelfledger.llm.perfect_hash import NO_SLOT, PerfectHash
from shelfledger.storage.scratch import materialize, staging

KEYS_PER_SHARD = 250_000
MIN_SHARDS = 32
BYTES_PER_KEY = 21
MAX_BROADCAST_BYTES = 64 * 2**20

# To limit skew from very common lines, shards that receive more probes than this are replicated.
PROBES_PER_TASK = 2_000_000

LOWEST_ID = -(2**63)
RESULT_COLUMNS = ("kept_text", "n_lines", "n_dropped")
RESULT_SCHEMA = "kept_text string, n_lines long, n_dropped long"


class Lines(NamedTuple):
    """The lines in a batch of texts, with the index of each line's parent text."""

    by_text: pa.ListArray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split the texts on line feeds."""
        by_text = pc.split_pattern(texts, "\n")
        return cls(by_text, pc.list_parent_indices(by_text).to_numpy())

    def hashed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and keys of lines whose trimmed length is at least `min_chars`.

        A key is the 128-bit hash of the trimmed line after ASCII lowercasing.
        """
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self.by_text.flatten()))
        indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        digests = b"".join(
            map(xxh3_128_digest, normalized.take(indices).cast(pa.binary()).to_pylist())
        )
        return indices, np.frombuffer(digests, "<u8").reshape(-1, 2)

    def without(self, drop_indices: np.ndarray) -> dict:
        """Drop the lines at the given indices and return the `RESULT_SCHEMA` columns."""
        text_count = len(self.by_text)
        keep_mask = np.ones(len(self.owners), bool)
        keep_mask[drop_indices] = False
        kept_lines = self.by_text.flatten().filter(keep_mask).cast(pa.string())
        return {
            "kept_text": pc.binary_join(
                build_list_array(kept_lines, self.owners[keep_mask], text_count), "\n"
            ),
            "n_lines": np.bincount(self.owners, minlength=text_count),
            "n_dropped": np.bincount(self.owners[~keep_mask], minlength=text_count),
        }


class Shard(NamedTuple):
    """An index partition. One half of a key selects the shard; the other is its fingerprint."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, keeper_ids: np.ndarray
    ) -> "Shard":
        """Build a shard from distinct keys, downcasting counts to the smallest dtype that fits."""
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        return cls(
            perfect_hash,
            keys[slot_order, 1],
            downcast_counts[slot_order],
            keeper_ids[slot_order],
        )

    def to_bytes(self) -> bytes:
        """Serialise the shard in NumPy's `.npz` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, *self.perfect_hash, self.fingerprints, self.counts, self.keepers
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialise a shard written by `to_bytes`."""
        *perfect_hash, fingerprints, counts, keeper_ids = np.load(
            io.BytesIO(data)
        ).values()
        return cls(PerfectHash(*perfect_hash), fingerprints, counts, keeper_ids)

    def is_surplus(
        self, keys: np.ndarray, documents: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least `min_documents` and are retained by another document."""
        slots = self.perfect_hash.slots(keys)
        is_indexed = (slots != NO_SLOT) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != documents)
        )


class LineIndex(NamedTuple):
    """Materialised (shard, arrays) rows indexing lines of at least `min_chars` code points."""

    shards: DataFrame
    shard_count: int
    key_count: int
    min_chars: int


def _document_id(doc_id: str) -> Column:
    return coalesce(col(doc_id).cast("long"), lit(LOWEST_ID)).alias("document")


def _text_key(text: str) -> Column:
    return xxhash64(text_or_empty(text)).alias("text_key")


def _extract_hash_keys(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _hash_lines(docs: DataFrame, min_chars: int, doc_id: str, text: str) -> DataFrame:
    """Return a (document, text_key, line_no, high, low) row for each line long enough to hash."""

    def hash_batch(texts: pa.Array) -> dict:
        lines = Lines.of(texts)
        line_indices, keys = lines.hashed(min_chars)
        text_indices = lines.owners[line_indices]
        fields = [
            line_indices - lines.by_text.offsets.to_numpy()[text_indices],
            *keys.view(np.int64).T,
        ]
        line_structs = pa.StructArray.from_arrays(fields, ["line_no", "high", "low"])
        return {"lines": build_list_array(line_structs, text_indices, len(texts))}

    keyed_df = docs.select(
        _document_id(doc_id), _text_key(text), text_or_empty(text).alias("text")
    )
    schema = "lines array<struct<line_no: long, high: long, low: long>>"
    hashes_df = with_arrow_columns(keyed_df, hash_batch, schema, col("text"))
    return hashes_df.select("document", "text_key", inline("lines"))


def _build_shard(rows: pa.Table) -> pa.Table:
    shard = Shard.of(
        _extract_hash_keys(rows),
        rows["documents"].to_numpy(),
        rows["keeper"].to_numpy(),
    )
    return pa.table({"shard": rows["shard"][:1], "arrays": [shard.to_bytes()]})


def build_line_index(
    docs: DataFrame, min_chars: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> LineIndex:
    """Build an index of document counts per line, reusable for any `min_documents` threshold."""
    spark = docs.sparkSession
    with staging(spark) as stage:
        repeated_lines_df = stage(
            _hash_lines(docs, min_chars, doc_id, text)
            .groupBy("high", "low")
            .agg(
                count_distinct("document").alias("documents"),
                F.max("document").alias("keeper"),
            )
            .filter("documents > 1")
        )
        key_count = repeated_lines_df.count()
        shard_count = max(ceil(key_count / KEYS_PER_SHARD), MIN_SHARDS)
        shards_df = (
            repeated_lines_df.withColumn("shard", pmod("high", lit(shard_count)))
            .groupBy("shard")
            .applyInArrow(_build_shard, "shard long, arrays binary")
        )
        return LineIndex(materialize(shards_df), shard_count, key_count, min_chars)


def _probe_map_side(
    docs: DataFrame, index: LineIndex, min_documents: int, doc_id: str, text: str
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        dict(index.shards.collect())
    )
    shard_count = index.shard_count
    min_chars = index.min_chars
    shard_cache: dict[int, Shard] = {}

    def deduplicate_batch(texts: pa.Array, doc_ids: pa.Array) -> dict:
        if not shard_cache:
            shard_cache.update(
                {
                    shard_id: Shard.from_bytes(data)
                    for shard_id, data in broadcast_shards.value.items()
                }
            )
        lines = Lines.of(texts)
        line_indices, keys = lines.hashed(min_chars)
        shard_ids = keys[:, 0].view(np.int64) % shard_count
        documents = doc_ids.to_numpy()[lines.owners[line_indices]]
        is_duplicate = np.zeros(len(keys), bool)
        for shard_id, shard in shard_cache.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            is_duplicate[indices] = shard.is_surplus(
                keys[indices], documents[indices], min_documents
            )
        return lines.without(line_indices[is_duplicate])

    return with_arrow_columns(
        docs,
        deduplicate_batch,
        RESULT_SCHEMA,
        text_or_empty(text),
        _document_id(doc_id),
    )


def _make_shard_probe(min_documents: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
        shard = Shard.from_bytes(shards["arrays"][0].as_py())
        is_duplicate = shard.is_surplus(
            _extract_hash_keys(probes), probes["document"].to_numpy(), min_documents
        )
        return probes.select(["document", "text_key", "line_no"]).filter(is_duplicate)

    return probe_shard


def _find_duplicate_line_numbers(
    hashes_df: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle hashes to their shards and return the (document, text_key, line_numbers) to drop."""
    with staging(hashes_df.sparkSession) as stage:
        probes_df = stage(
            hashes_df.withColumn("shard", pmod("high", lit(index.shard_count)))
        )
        replica_counts_df = stage(
            probes_df.groupBy("shard")
            .agg(F.ceil(count("*") / PROBES_PER_TASK).alias("copies"))
            .join(index.shards, "shard", "left_semi")
        )
        salted_probes_df = probes_df.join(replica_counts_df, "shard").selectExpr(
            "*", "pmod(xxhash64(document, text_key, line_no), copies) AS copy"
        )
        replicated_shards_df = index.shards.join(replica_counts_df, "shard").selectExpr(
            "shard AS home", "explode(sequence(0L, copies - 1)) AS home_copy", "arrays"
        )
        return materialize(
            salted_probes_df.groupBy("shard", "copy")
            .cogroup(replicated_shards_df.groupBy("home", "home_copy"))
            .applyInArrow(
                _make_shard_probe(min_documents),
                "document long, text_key long, line_no long",
            )
            .groupBy("document", "text_key")
            .agg(collect_set("line_no").alias("line_numbers"))
        )


def _probe_at_shards(
    docs: DataFrame, index: LineIndex, min_documents: int, doc_id: str, text: str
) -> DataFrame:
    def drop_lines(texts: pa.Array, line_numbers: pa.ListArray) -> dict:
        lines = Lines.of(texts)
        offsets = lines.by_text.offsets.to_numpy()[
            pc.list_parent_indices(line_numbers).to_numpy()
        ]
        return lines.without(offsets + line_numbers.flatten().to_numpy())

    hashes_df = _hash_lines(docs, index.min_chars, doc_id, text)
    joined_df = docs.select(
        _document_id(doc_id),
        _text_key(text),
        struct(*columns_except(docs, [])).alias("row"),
    ).join(
        _find_duplicate_line_numbers(hashes_df, index, min_documents),
        ["document", "text_key"],
        "left",
    )
    inputs = text_or_empty(col("row")[text]), col("line_numbers")
    deduplicated_df = with_arrow_columns(joined_df, drop_lines, RESULT_SCHEMA, *inputs)
    original_columns = (
        col("row")[name].alias(name) for name in docs.drop(*RESULT_COLUMNS).columns
    )
    return deduplicated_df.select(*original_columns, *RESULT_COLUMNS)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines, adding `kept_text`, `n_lines` (the original count) and `n_dropped`.

    A line that `index` records in at least `min_documents` documents is retained only in the one
    with the highest id, which keeps every occurrence. The index is built from `docs` by default.
    Null or empty text counts as one empty line. Rows with the same id count as one document, and
    all rows with a null id count as one document with the lowest id.
    """
    index = index or build_line_index(docs, doc_id=doc_id, text=text)
    can_broadcast = index.key_count * BYTES_PER_KEY <= max_broadcast_bytes
    return (_probe_map_side if can_broadcast else _probe_at_shards)(
        docs, index, min_documents, doc_id, text
    )
