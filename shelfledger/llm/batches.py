"""Apply vectorized functions to DataFrame text columns in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text, so limit the size of each slice.
MAX_SLICE_BYTES = 2**20

# Spark and Python each hold several off-heap copies of a batch, and a default batch of text is tens
# of megabytes. Use a smaller batch size unless the session already configures one.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * MAX_SLICE_BYTES


def text_or_empty(column: Column | str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` not in `names` (ignoring case), quoted for special characters."""
    excluded_names = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [col(f"`{name}`") for name in escaped_names]


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most `MAX_SLICE_BYTES`.

    A text that exceeds the limit gets its own slice and is never split.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in `schema`, which `compute` returns as a mapping keyed by column name.

    `compute` receives one Arrow array per input. The first input must be a non-null string or
    binary column and determines the slice boundaries. Only the inputs are serialized to Python.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                values = compute(*batch[row_slice].flatten())
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # The worker is reused across tasks and would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # A generator expression stops the optimizer from duplicating the UDF in a downstream filter.
    return df.select(
        *columns_except(df, output_schema.names),
        inline(array(compute_udf(input_struct))),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists)), values
    )


class Words(NamedTuple):
    """The words of a text batch in order, dictionary-encoded to process each distinct word once.

    Word `i` is `distinct[codes[i]]` and belongs to the text at index `owners[i]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_pieces(cls, pieces: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        is_word = pc.not_equal(pc.binary_length(pieces.flatten()), 0)
        words = pieces.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        return cls(
            words.dictionary,
            words.indices.to_numpy().astype(np.int64),
            text_indices,
            len(pieces),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owners, minlength=self.text_count)

    def total(self, counts_by_word: np.ndarray | pa.Array) -> np.ndarray:
        """Sum counts over the words of each text, given one count per distinct word."""
        weights = np.asarray(counts_by_word)[self.codes]
        return np.bincount(self.owners, weights, self.text_count).astype(np.int64)

    def expand(self, values_by_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list of values and return the flattened values and text indices."""
        lists = values_by_word.take(self.codes)
        lengths = pc.list_value_length(lists).to_numpy()
        return lists.flatten().to_numpy(), np.repeat(self.owners, lengths)
