"""Encode text to BPE token IDs with a compiled automaton, and decode IDs back to text.

Each text's IDs are packed into one binary value of little-endian unsigned 32-bit integers, the
format that training data loaders read: `numpy.frombuffer(value, "<u4")`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from shelfledger.llm.automaton import TokenAutomaton
from shelfledger.llm.batches import (
    lengths_to_offsets,
    text_or_empty,
    with_arrow_columns,
)
from shelfledger.llm.vocabulary import Vocabulary, byte_alphabet

ID_TYPE = np.dtype("<u4")


class Encoder:
    """Pre-tokenizes texts and encodes each distinct word with the automaton."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = TokenAutomaton(vocabulary.merges.tolist(), vocabulary.size)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs for each text."""
        words = self._vocabulary.pre_tokens(texts)
        ids_by_word = self._automaton.encode(*self._vocabulary.symbols(words.distinct))
        ids, text_indices = words.expand(ids_by_word)
        split_indices = np.searchsorted(text_indices, np.arange(1, len(texts)))
        return [
            text_tokens.tobytes()
            for text_tokens in np.split(ids.astype(ID_TYPE, copy=False), split_indices)
        ]


class Decoder:
    """Decodes token IDs by looking up the bytes of each token.

    The lookup is independent of the automaton state, so it also decodes model-sampled sequences
    that BPE would never produce.
    """

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"The {vocabulary.decoder} decoder is not supported.")
        alphabet = byte_alphabet()
        token_bytes: list[bytes | None] = [None] * (vocabulary.size + 1)
        for token, token_id in (vocabulary.ids | vocabulary.special_ids).items():
            is_byte_level = vocabulary.decoder and all(
                map(alphabet.__contains__, token)
            )
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._labels = pa.array(token_bytes, pa.binary())
        self._separator = b"" if vocabulary.decoder else b" "

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each packed sequence of token IDs to text."""
        ids = np.frombuffer(b"".join(packed_ids.to_pylist()), ID_TYPE)
        offsets = lengths_to_offsets(
            pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize
        )
        token_bytes = self._labels.take(np.minimum(ids, len(self._labels) - 1))
        if token_bytes.null_count:
            offsets = lengths_to_offsets(np.asarray(token_bytes.is_valid()))[offsets]
            token_bytes = token_bytes.drop_null()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), self._separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize documents, adding packed `token_ids` and an `n_tokens` count.

    The IDs match the `tokenizers` library without added tokens, truncation or padding. Special
    tokens in the text map to their IDs. Null or empty text produces no IDs. `with_decoded` also
    adds the output of `decode`, without needing a second Python worker per task.
    """
    vocabulary = Vocabulary(tokenizer_path)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary) if with_decoded else None

    def encode_batch(texts: pa.Array) -> dict:
        packed_ids = pa.array(encoder.encode(texts), pa.binary())
        return {
            "token_ids": packed_ids,
            "n_tokens": pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize,
            "decoded": decoder and decoder.decode(packed_ids),
        }

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return with_arrow_columns(docs, encode_batch, schema, text_or_empty(text_column))


def decode(
    df: DataFrame, tokenizer_path: str, token_ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token IDs, including special tokens, into a `decoded` column.

    As in the `tokenizers` library, a tokenizer with a byte-level decoder restores the original
    text, one without a decoder returns space-separated token strings, and unknown IDs are skipped.
    Null or empty input decodes to an empty string.
    """
    decoder = Decoder(Vocabulary(tokenizer_path))
    packed_ids = coalesce(token_ids_column, lit(b""))
    return with_arrow_columns(
        df,
        lambda batch: {"decoded": decoder.decode(batch)},
        "decoded string",
        packed_ids,
    )
