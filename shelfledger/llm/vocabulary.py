"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library.

This module handles pre-tokenization; `token_counts` and `automaton` apply the BPE merges. The
library itself is used only for its Unicode tables, which differ from Python's.
"""

import json
import os
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from shelfledger.llm.batches import Words, lengths_to_offsets

# The built-in split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
UNICODE_CLASS = r"\\p\{\w+\}|\\[sSdDwW]"

# Latin letters and common punctuation, for which normalization is just lowercasing.
PLAIN_CHARACTERS = "".join(map(chr, [*range(0x300), *range(0x2010, 0x2028)]))
PLAIN_TEXT = re.compile(f"[{re.escape(PLAIN_CHARACTERS)}]*")

# A tokenizer file is accepted only if this module and the library split this text identically.
PROBE_TEXT = f"It's  one,\n\ntwo of the\t345.\r\n  Six \xa0seven {PLAIN_CHARACTERS} \n"

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 bytes keep their character; others use U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def _expand_unicode_classes(pattern: str, texts: Sequence[str]) -> re.Pattern:
    """Compile `pattern` with each Unicode class expanded to its members that occur in `texts`."""
    code_points = np.frombuffer(
        "".join([string.printable, *texts]).encode("utf-32-le"), "<u4"
    )
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    alphabet = "".join(map(chr, np.flatnonzero(is_present)))

    def expand_class(class_match: re.Match) -> str:
        members = Split(Regex(class_match[0]), "removed", invert=True).pre_tokenize_str(
            alphabet
        )
        return re.escape("".join(character for character, _ in members))

    def to_character_set(part: re.Match) -> str:
        return re.sub(
            UNICODE_CLASS,
            expand_class,
            part[0] if part[0][0] == "[" else f"[{part[0]}]",
        )

    return re.compile(re.sub(rf"\[[^]]*\]|{UNICODE_CLASS}", to_character_set, pattern))


class Vocabulary:
    """Tokens, merges and pre-tokenization rules, loaded eagerly from a tokenizer file.

    `merges` holds one row of (left, right, merged) token ids per merge, in priority order.
    Raises `ValueError` if the file's tokenization cannot be reproduced exactly.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text("utf-8"))
        model, alphabet = spec["model"], byte_alphabet()
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE model")
        if not spec["pre_tokenizer"] or not alphabet.keys() <= model["vocab"].keys():
            raise ValueError(f"{path} is not a byte-level tokenizer")
        if any(
            token[key]
            for token in spec["added_tokens"]
            for key in UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError(
                f"{path} has added tokens that depend on their surroundings"
            )

        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*self.ids.values(), *self.special_ids.values()]) + 1
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.decoder: str | None = spec["decoder"] and spec["decoder"]["type"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        triples = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.merges = np.array(triples, np.int64).reshape(-1, 3)

        byte_to_char = sorted(alphabet, key=alphabet.get)
        self._byte_ids = np.array([self.ids[char] for char in byte_to_char])
        self._last_byte_ids = np.array(
            [self.ids[char + self.word_end] for char in byte_to_char]
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        first_step = spec["pre_tokenizer"].get(
            "pretokenizers", [spec["pre_tokenizer"]]
        )[0]
        self._pattern = first_step.get("pattern", {}).get("Regex", BYTE_LEVEL_PATTERN)

        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        reference = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = reference.normalizer
        normalized = (
            self._normalizer.normalize_str(PROBE_TEXT)
            if self._normalizer
            else PROBE_TEXT
        )
        expected = [
            word for word, _ in reference.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        actual = [word.encode() for word in self._cut([PROBE_TEXT])[0]]
        if [
            "".join(byte_to_char[byte] for byte in word) for word in actual
        ] != expected:
            raise ValueError(f"{path} normalises or splits text in an unknown way")

    def _normalized(self, text: str) -> str:
        if not self._normalizer:
            return text
        return (
            text.lower()
            if PLAIN_TEXT.fullmatch(text)
            else self._normalizer.normalize_str(text)
        )

    def _cut(self, texts: Sequence[str]) -> list[list[str]]:
        # After the split, regular text is at even indices and special tokens at odd indices.
        split_texts = [self._special.split(text) for text in texts]
        normalized = [
            self._normalized(part) for parts in split_texts for part in parts[::2]
        ]
        matches = map(
            _expand_unicode_classes(self._pattern, normalized).findall, normalized
        )
        words_per_text = []
        for parts in split_texts:
            words_per_text.append(next(matches))
            for special_token in parts[1::2]:
                words_per_text[-1] += [special_token, *next(matches)]
        return words_per_text

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into words for BPE merging. Each special token is a separate word."""
        return Words.of_pieces(
            pa.array(self._cut(texts.to_pylist()), pa.list_(pa.string()))
        )

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the words before merging, and the word offsets.

        A word has one id per byte, and its last id includes the end-of-word suffix. A special
        token maps to a single id.
        """
        special_indices = pc.index_in(
            words, pa.array(list(self.special_ids), pa.string())
        )
        is_special = np.asarray(special_indices.is_valid())
        words = pc.if_else(is_special, "?", words)
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0]
        byte_values = np.frombuffer(joined.as_buffer(), np.uint8)
        last_indices = offsets[1:] - 1
        symbols = self._byte_ids[byte_values]
        symbols[last_indices] = self._last_byte_ids[byte_values[last_indices]]
        special_ids = np.array(list(self.special_ids.values()), np.int64)
        symbols[last_indices[is_special]] = special_ids[
            special_indices.drop_null().to_numpy()
        ]
        return symbols, offsets

    def words(self) -> pa.Array:
        """Decode the potential whole-word tokens: full characters plus the end-of-word suffix."""
        alphabet, suffix = byte_alphabet(), self.word_end
        stems = (
            token.removesuffix(suffix) for token in self.ids if token.endswith(suffix)
        )
        encoded = (
            bytes(map(alphabet.get, stem))
            for stem in stems
            if set(stem) <= alphabet.keys()
        )
        texts = {data.decode(errors="replace") for data in encoded if data}
        return pa.array(sorted(texts | self.special_ids.keys()), pa.string())
