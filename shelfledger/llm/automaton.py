"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The DFA
starts as a single state with a self-loop for every base symbol. Each merge of `left` and `right`
then updates it as follows:

- each path that reads `left` then `right` gains a merged-token transition to the same end state;
- transitions on `left` are redirected to a copy of their target with no transition on `right`.

A dense transition table would have billions of entries. Two properties compress it to megabytes.
First, all transitions on a token share one target state. Second, when each token is numbered just
before its right extensions (latest first), a merge disallows one contiguous range of columns.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfledger.llm.batches import lengths_to_offsets

Merge = tuple[int, int, int]

START_STATE = 0
NONE = -1


def _assign_table_columns(
    merges: Sequence[Merge], size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the width of the column range each merge disallows.

    The range starts at `right` and includes the tokens that later merges extend it into. A merge of
    two identical tokens also disallows its own result, since BPE pairs repeats from left to right.
    """
    widths = [1] * size
    disallowed_widths = []
    offsets = {}
    for left, right, merged in reversed(merges):
        if merged in offsets or left in offsets or right in offsets:
            raise ValueError(
                "Each token must be made by one merge, before any merge uses it."
            )
        offsets[merged] = widths[left]
        widths[left] += widths[merged]
        disallowed_widths.append(widths[right])
    columns, next_column = [0] * size, 0
    for token in range(size):
        if token not in offsets:
            columns[token], next_column = next_column, next_column + widths[token]
    for left, _, merged in merges:
        columns[merged] = columns[left] + offsets[merged]
    return columns, disallowed_widths[::-1]


def _remove_transitions(row: array, start: int, stop: int) -> array:
    """Return a copy of a table row with the transitions in columns [start, stop) removed."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, stop)
    bounds = [bound for bound, index in ((start, lo), (stop, hi)) if index % 2 == 0]
    return row[:lo] + array(row.typecode, bounds) + row[hi:]


class TokenTrie:
    """A trie over the tokens' base symbols, used to find matching tokens at each input position."""

    def __init__(self, token_symbols: dict[int, tuple[int, ...]], size: int):
        nodes = {symbols: token for token, symbols in token_symbols.items()}
        children: dict[int, int] = {}
        self._size = size
        self.lengths = np.ones(size, np.int64)
        self.next_shorter = np.full(size, NONE)
        for token, symbols in token_symbols.items():
            node, self.lengths[token] = symbols[0], len(symbols)
            for i in range(1, len(symbols)):
                if node < size:
                    self.next_shorter[token] = node
                # A token's node ID is its token ID. Non-token prefixes get higher IDs.
                child = nodes.setdefault(symbols[: i + 1], size + len(nodes))
                children[node * size + symbols[i]] = child
                node = child
        self._edges = pd.Index(list(children), np.int64)
        self._children = np.array(list(children.values()), np.int64)

    def longest(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position, without crossing word boundaries."""
        longest_matches = symbols.copy()
        ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            next_symbols = symbols.take(starts + depth, mode="clip")
            edges = self._edges.get_indexer(nodes * self._size + next_symbols)
            can_extend = (edges != NONE) & (starts + depth < ends[starts])
            starts = starts[can_extend]
            nodes = self._children[edges[can_extend]]
            depth = depth + 1
            is_token = nodes < self._size
            longest_matches[starts[is_token]] = nodes[is_token]
        return longest_matches


class TokenAutomaton:
    """A DFA compiled from BPE merges over token IDs less than `size`.

    The transition table is stored as alternating start and end indices of its disallowed ranges,
    in row-major order.
    """

    def __init__(self, merges: Sequence[Merge], size: int):
        columns, disallowed_widths = _assign_table_columns(merges, size)
        merged_tokens = {merged for _, _, merged in merges}
        token_symbols = {
            token: (token,) for token in range(size) if token not in merged_tokens
        }
        rows = [array("H" if size < 2**16 else "I")]
        targets = [START_STATE] * size
        for (left, right, merged), width in zip(merges, disallowed_widths):
            row, column = rows[targets[left]], columns[right]
            # A merge never applies if earlier merges prevent its tokens from being adjacent.
            if (
                left in token_symbols
                and right in token_symbols
                and bisect_right(row, column) % 2 == 0
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                targets[merged], targets[left] = targets[right], len(rows)
                rows.append(_remove_transitions(row, column, column + width))

        reachable_states, state_ids = np.unique(
            [START_STATE, *targets], return_inverse=True
        )
        self._targets = state_ids[1:]
        self._columns = np.array(columns)
        self._width = size + 1
        index_dtype = np.min_scalar_type(len(reachable_states) * self._width)
        reachable_rows = (
            np.array(rows[state], index_dtype) for state in reachable_states
        )
        self._gaps = np.concatenate(
            [row + state * self._width for state, row in enumerate(reachable_rows)]
        )
        self._spellings = TokenTrie(token_symbols, size)

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition on the corresponding token."""
        flat_indices = (states * self._width + self._columns[tokens]).astype(
            self._gaps.dtype
        )
        return np.searchsorted(self._gaps, flat_indices, "right") % 2 == 0

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the tokens on the unique DFA path that matches each word's base symbols.

        The search is vectorized across words. It tries longer tokens first and backtracks when no
        transition exists. Every prefix of a word also has a unique path, so no position is reached
        twice and the running time is linear in the word length.
        """
        lengths = self._spellings.lengths
        next_shorter = self._spellings.next_shorter
        longest_matches = self._spellings.longest(symbols, offsets)
        # Store each token on the path at the position of its last symbol.
        path = np.full(len(symbols), NONE)
        starts, ends = offsets[:-1], offsets[1:]
        positions = starts.copy()
        tokens = longest_matches[starts]
        while len(positions):
            states = np.where(
                positions == starts, START_STATE, self._targets[path[positions - 1]]
            )
            allowed = self.has_arcs(states, tokens)
            positions += lengths[tokens] * allowed
            path[positions[allowed] - 1] = tokens[allowed]
            tokens = np.where(
                allowed,
                longest_matches.take(positions, mode="clip"),
                next_shorter[tokens],
            )
            while len(backtrack_indices := np.flatnonzero(tokens == NONE)):
                popped_tokens = path[positions[backtrack_indices] - 1]
                path[positions[backtrack_indices] - 1] = NONE
                positions[backtrack_indices] -= lengths[popped_tokens]
                tokens[backtrack_indices] = next_shorter[popped_tokens]
            active = positions < ends
            positions = positions[active]
            tokens = tokens[active]
            starts = starts[active]
            ends = ends[active]
        is_token_end = path != NONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_end)[offsets],
            path[is_token_end].astype(np.uint32),
        )
