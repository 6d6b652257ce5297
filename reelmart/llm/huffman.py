"""Length-limited canonical Huffman coding, vectorized over independent blocks."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelmart.llm.ragged import lengths_to_bounds

# A code plus its offset within the first byte (up to seven bits) must fit in one 32-bit read.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Unused symbols get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by symbol.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_symbols)} symbols codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = merged = counts[used_symbols].astype(np.int64)
    leaf_flags = [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        packages = merged[:-1:2] + merged[1::2]
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        leaf_flags.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_flags):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class EncodedRows(NamedTuple):
    """Encoded bytes, with their row boundaries and the bit offset of each symbol."""

    content: np.ndarray
    bounds: np.ndarray
    bit_offsets: np.ndarray


class CanonicalCode:
    """A canonical prefix code built from code lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        # Number of maximum-width bit patterns that have each code as a prefix.
        self._patterns = 1 << (self._width - lengths[self._symbols].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._symbols] = (
            lengths_to_bounds(self._patterns)[:-1].astype(np.uint64) << 64 - self._width
        )

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> EncodedRows:
        """Encode each row starting at a byte boundary, most significant bit first."""
        unpadded_offsets = lengths_to_bounds(self.lengths[symbols])
        byte_bounds = lengths_to_bounds(-(-np.diff(unpadded_offsets[bounds]) // 8))
        offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_bounds - unpadded_offsets[bounds])[:-1], np.diff(bounds)
        )

        # A code spans at most two 32-bit words. Codes never overlap, so summing them is a bitwise OR.
        shifted_codes = self._left_aligned[symbols] >> (offsets & 31).astype(np.uint64)
        n_words = byte_bounds[-1] // 4 + 2
        words = np.bincount(offsets >> 5, shifted_codes >> 32, n_words)
        words[1:] += np.bincount(offsets >> 5, shifted_codes & 0xFFFFFFFF, n_words)[:-1]
        return EncodedRows(
            words.astype(">u4").view(np.uint8)[: byte_bounds[-1]], byte_bounds, offsets
        )

    def decode(
        self, content: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode all blocks, where block ``i`` has ``counts[i]`` symbols starting at bit ``checkpoints[i]``.

        Each step decodes the next symbol of every block with one table lookup.
        """
        padded = np.concatenate([content, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(content) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        offsets = checkpoints.astype(np.int64)
        entries = np.empty((counts.max(initial=0), len(counts)), np.uint32)
        for entry in entries:
            lookahead = windows.take(offsets >> 3, mode="clip") << (offsets & 7).astype(
                np.uint32
            )
            entry[:] = self._table.take(lookahead >> 32 - self._width)
            offsets += entry & 31
        return entries.T[np.arange(len(entries)) < counts[:, None]] >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each bit pattern to its first symbol, with the code length in the low five bits."""
        entries = np.repeat(
            self._symbols << 5 | self.lengths[self._symbols], self._patterns
        )
        return np.pad(entries.astype(np.uint32), (0, (1 << self._width) - len(entries)))
