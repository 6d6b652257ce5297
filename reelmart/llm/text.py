"""Tokenize and dictionary-encode blocks of texts, so Python processes each distinct token only once."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelmart.llm.ragged import lengths_to_bounds
from reelmart.llm.tasks import to_binary_array, flatten_binary

# Odd multiplier for the polynomial hash that combines consecutive word hashes into an n-gram hash.
GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Chinese and Japanese do not separate words with spaces, so each character is treated as a word.
_UNSPACED = range(0x2E80, 0xA000)
_CASED_PLANES_END = 0x20000


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a block. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )[self.codes]

    def offsets(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given tokens, relative to their source texts."""
        base_offsets = self.text_starts[
            np.searchsorted(self.bounds, token_indices, "right") - 1
        ]
        return (
            self.starts[token_indices] - base_offsets,
            self.ends[token_indices] - base_offsets,
        )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def tokenize_words(texts: pa.Array) -> Tokens:
    """Extract runs of letters, marks and digits as lowercase UTF-32 tokens. Offsets are in code points."""
    code_points, bounds = _code_points(texts)
    lowered = _lowercase_table().take(code_points)
    cjk_positions = np.flatnonzero(
        (lowered >= _UNSPACED.start) & (lowered < _UNSPACED.stop)
    )
    return _tokenize_runs(
        lowered,
        lowered != 0,
        bounds,
        np.concatenate([bounds, cjk_positions, cjk_positions + 1]),
    )


def spelling(word: bytes) -> str:
    """Decode a distinct token from :func:`tokenize_words` to a string."""
    return word.decode("utf-32-le")


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace. Offsets are in bytes."""
    content, bounds = flatten_binary(pc.ascii_lower(texts))
    return _tokenize_runs(content, ~is_space(content), bounds, bounds)


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return _IS_SPACE.take(content)


def split_chunks(
    content: np.ndarray, bounds: np.ndarray, is_chunk_start: np.ndarray
) -> Tokens:
    """Split at text boundaries and wherever ``is_chunk_start`` is true, preserving all bytes."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return _build_tokens(
        to_binary_array(content, chunk_bounds),
        chunk_bounds[:-1],
        chunk_bounds[1:],
        bounds,
    )


def _tokenize_runs(
    code_units: np.ndarray, in_token: np.ndarray, bounds: np.ndarray, breaks: np.ndarray
) -> Tokens:
    """Build tokens from maximal runs of code units where ``in_token`` is true, splitting at ``breaks``."""
    is_continuation = np.zeros(len(code_units) + 1, bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[breaks] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
    return _build_tokens(
        to_binary_array(code_units[in_token], lengths_to_bounds(ends - starts)),
        starts,
        ends,
        bounds,
    )


def _build_tokens(
    values: pa.Array, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> Tokens:
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Tokens(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, bounds),
        starts,
        ends,
        bounds,
    )


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    decoded = decode_strings(texts)
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), "<u4"
    ), lengths_to_bounds(list(map(len, decoded)))


@cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to 0 for non-word characters."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    table[:_CASED_PLANES_END] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_CASED_PLANES_END))
    ]
    return table
