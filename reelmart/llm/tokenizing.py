"""Encode texts as token ids using a vocabulary from the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from itertools import chain, compress, islice
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelmart.llm.ragged import lengths_to_bounds
from reelmart.llm.tasks import to_binary_array, flatten_binary, map_blocks
from reelmart.llm.text import split_chunks, is_space, decode_strings
from reelmart.llm.worker import get_or_create_state

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Token ids are stored in binary columns as packed little-endian integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_CHUNKS = 500_000
# Matches a single complete pre-token: UTF-8 encoded Latin-1 letters with an optional leading space.
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
# Byte-level vocabularies map non-printable Latin-1 bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = np.arange(256, dtype="<u2")
_BYTE_ALPHABET[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


def vocabulary_file(name: str) -> Path:
    """Resolve ``name`` relative to ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def tokenize(docs: DataFrame, vocabulary_path: Path | str, eos_id: int) -> DataFrame:
    """Tokenize each row's full text, append ``eos_id``, and return ``doc_id`` and ``ids``.

    Null texts are treated as empty. Special token strings within a text are encoded as ordinary text.
    Only the driver needs access to ``vocabulary_path``.
    """
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_text(encoding="utf-8")
    )

    def encode_block(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = get_or_create_state(lambda: Encoder(broadcast_json.value)).encode(
            texts
        )
        return [
            to_binary_array(
                np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))
            )
        ]

    return docs.select(
        "doc_id", map_blocks(encode_block, "ids binary", "text")["ids"].alias("ids")
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per chunk and only tokenizes cache misses.

    A byte-level tokenizer never merges across pre-token boundaries, so splitting there leaves the ids
    unchanged, and most of the resulting chunks repeat. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._may_cut = (
            isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if not self._may_cut:
            return flatten_binary(self._ask(texts), TOKEN_ID_DTYPE)
        content, bounds = flatten_binary(texts)
        chunks = split_chunks(content, bounds, _find_safe_boundaries(content))
        ids, chunk_bounds = flatten_binary(
            self._recall(chunks.distinct).take(chunks.codes), TOKEN_ID_DTYPE
        )
        return ids, chunk_bounds[chunks.bounds]

    def _recall(self, wanted: list[bytes]) -> pa.Array:
        if len(self._known) > _REMEMBERED_CHUNKS:
            # Frequent chunks tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _REMEMBERED_CHUNKS // 2))
        cached_ids = pa.array(list(map(self._known.get, wanted)), pa.large_binary())
        cache_misses = list(compress(wanted, np.asarray(cached_ids.is_null())))
        new_ids = self._learn(cache_misses)
        self._known.update(zip(cache_misses, np.asarray(new_ids)))
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _learn(self, chunks: list[bytes]) -> pa.Array:
        chunk_array = pa.array(chunks, pa.large_binary())
        is_plain = np.asarray(pc.match_substring_regex(chunk_array, _PLAIN_WORD))
        ids = pc.replace_with_mask(
            chunk_array, is_plain, self._merge(compress(chunks, is_plain))
        )
        return pc.replace_with_mask(
            ids, ~is_plain, self._ask(chunk_array.filter(~is_plain))
        )

    def _merge(self, words: Iterable[bytes]) -> pa.Array:
        """Encode plain words with BPE merges only. They need no pre-tokenization, which more than halves the time."""
        lines = (
            _BYTE_ALPHABET.take(np.frombuffer(b"\n".join(words), np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = list(
            map(
                self._model.tokenize,
                filter(None, lines.split(chr(_BYTE_ALPHABET[ord("\n")]))),
            )
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), TOKEN_ID_DTYPE
        )
        return to_binary_array(ids, lengths_to_bounds(list(map(len, tokens))))

    def _ask(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decode_strings(texts)
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.large_binary(),
        )


def _find_safe_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token regardless of context.

    These are an ASCII non-letter after a Latin letter, whitespace after visible ASCII, and the start
    of a line when the previous line ends in visible ASCII.
    """
    lowered = content | 0x20
    is_ascii_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    is_letter_end = is_ascii_letter.copy()
    # 0xC3 is the UTF-8 lead byte for U+00C0 to U+00FF, all letters except the multiplication and division signs.
    is_letter_end[1:] |= (
        (content[:-1] == 0xC3) & (content[1:] & 0xC0 == 0x80) & (lowered[1:] != 0xB7)
    )
    is_visible = (content > 0x20) & (content < 0x7F)
    is_boundary = np.zeros(len(content), bool)
    is_boundary[1:] = is_letter_end[:-1] & (content[1:] < 0x80) & ~is_ascii_letter[1:]
    is_boundary[1:] |= is_visible[:-1] & is_space(content[1:])
    is_boundary[2:] |= (
        is_visible[:-2]
        & (content[1:-1] == ord("\n"))
        & (is_visible[2:] | (content[2:] == 0xC3))
    )
    return is_boundary
