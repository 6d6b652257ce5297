"""Test batched text splitting and tokenization against per-text reference implementations."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from reelmart.llm import tokenizing
from reelmart.llm.tasks import iter_blocks
from reelmart.llm.text import tokenize_whitespace, spelling, tokenize_words
from tests.llm.support import EDGE_CASE_TEXTS


def generate_random_texts(count):
    rng = random.Random(count)
    alphabet = [
        *"ab Zé×÷ßÀ'st\n\r\t\v\x1c\x85\xa0 .,1²中🎬\0\x7f",
        "\N{COMBINING ACUTE ACCENT}",
        "  ",
        "'ll",
    ]
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(count)
    ] + EDGE_CASE_TEXTS


def split_by_bounds(values, bounds):
    return [list(values[start:stop]) for start, stop in pairwise(bounds)]


def test_word_tokens_and_offsets_match_regex():
    texts = generate_random_texts(2000)
    tokens = tokenize_words(pa.array(texts))
    words = [spelling(tokens.distinct[code]) for code in tokens.codes]
    actual = zip(words, *tokens.offsets(np.arange(len(words))))
    pattern = regex.compile(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+")
    assert split_by_bounds(list(actual), tokens.bounds) == [
        [
            ("".join(char.lower()[0] for char in match[0]), *match.span())
            for match in pattern.finditer(text or "")
        ]
        for text in texts
    ]


def test_whitespace_tokenizer_lowercases_and_splits_ascii_only():
    texts = generate_random_texts(2000)
    tokens = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    actual = [tokens.distinct[code] for code in tokens.codes]
    assert split_by_bounds(actual, tokens.bounds) == [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]


def test_blocks_cover_all_values_and_respect_target_size():
    values = pa.array(["x" * 30, None, "", "x" * 500, *["x" * 40] * 20])
    parts = [values[block].to_pylist() for block in iter_blocks(values, 100)]
    assert sum(parts, []) == values.to_pylist()
    assert all(sum(len(value or "") for value in part[:-1]) < 100 for part in parts)


def test_cached_chunk_encoding_matches_full_text_encoding(
    vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_CHUNKS", 100)
    encoder = tokenizing.Encoder(vocabulary.read_text())
    for texts in (generate_random_texts(5000), generate_random_texts(300), [None], []):
        assert split_by_bounds(*encoder.encode(pa.array(texts, pa.string()))) == list(
            map(encode, texts)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizing.vocabulary_file("word_bpe_49k.json")
    texts = ["It's  Two\nWords.", ""]
    expected = [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        split_by_bounds(*tokenizing.Encoder(path.read_text()).encode(pa.array(texts)))
        == expected
    )


@pytest.mark.parametrize("content", [b"a\xff b", b"caf\xc3 \xa9\xc3"])
def test_replaces_invalid_utf8_bytes(vocabulary, encode, content):
    # Deliberately build a string array containing invalid UTF-8.
    texts = pa.array([content]).view(pa.string())
    assert list(tokenizing.Encoder(vocabulary.read_text()).encode(texts)[0]) == encode(
        content.decode(errors="replace")
    )
    assert (
        len(tokenize_words(texts).codes) and len(tokenize_whitespace(texts).codes) == 2
    )
