"""Test trie-based token counts against brute-force segmentation."""

import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from reelmart.llm import jobs, token_counts
from reelmart.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_pretokens,
    count_tokens,
)
from reelmart.llm.tokenizing import PIECE_VOCABULARY, vocabulary_file
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import to_multiset, collect_as_dict, get_physical_plan

PIECES = {
    " ": -2.03,
    "a": -3.1,
    "b": -3.27,
    "ab": -4.5,
    " a": -5.9,
    "bab": -6.01,
    "aaaa": -4.7,
    " abé": -9.3,
}
MODEL = UnigramModel(PIECES)


def enumerate_segmentations(word):
    """Yield the score and token count of every segmentation of a word."""
    if not word:
        yield 0.0, 0
        return
    n_bytes = len(word[0].encode())
    prefixes = [(1, n_bytes * MODEL.byte_score, n_bytes)]
    prefixes += [
        (len(piece), score, 1)
        for piece, score in PIECES.items()
        if word.startswith(piece)
    ]
    for length, score, count in prefixes:
        yield from (
            (score + suffix_score, count + suffix_count)
            for suffix_score, suffix_count in enumerate_segmentations(word[length:])
        )


def split_words(text):
    return re.findall(r"\s+\S*", f" {text}", re.ASCII) if text else []


def test_counts_match_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice(" \n") + "".join(rng.choices("aaabbé ", k=rng.randint(0, 7)))
            for _ in range(9)
        )
        for _ in range(60)
    ]
    for doc_id, *actual in count_tokens(
        make_documents_df(spark, texts), MODEL
    ).collect():
        scores, counts = zip(
            *(max(enumerate_segmentations(word)) for word in split_words(texts[doc_id]))
        )
        assert actual == [len(counts), sum(counts), pytest.approx(sum(scores))]

    word_counts = Counter(word for text in texts for word in split_words(text))
    expected = [
        (word, count, max(enumerate_segmentations(word))[1])
        for word, count in word_counts.items()
    ]
    assert to_multiset(
        count_pretokens(make_documents_df(spark, texts), MODEL)
    ) == to_multiset(expected)


def test_trie_reuses_shared_prefixes_and_gives_same_counts_after_reset(monkeypatch):
    trie = PrefixTrie(MODEL)
    words = [b" abab", b" abaa", b" ab"]
    counts = trie.measure(words)[0].tolist()
    assert len(trie) == 6
    monkeypatch.setattr(token_counts, "_MOST_NODES", 2)
    assert [trie.measure([word])[0][0] for word in words] == counts and len(trie) == 3


def test_breaks_score_ties_by_longest_final_piece():
    assert PrefixTrie(UnigramModel({"a": -1, "aa": -2})).measure([b"aaaa"])[0] == [2]


def test_counts_edge_case_rows_without_truncation(spark):
    counts_df = count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), MODEL)
    expected = [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(counts_df.select("doc_id", "n_pretokens")) == to_multiset(
        expected
    )
    counts = collect_as_dict(counts_df, "doc_id", "n_tokens")
    assert (counts[0], counts[1], counts[7]) == (0, 0, 1 + 30_000 // 4)
    assert count_tokens(make_documents_df(spark, []), MODEL).isEmpty()
    assert to_multiset(
        count_tokens(make_documents_df(spark, [None]), MODEL)
    ) == to_multiset([(0, 0, 0, 0.0)])


def test_job_token_total_is_close_to_sentencepiece(spark, sample_dir):
    texts = [doc["text"] for doc in read_sample_rows(sample_dir, "documents")]
    reference_ids = SentencePieceProcessor(
        model_file=str(vocabulary_file(PIECE_VOCABULARY))
    ).encode(texts)
    counts = collect_as_dict(
        jobs.count_document_tokens(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert len(counts) == len(texts) and sum(counts.values()) == pytest.approx(
        sum(map(len, reference_ids)), rel=0.05
    )


def test_count_tokens_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        count_tokens(spark.read.parquet(f"{sample_dir}/documents.parquet"), MODEL)
    )
