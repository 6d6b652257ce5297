"""Test winnowing against a brute-force reference and verify its match detection guarantee."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from reelmart.llm import jobs
from reelmart.llm.winnowing import (
    fingerprint_documents,
    format_fingerprint,
    jaccard_similarity,
    matching_positions,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, collect_as_dict, get_physical_plan


def brute_force_fingerprints(hashes, k, window):
    def hash_kgram(values):
        shifted = (value % 2**64 << bits for bits, value in enumerate(reversed(values)))
        unsigned = reduce(xor, (value % 2**64 | value >> 64 for value in shifted))
        return unsigned - (unsigned >> 63 << 64)

    kgram_hashes = [
        hash_kgram(hashes[start : start + k])
        for start in range(max(len(hashes) - k + 1, 1))
    ]
    windows = (
        range(len(kgram_hashes))[start : start + window]
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    )
    return [
        (kgram_hashes[pos], pos)
        for pos in sorted(
            {min(indices[::-1], key=kgram_hashes.__getitem__) for indices in windows}
        )
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 4), (20, 3)])
def test_fingerprints_match_brute_force_with_rightmost_ties(spark, k, window):
    rng = random.Random(k)
    texts = [
        " ".join(rng.choices(words, k=length))
        for length in range(1, 60)
        for words in ("a", "ab", "abcdefg")
    ]
    hashes_col = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    for fingerprint, word_hashes in (
        make_documents_df(spark, texts)
        .select(winnow("text", k, window), hashes_col)
        .collect()
    ):
        assert fingerprint == brute_force_fingerprints(word_hashes, k, window)


def test_detects_shared_passages_at_guarantee_threshold(spark):
    texts = [
        f"{generate_text(-seed, prefix_len)} {generate_text(seed, 12)} {generate_text(prefix_len, 9)}"
        for seed in range(100, 300)
        for prefix_len in (3, 20)
    ]
    fingerprints = collect_as_dict(
        fingerprint_documents(make_documents_df(spark, texts)), "doc_id", "fingerprint"
    )
    for doc_id in range(0, len(texts), 2):
        shifted = {
            (value, position + 17)
            for value, position in fingerprints[doc_id]
            if 3 <= position <= 10
        }
        assert shifted & set(fingerprints[doc_id + 1])


def test_matching_positions_returns_first_occurrence_of_each_shared_hash(spark):
    reordered_pair = (
        f"{generate_text(1, 30)} {generate_text(2, 50)} {generate_text(1, 30)}",
        f"{generate_text(2, 50)} {generate_text(3, 9)} {generate_text(1, 30)}",
    )
    pairs = [
        reordered_pair,
        ("a " * 50_000, "b " * 20 + "a " * 50_000),
        (generate_text(1, 30), None),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        winnow("a").alias("a"), winnow("b").alias("b")
    )
    rows = fingerprints_df.select("a", "b", matching_positions("a", "b")).collect()
    for left, right, actual in rows:
        left_positions, right_positions = dict(left[::-1]), dict(right[::-1])
        assert actual == sorted(
            (left_positions[value], right_positions[value])
            for value in left_positions.keys() & right_positions.keys()
        )
    # The three passages start at 0, 30 and 80 in the left text, and at 59, 0 and 59 in the right text.
    assert {right - left for left, right in rows[0][2]} == {59 - 0, 0 - 30, 59 - 80}


def test_job_fingerprints_every_row(spark, tmp_path):
    expected_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), k=3, window=4
    ).select("doc_id", "fingerprint")
    result_df = jobs.fingerprint_corpus(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_ROWS), k=3, window=4
    )
    assert (
        result_df.count() == len(EDGE_CASE_ROWS)
        and result_df.exceptAll(expected_df).isEmpty()
    )


def test_jaccard_similarity_measures_overlap_ignoring_case_and_punctuation(spark):
    text = generate_text(1, 600)
    candidates = [
        text.upper().replace(" ", ",\n"),
        f"{generate_text(1, 400)} {generate_text(2, 200)}",
        generate_text(2, 600),
    ]
    pairs = [(text, candidate) for candidate in candidates]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, "?!"), ("", "word")], "a string, b string"
    )
    similarities = [
        value
        for (value,) in pairs_df.select(
            jaccard_similarity(winnow("a"), winnow("b"))
        ).collect()
    ]
    assert similarities == [1, pytest.approx(0.5, abs=0.07), 0, 1, 0]


def test_fingerprints_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    fingerprints_df = fingerprint_documents(docs_df)
    assert to_multiset(fingerprints_df.drop("fingerprint")) == to_multiset(
        docs_df.drop("fingerprint")
    )
    fingerprints = collect_as_dict(
        fingerprints_df, "text", format_fingerprint("fingerprint")
    )
    assert {text for text, fingerprint in fingerprints.items() if not fingerprint} == {
        None,
        "",
        " \t\r\n",
        "!!! ... ???",
    }
    assert (
        int(fingerprints[generate_text(0, 40_000)].split()[-1].partition(":")[0])
        >= 40_000 - 12
    )
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("regexp_extract_all") == 1
    )
