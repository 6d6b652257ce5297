"""Test that length-limited Huffman codes are optimal and token files round-trip losslessly."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import jobs
from reelmart.llm.huffman import CanonicalCode, code_lengths
from reelmart.llm.ragged import lengths_to_bounds, subdivide
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.tokenizing import TOKEN_ID_DTYPE, tokenize
from reelmart.sources.folders import Folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "token files"))


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    feasible = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in feasible
    assert lengths[1:] @ np.array(counts) == (np.array(feasible) @ counts).min()


def test_codes_are_canonical():
    # The codes are 10, 0, 110 and 111, and the row is padded to a byte boundary.
    encoded = CanonicalCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.arange(4), np.array([0, 4])
    )
    assert encoded.content.tolist() == [0b10011011, 0b10000000]


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="5 symbols"):
        code_lengths(np.ones(5), 2)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=40), max_size=6),
    st.sampled_from([6, 11, 18]),
)
def test_blocks_decode_independently_from_checkpoints(rows, max_bits):
    code = CanonicalCode(code_lengths(2 ** np.arange(40), max_bits))
    symbols = np.array(sum(rows, []), int)
    bounds = lengths_to_bounds([len(row) for row in rows])
    encoded, (block_bounds, _) = code.encode(symbols, bounds), subdivide(bounds, 7)
    checkpoints = encoded.bit_offsets[block_bounds[:-1]]
    counts = np.diff(block_bounds)
    assert (
        code.decode(encoded.content, checkpoints, counts).tolist() == symbols.tolist()
    )
    last_block = code.decode(encoded.content, checkpoints[-1:], counts[-1:])
    assert last_block.tolist() == symbols[len(symbols) - counts[-1:].sum() :].tolist()


def test_edge_case_documents_round_trip_in_order(spark, folder, vocabulary, encode):
    write_token_files(
        tokenize(make_documents_df(spark, EDGE_CASE_ROWS), vocabulary, 0),
        folder,
        max_bits=10,
    )
    rows = read_token_files(folder).sort("start").collect()
    expected = [
        (doc_id, np.array([*encode(text), 0], TOKEN_ID_DTYPE).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert to_multiset(read_token_files(folder, (2, 3))) == to_multiset(
        row for row in rows if row.doc_id in (2, 3)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, b""), (3, bytes(8))]], ids=["no_rows", "one_symbol"]
)
def test_degenerate_tables_round_trip(spark, folder, rows):
    tokenized_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    write_token_files(tokenized_df.selectExpr("*", "1 AS key", "1 AS shard"), folder)
    assert to_multiset(read_token_files(folder).select("doc_id", "ids")) == to_multiset(
        (doc_id, ids or b"") for doc_id, ids in rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokenized_df, folder)


def test_ignores_orphan_files_and_detects_corruption(spark, folder, vocabulary):
    write_token_files(
        tokenize(make_documents_df(spark, [generate_text(1, 500)]), vocabulary, 0),
        folder,
    )
    (file,) = Path(folder.path, "files").iterdir()
    content = file.read_bytes()
    file.with_name("000001-of-a-lost-task.huff").write_bytes(content)
    assert read_token_files(folder).count() == 1
    # Deliberately corrupt the file by flipping one bit.
    file.write_bytes(content[:-1] + bytes([content[-1] ^ 0x80]))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(folder).collect()


def test_job_stores_all_sample_documents_near_entropy_bound(
    spark, sample_dir, target, encode
):
    docs = sorted(
        (doc["doc_id"], [*encode(doc["text"]), 0])
        for doc in read_sample_rows(sample_dir, "documents")
    )
    *starts, total = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, TOKEN_ID_DTYPE)))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert to_multiset(jobs.store_token_ids(spark, sample_dir, target)) == to_multiset(
        expected
    )

    _, counts = np.unique(np.concatenate([ids for _, ids in docs]), return_counts=True)
    entropy_bytes = -(counts * np.log2(counts / total)).sum() / 8
    assert (
        spark.read.parquet(f"{target}/manifest").groupBy().sum("length").first()[0]
        < 1.06 * entropy_bytes
    )
