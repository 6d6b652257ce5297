"""Test that sequence packing preserves tokens, avoids overlaps and is about as dense as best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm import best_fit, jobs
from reelmart.llm.packing import assemble_sequences, split_documents, pack_pieces
from reelmart.llm.tokenizing import TOKEN_ID_DTYPE, tokenize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
)
from tests.support import to_multiset


def best_fit_decreasing(sizes, capacity):
    gaps = []
    for size in sorted(sizes, reverse=True):
        gap_index = bisect_left(gaps, size)
        insort(
            gaps, (gaps.pop(gap_index) if gap_index < len(gaps) else capacity) - size
        )
    return len(gaps)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *expected, total = accumulate(lengths, initial=0)
        assert list(offsets) == expected and total <= capacity
    return len(sequences)


def expected_pieces(doc_id, ids, capacity):
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for piece_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield doc_id, piece_index, start, end - start, np.array(
            ids[start:end], TOKEN_ID_DTYPE
        ).tobytes()


def make_lengths_df(spark, sizes):
    return spark.createDataFrame([(size,) for size in sizes], "length long")


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: int(rng.lognormvariate(5, 1)) % 1024 + 1,
        lambda rng: rng.randint(250, 520),
        lambda rng: rng.choice([1, 1, 600, 424, 1024]),
    ],
    ids=["long_tail", "thirds_and_halves", "hot_sizes"],
)
def test_packing_density_is_close_to_best_fit_decreasing(spark, draw):
    rng = random.Random(1)
    sizes = [draw(rng) for _ in range(3000)]
    rows = pack_pieces(make_lengths_df(spark, sizes), 1024).collect()
    assert Counter(row.length for row in rows) == Counter(sizes)
    assert count_sequences(rows, 1024) <= 1.005 * best_fit_decreasing(sizes, 1024)


def test_assigns_piece_to_smallest_gap_that_fits(spark):
    rows = pack_pieces(make_lengths_df(spark, [60, 70, 80, 25, 15]), 100).collect()
    sequence_ids = {row.length: row.sequence_id for row in rows}
    assert (sequence_ids[25], sequence_ids[15]) == (sequence_ids[70], sequence_ids[80])


def test_deferred_pieces_do_not_cause_lane_skew(spark, monkeypatch):
    original_settle = best_fit._settle
    max_lane_sizes = []

    def settle_spy(swept_df, *args):
        max_lane_sizes.append(
            swept_df.groupBy("lane").count().agg(F.max("count")).first()[0]
        )
        return original_settle(swept_df, *args)

    monkeypatch.setattr(best_fit, "_settle", settle_spy)
    assert (
        count_sequences(
            pack_pieces(make_lengths_df(spark, [90, *[5] * 5000]), 100).collect(), 100
        )
        == 251
    )
    assert max(max_lane_sizes) <= 25


def test_edge_case_documents_round_trip_through_sequences(spark, vocabulary, encode):
    packed_df = pack_pieces(
        split_documents(
            tokenize(make_documents_df(spark, EDGE_CASE_ROWS), vocabulary, 2), 64
        ),
        64,
    )
    expected = [
        piece
        for doc_id, text in EDGE_CASE_ROWS
        for piece in expected_pieces(doc_id, [*encode(text), 2], 64)
    ]
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 64)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_preserves_extra_columns_and_overwrites_placement_columns(spark):
    pieces_df = make_lengths_df(spark, [4]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    expected = dict.fromkeys(CONFLICTING_COLUMNS, "mine") | {
        "length": 4,
        "sequence_id": 0,
        "offset": 0,
    }
    assert pack_pieces(pieces_df, 5).first().asDict() == expected


def test_empty_input_produces_no_pieces(spark, vocabulary):
    assert pack_pieces(
        split_documents(tokenize(make_documents_df(spark, []), vocabulary, 2), 8), 8
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(make_lengths_df(spark, [length]), 8)


def test_job_packs_all_sample_documents(spark, sample_dir, encode):
    rows = jobs.pack_documents(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in read_sample_rows(sample_dir, "documents")
        for piece in expected_pieces(doc["doc_id"], [*encode(doc["text"]), 2], 1024)
    ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert count_sequences(rows, 1024) <= 1.002 * best_fit_decreasing(
        [row.length for row in rows], 1024
    )
