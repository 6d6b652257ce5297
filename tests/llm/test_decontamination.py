"""Tests for Smith-Waterman alignment and detection of injected benchmark leaks. All items and texts are synthetic."""

import math
import random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import decontamination, jobs
from reelmart.llm.alignment import align
from reelmart.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, collect_as_dict

BENCHMARK_ITEMS = [generate_text(1000 + i, 30) for i in range(12)]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1))
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                1 if item_word == passage_word else -0.5
            )
            scores[row, column] = max(
                0,
                diagonal,
                scores[row - 1, column] - 0.5,
                scores[row, column - 1] - 0.5,
            )
    return scores.max()


def embed_passage(passage, seed):
    return f"É🎬 {generate_text(seed, 150)}. {passage} {generate_text(seed + 500, 150)}"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_reference_implementation(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_exact_edited_and_paraphrased_copies_but_not_fragments(spark):
    words = [item.split() for item in BENCHMARK_ITEMS]
    leaked = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
        " ".join("other" if i % 4 == 2 else word for i, word in enumerate(words[2])),
        " ".join(word for i, word in enumerate(words[3]) if i % 5 != 2),
        " ".join(
            f"{word} added" if i % 4 == 2 else word for i, word in enumerate(words[4])
        ),
        " ".join(words[5][12:] + words[5][:12]),
    ]
    clean = [
        " ".join(words[6][:9]),
        " ".join(random.Random(0).sample(words[7], 30)),
        *[""] * 40,
    ]
    texts = [embed_passage(passage, i) for i, passage in enumerate(leaked + clean)]
    leaks = (
        find_leaks(
            make_documents_df(spark, texts),
            make_df(spark, "benchmark", enumerate(BENCHMARK_ITEMS)),
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.item_id) for row in leaks] == [
        (i, i) for i in range(len(leaked))
    ]
    assert [texts[row.doc_id][row.start : row.end] for row in leaks[:5]] == leaked[:5]
    assert [row.score for row in leaks[:3]] == [1, 1, pytest.approx((23 - 7 / 2) / 30)]


def test_detects_frequently_leaked_items_and_items_of_common_words(spark):
    common_words_item = "to be or not to be or to be not"
    texts = [embed_passage(BENCHMARK_ITEMS[0], i) for i in range(100)]
    texts += [f"{'be to not or ' * 500} x {common_words_item}", "or not be to " * 500]
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, "benchmark", [(0, BENCHMARK_ITEMS[0]), (1, common_words_item)]),
    )
    assert collect_as_dict(leaks, "doc_id", "item_id") == dict.fromkeys(
        range(100), 0
    ) | {100: 1}


def test_long_items_match_partially_and_short_items_require_full_match(spark):
    long_item = generate_text(1, 2000)
    short_item = "which river crosses the old town"
    texts = [
        embed_passage(" ".join(long_item.split()[900:925]), 2),
        embed_passage(short_item, 3),
        embed_passage(short_item.rpartition(" ")[0], 4),
    ]
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, "benchmark", [(0, long_item), (1, short_item)]),
    )
    assert collect_as_dict(leaks, "doc_id", "item_id") == {0: 0, 1: 1}


def test_ignores_instruction_shared_by_all_items(spark):
    instruction = generate_text(77, 25)
    items = [(i, f"{instruction} {generate_text(2000 + i, 20)}") for i in range(40)]
    texts = [embed_passage(instruction, 1), embed_passage(items[7][1], 2)]
    leaks = find_leaks(
        make_documents_df(spark, texts), make_df(spark, "benchmark", items)
    )
    assert to_multiset(leaks.select("doc_id", "item_id", "score")) == to_multiset(
        [(1, 7, 1.0)]
    )


@pytest.mark.parametrize(
    "options", [{}, {"boilerplate_ratio": math.inf}], ids=["defaults", "item_by_item"]
)
def test_detects_passage_shared_by_many_items(spark, options):
    passage = generate_text(78, 60)
    items = make_df(
        spark,
        "benchmark",
        [(i, f"{passage} {generate_text(2000 + i, 8)}") for i in range(20)],
    )
    leaks = find_leaks(
        make_documents_df(spark, [embed_passage(passage, 1)]), items, **options
    )
    assert collect_as_dict(leaks, "item_id", "matched") == dict.fromkeys(range(20), 60)


def test_shared_passage_scores_match_per_item_alignment(spark):
    instruction = generate_text(77, 25)
    passages = [generate_text(80, 120), generate_text(81, 120)]
    items = [
        (i, f"{passages[i % 2]} {generate_text(2000 + i, 6 + i % 3)} {instruction}")
        for i in range(34)
    ]
    words = passages[0].split()
    edited = " ".join("other" if i % 5 == 2 else word for i, word in enumerate(words))
    copies = [
        passages[1],
        edited,
        " ".join(words[30:75]),
        items[4][1],
        f"{passages[1]} {instruction}",
        instruction,
    ]
    docs = make_documents_df(
        spark, [embed_passage(copy, i) for i, copy in enumerate(copies)]
    )
    scores = [
        (
            doc_id,
            item_id,
            align(
                np.array(item.split()), np.array(embed_passage(copy, doc_id).split())
            ).score,
        )
        for doc_id, copy in enumerate(copies)
        for item_id, item in items
    ]
    for options, min_score in [({}, 40), ({"shared_share": 0}, 20)]:
        leaks = find_leaks(docs, make_df(spark, "benchmark", items), **options)
        assert to_multiset(leaks.select("doc_id", "item_id", "matched")) == to_multiset(
            row for row in scores if row[2] >= min_score
        )


def test_aligns_shared_passage_once_for_all_items(spark, monkeypatch):
    original_passages = decontamination._passages
    alignment_counts = []

    def passages_spy(*args):
        pairs = original_passages(*args)
        alignment_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(decontamination, "_passages", passages_spy)
    instruction = generate_text(77, 6)
    passages = [generate_text(100 + i, 36) for i in range(20)]
    items = [
        (i, f"{instruction} {passages[i % 20]} q{i} {generate_text(2000 + i, 7)}")
        for i in range(1000)
    ]
    texts = [embed_passage(passages[3], 1), embed_passage(instruction, 2)]
    leaks = find_leaks(
        make_documents_df(spark, texts), make_df(spark, "benchmark", items)
    ).collect()
    matches = [
        (row.doc_id, row.item_id, texts[row.doc_id][row.start : row.end])
        for row in leaks
    ]
    assert sorted(matches) == [
        (0, item_id, passages[3]) for item_id in range(3, 1000, 20)
    ]
    assert alignment_counts == [1]


def test_deduplicates_items_without_dropping_similar_items(spark):
    duplicate_items = [(item_id, BENCHMARK_ITEMS[0]) for item_id in range(5, 20_005)]
    items = make_df(
        spark,
        "benchmark",
        [*duplicate_items, (1, f"{BENCHMARK_ITEMS[0]} {generate_text(79, 10)}")],
    )
    docs = make_documents_df(
        spark, [embed_passage(BENCHMARK_ITEMS[0], i) for i in range(200)]
    )
    leaks = find_leaks(docs, items)
    assert to_multiset(leaks.groupBy("item_id", "item_copies").count()) == to_multiset(
        [(5, 20_000, 200), (1, 1, 200)]
    )
    assert to_multiset(
        flag_leaks(docs, leaks).groupBy("item_id", "n_items").count()
    ) == to_multiset([(5, 20_001, 200)])


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "word"),
    ]
    contaminated_rows = [
        (3, BENCHMARK_ITEMS[1]),
        (3, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (30, f"{BENCHMARK_ITEMS[1]} {generate_text(3, 40_000)} {BENCHMARK_ITEMS[2]}"),
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    leaks = find_leaks(
        docs,
        make_df(spark, "benchmark", items).selectExpr("*", "1 AS item", "1 AS words"),
    )
    expected_flags = [
        (3, True, 2, 1),
        (3, True, 2, 1),
        (None, True, 1, None),
        (30, True, 3, 1),
    ]
    expected_flags += [(doc_id, False, 0, None) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_multiset(
        flag_leaks(docs, leaks).select("doc_id", "contaminated", "n_items", "item_id")
    ) == to_multiset(expected_flags)
    assert to_multiset(drop_leaks(docs, leaks)) == to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])],
    ids=["no_documents", "no_items"],
)
def test_empty_input_produces_no_leaks(spark, texts, items):
    assert find_leaks(
        make_documents_df(spark, texts), make_df(spark, "benchmark", enumerate(items))
    ).isEmpty()


def test_job_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *regex.findall(r"[\p{L}\p{N}]+", text.lower()), ""])

    items = [
        normalize(item["text"]) for item in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        collect_as_dict(
            jobs.flag_benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(expected.values())
