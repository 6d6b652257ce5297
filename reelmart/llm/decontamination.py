"""Detect benchmark contamination in a corpus, including edited and paraphrased copies of items.

Passages are joined to items on rare n-grams (seeds), and each candidate pair is then aligned at word
level. Text shared by many items is aligned only once. The benchmark stays distributed: only two
bounded-size summaries are broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.alignment import align
from reelmart.llm.ragged import lengths_to_bounds, concat_ranges
from reelmart.llm.seeds import SeedFilter, extract_seeds, word_surprisal
from reelmart.llm.tasks import (
    Columns,
    to_binary_array,
    to_list_array,
    map_blocks,
    map_partitions,
)
from reelmart.llm.text import tokenize_words
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import ScratchTable, materialize

_WORD_DTYPE = np.dtype([("hash", "<u4"), ("start", "<i4"), ("end", "<i4")])
# A single seed hit is often a false positive. Align a passage if it has two, or all of its item's seeds.
_MIN_SEED_HITS = 2
# Sentinel for a masked word in a variant. Never equals a word hash.
_BLANK = -1
_GRAMS_SCHEMA = "array<struct<gram: long, place: long, length: long, is_seed: boolean>>"
_VARIANTS_SCHEMA = "item long, words binary, filled long, seeds array<long>, needed long, own_hits long"
_ALIGNMENT_SCHEMA = "doc_id long, text_hash long, wording long, is_own boolean, matched double, start long, end long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    share: float = 0.5,
    min_words: int = 8,
    sufficient_words: int = 20,
    rare_bits: int = 28,
    boilerplate_ratio: float = 16,
    shared_share: float = 2 / 3,
    sufficient_shared_words: int = 40,
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item found in it.

    ``matched`` is the best alignment score in words (see :func:`~reelmart.llm.alignment.align`),
    ``score`` is ``matched`` divided by the item length, and ``start`` and ``end`` are code point offsets.
    A leak must match the fraction ``share`` of its item, and at least ``min_words`` (or the whole item
    if shorter). Matching ``sufficient_words`` counts as a leak regardless of item length. A seed is rare
    if it is expected by chance once in ``2 ** rare_bits`` words. Case and punctuation are ignored.

    Text is boilerplate if it occurs in over ``boilerplate_ratio`` times as many items as an item's rarest
    seed. A match that relies on boilerplate may be a reading passage or just an instruction, so it must
    also reach ``shared_share`` of the item or ``sufficient_shared_words``; set either to 0 to disable
    this check. If a text has none of an item's rarer seeds, only the shared words are scored.

    Items are deduplicated by text, keeping the minimum ``item_id``; ``item_copies`` counts their distinct
    ids. Documents are keyed by ``doc_id`` and ``text_hash``, so ids may be null or non-unique, and
    duplicate rows produce one row. A text never matches if it is null, has one word, or has under five
    words and no rare seed. Other columns are ignored. The result is empty if either input is empty.
    """
    surprisal = word_surprisal(docs, benchmark)
    item_words = F.col("item_words")
    cutoff = F.least(
        F.greatest(
            F.least(item_words * share, F.lit(sufficient_words)), F.lit(min_words)
        ),
        item_words,
    )
    shared_cutoff = F.greatest(
        cutoff, F.least(item_words * shared_share, F.lit(sufficient_shared_words))
    )
    # A variant's unmasked word count is an upper bound on its alignment score.
    may_leak = F.isnotnull("own_hits") | (F.col("filled") >= shared_cutoff)
    with (
        ScratchTable(_extract_item_seeds(benchmark, surprisal, rare_bits)) as items,
        ScratchTable(
            _explode_item_variants(items.rows, boilerplate_ratio).filter(may_leak)
        ) as bridge,
        ScratchTable(
            bridge.rows.drop("item_id", "item_copies", "item_words").dropDuplicates(
                ["wording"]
            )
        ) as variants,
    ):
        seeds = variants.rows.select(
            "wording", "length", "needed", F.explode("seeds").alias("seed")
        )
        n_seeds, min_hits = seeds.agg(F.count("*"), F.min("needed")).first()
        hits = _match_seeds(
            surprisal, rare_bits, SeedFilter(seeds, n_seeds), min_hits or _MIN_SEED_HITS
        ).alias("seeded")
        with ScratchTable(
            _assign_row_ids(docs.select(*_doc_key_columns(), hits), "doc", "seeds")
        ) as candidates:
            aligned = map_partitions(
                _align_passages,
                _ALIGNMENT_SCHEMA,
                _passages(candidates.rows, seeds, variants.rows),
            )
            # Apply the cutoff once per variant and item length, so only leaks fan out to individual items.
            join_keys = ["wording", "item_words"]
            with_lengths = lookup_join(
                aligned, bridge.rows.select(*join_keys).distinct(), "wording", "inner"
            )
            matches = with_lengths.filter(
                F.col("matched")
                >= F.when(F.col("is_own"), cutoff).otherwise(shared_cutoff)
            )
            leaks = lookup_join(
                matches,
                bridge.rows.select(*join_keys, "item_id", "item_copies"),
                join_keys,
                "inner",
            )
            score = (F.col("matched") / F.col("item_words")).alias("score")
            match_struct = F.struct(score, "matched", "start", "end", "item_copies")
            best = F.max_by(
                match_struct, F.struct(score, "matched", -F.col("start"), "item_copies")
            ).alias("best")
            group_keys = ["doc_id", "text_hash", "item_id"]
            return materialize(
                leaks.groupBy(*group_keys).agg(best).select(*group_keys, "best.*")
            )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count and highest-scoring leak."""
    best = F.max_by(
        F.struct("item_id", "score", "start", "end"),
        F.struct("score", F.bitwise_not("item_id")),
    )
    per_doc = leaks.groupBy("doc_id", "text_hash").agg(
        F.sum("item_copies").alias("n_items"), best.alias("best")
    )
    return lookup_join(
        docs.select(*_doc_key_columns()),
        per_doc,
        ["doc_id", "text_hash"],
        match_nulls=True,
    ).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("best.score").alias("score"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    keyed_docs = docs.select(*_doc_key_columns(), F.struct("*").alias("row"))
    join_keys = ["doc_id", "text_hash"]
    return lookup_join(
        keyed_docs, leaks.select(*join_keys), join_keys, "left_anti", match_nulls=True
    ).select("row.*")


def _doc_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by text, so copies are not aligned repeatedly or mistaken for boilerplate."""
    items = benchmark.select("item_id", "text").distinct()
    return items.groupBy("text").agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("item_copies")
    )


def _extract_item_seeds(
    benchmark: DataFrame, surprisal: np.ndarray, rare_bits: int
) -> DataFrame:
    """Extract the word hashes and ``grams`` of each distinct item.

    ``grams`` holds the item's seeds and its maximum-length n-grams, which cover shared text in full.
    """
    surprisal_bc = SparkSession.active().sparkContext.broadcast(surprisal)

    def extract_grams(texts: pa.Array) -> Columns:
        tokens = tokenize_words(texts)
        seeds, longest_grams = (
            extract_seeds(tokens, surprisal_bc.value, bits)
            for bits in (rare_bits, np.inf)
        )
        starts, grams, lengths = map(np.concatenate, zip(seeds, longest_grams))
        order = np.argsort(starts)
        bounds = np.searchsorted(starts[order], tokens.bounds)
        positions = starts[order] - np.repeat(tokens.bounds[:-1], np.diff(bounds))
        fields = [grams[order], positions, lengths[order], order < len(seeds[0])]
        entries = pa.StructArray.from_arrays(
            fields, ["gram", "place", "length", "is_seed"]
        )
        hashes = (tokens.hashes >> 32).astype(np.int64)
        return (
            to_binary_array(hashes, tokens.bounds),
            np.diff(tokens.bounds),
            to_list_array(entries, bounds),
        )

    seeded = map_blocks(
        extract_grams, f"words binary, item_words long, grams {_GRAMS_SCHEMA}", "text"
    ).alias("seeded")
    return _assign_row_ids(
        _deduplicate_items(benchmark).select("item_id", "item_copies", seeded),
        "item",
        "grams",
    )


def _match_seeds(
    surprisal: np.ndarray, rare_bits: int, seed_filter: SeedFilter, min_hits: int
) -> Column:
    """Return a text's ``words`` and ``seeds``, both empty unless at least ``min_hits`` seeds pass ``seed_filter``."""
    lookups_bc = SparkSession.active().sparkContext.broadcast((surprisal, seed_filter))

    def match_block(texts: pa.Array) -> Columns:
        tokens, (surprisal, seed_filter) = tokenize_words(texts), lookups_bc.value
        starts, seeds, _ = extract_seeds(tokens, surprisal, rare_bits)
        hit_indices = np.flatnonzero(seed_filter.may_hold(seeds))
        hit_indices = hit_indices[np.argsort(starts[hit_indices])]
        n_hits = np.diff(np.searchsorted(starts[hit_indices], tokens.bounds))
        hit_indices = hit_indices[np.repeat(n_hits >= min_hits, n_hits)]
        n_hits = n_hits * (n_hits >= min_hits)

        lengths = np.diff(tokens.bounds) * (n_hits > 0)
        word_idx = concat_ranges(tokens.bounds[:-1], lengths)
        packed = np.empty(len(word_idx), _WORD_DTYPE)
        packed["hash"], (packed["start"], packed["end"]) = tokens.hashes[
            word_idx
        ] >> 32, tokens.offsets(word_idx)
        positions = starts[hit_indices] - np.repeat(tokens.bounds[:-1], n_hits)
        entries = pa.StructArray.from_arrays(
            [seeds[hit_indices], positions], ["seed", "place"]
        )
        return to_binary_array(packed, lengths_to_bounds(lengths)), to_list_array(
            entries, lengths_to_bounds(n_hits)
        )

    return map_blocks(
        match_block,
        "words binary, seeds array<struct<seed: long, place: long>>",
        "text",
    )


def _assign_row_ids(rows: DataFrame, name: str, seeds: str) -> DataFrame:
    """Keep rows with non-empty ``seeds`` and assign unique ids, which are stable only once materialized."""
    flattened = rows.select("*", "seeded.*").drop("seeded")
    return flattened.filter(F.size(seeds) > 0).withColumn(
        name, F.monotonically_increasing_id()
    )


def _explode_item_variants(items: DataFrame, boilerplate_ratio: float) -> DataFrame:
    """Return one row per item and variant (see :func:`_generate_variants`). Equal variants share a ``wording`` key."""

    def explode_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = []
            for item, hashes, grams in zip(
                batch["item"].to_pylist(), batch["words"].to_pylist(), batch["grams"]
            ):
                variants = _generate_variants(
                    np.frombuffer(hashes, np.int64), grams.values, boilerplate_ratio
                )
                rows.extend((item, *variant) for variant in variants)
            yield list(zip(*rows))

    gram_counts = (
        items.select(F.explode(F.array_distinct("grams.gram")).alias("gram"))
        .groupBy("gram")
        .count()
    )
    item_grams = (
        lookup_join(
            items.select("item", F.inline("grams")), gram_counts, "gram", "inner"
        )
        .groupBy("item")
        .agg(
            F.collect_list(
                F.struct("gram", "place", "length", "is_seed", "count")
            ).alias("grams")
        )
    )
    return (
        map_partitions(
            explode_variants,
            _VARIANTS_SCHEMA,
            item_grams.join(items.select("item", "words"), "item"),
        )
        .join(items.select("item", "item_id", "item_copies", "item_words"), "item")
        .withColumn(
            "wording", F.xxhash64("words", "seeds", "needed", F.zeroifnull("own_hits"))
        )
        .withColumn("length", F.floor(F.length("words") / np.dtype(np.int64).itemsize))
        .drop("item")
    )


def _generate_variants(
    hashes: np.ndarray, grams: pa.StructArray, boilerplate_ratio: float
) -> Iterator[tuple]:
    """Yield the full item, then variants that keep increasingly common text and mask the words in between.

    Each seed maps to one variant. For example, question seeds map to the full item, passage seeds to the
    passage plus the instruction, and instruction seeds to the instruction alone. A text that matches
    ``own_hits`` of the full item's seeds does not rely on boilerplate.
    """
    gram, position, length, unassigned, frequency = (
        field.to_numpy(zero_copy_only=False) for field in grams.flatten()
    )
    variant, is_full_item = hashes, True
    while unassigned.any():
        is_common = frequency > max(boilerplate_ratio, 1) * frequency[unassigned].min()
        seeds = np.unique(gram[unassigned & ~is_common])
        unassigned = unassigned & is_common
        hits = min(len(seeds), _MIN_SEED_HITS)
        # One hit is enough when a second could be among the more common seeds.
        min_hits = 1 if unassigned.any() else hits
        yield variant.tobytes(), np.count_nonzero(variant != _BLANK), seeds, min_hits, (
            hits if is_full_item else None
        )
        if unassigned.any():
            covered = concat_ranges(position[is_common], length[is_common])
            masked = np.full_like(hashes, _BLANK)
            masked[covered] = hashes[covered]
            variant = masked[covered.min() : covered.max() + 1]
            is_full_item = False


def _passages(suspects: DataFrame, seeds: DataFrame, wordings: DataFrame) -> DataFrame:
    """Pair each variant with every document span that contains enough of its seeds."""
    # Force a sort-merge join: duplicates compress so well that table size is no guide to a safe broadcast.
    suspects = suspects.hint("merge")
    hits = lookup_join(
        suspects.select("doc", F.inline("seeds")), seeds, "seed", "inner"
    )

    # An alignment cannot score if its insertions exceed twice the variant length.
    max_gap = 3 * F.col("length")
    window = Window.partitionBy("doc", "wording").orderBy("place")
    is_new_span = F.coalesce(
        F.col("place") - F.lag("place").over(window) > max_gap, F.lit(True)
    )
    spans = (
        hits.withColumn("is_apart", is_new_span)
        .withColumn("stretch", F.count_if("is_apart").over(window))
        .groupBy("doc", "wording", "stretch", "length", "needed")
        .agg(
            F.count("*").alias("hits"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        .filter(F.col("hits") >= F.col("needed"))
    )
    start = F.greatest(F.col("first") - max_gap, F.lit(0))
    offset, length = (
        _WORD_DTYPE.itemsize * value
        for value in (start, F.col("last") + max_gap - start)
    )
    passage = F.substring(
        "words", offset.cast("int") + 1, F.least(length, F.length("words")).cast("int")
    )
    passages = spans.join(suspects, "doc").select(
        "doc_id", "text_hash", "wording", "hits", passage.alias("passage")
    )
    pairs = lookup_join(
        passages, wordings.select("wording", "own_hits", "words"), "wording", "inner"
    )
    return pairs.withColumn(
        "is_own", F.coalesce(F.col("hits") >= F.col("own_hits"), F.lit(False))
    )


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        results = []
        for variant, packed in zip(batch["words"], batch["passage"], strict=True):
            passage = np.frombuffer(packed.as_py(), _WORD_DTYPE)
            score, start, end = align(
                np.frombuffer(variant.as_py(), np.int64),
                passage["hash"].astype(np.int64),
            )
            results.append(
                (score, int(passage["start"][start]), int(passage["end"][end - 1]))
            )
        yield batch["doc_id"], batch["text_hash"], batch["wording"], batch[
            "is_own"
        ], *zip(*results)
