"""Extract seeds: rare n-grams used as join keys between passages and benchmark items.

The seed at a position is the shortest rare n-gram starting there, with rarity estimated from corpus
word frequencies. The n-gram's own frequency would be misleading: the more often an item has leaked, the
more common its n-grams appear. Two rare words are enough for a seed, so even heavily edited copies retain
some. If no n-gram is rare, the longest is used, so any five consecutive words of an item will match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.tasks import Columns, iter_blocks, map_partitions
from reelmart.llm.text import GRAM_MULTIPLIER, Tokens, tokenize_words

_MAX_SEED_WORDS = 5
# Words are counted in a fixed number of hash buckets. Collisions can only overestimate a word's frequency.
_WORD_BUCKETS = 1 << 20
_FILTER_BITS = range(20, 29)
_FILTER_BITS_PER_SEED = 4096


def word_surprisal(docs_df: DataFrame, items_df: DataFrame) -> np.ndarray:
    """Return each bucket's surprisal in bits over ``docs_df``, or 0 if no benchmark word hashes to it."""
    bucket_mask = (
        _count_words_per_bucket(items_df, np.ones(_WORD_BUCKETS, bool))[:-1] > 0
    )
    counts = _count_words_per_bucket(docs_df, bucket_mask)
    return (
        np.ceil(np.log2((counts[-1] + 2) / (counts[:-1] + 1))) * bucket_mask
    ).astype(np.uint8)


def extract_seeds(
    tokens: Tokens, surprisal: np.ndarray, min_bits: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start token index, hash and length in words of each seed."""
    hashes = tokens.hashes
    bits = surprisal[hashes % _WORD_BUCKETS]
    # A seed can only extend to a token that is in the same text and occurs in some benchmark item.
    can_extend = np.append(bits > 0, False)
    can_extend[tokens.bounds] = False

    starts = np.flatnonzero(bits)
    ngrams = hashes[starts]
    total_bits = bits[starts].astype(np.int16)
    seeds = []
    for offset in range(1, _MAX_SEED_WORDS):
        is_active = can_extend[starts + offset]
        starts = starts[is_active]
        ngrams = (ngrams[is_active] * GRAM_MULTIPLIER) + hashes[starts + offset]
        total_bits = total_bits[is_active] + bits[starts + offset]
        is_seed = (total_bits >= min_bits) | (offset == _MAX_SEED_WORDS - 1)
        seeds.append(
            (
                starts[is_seed],
                ngrams[is_seed].view(np.int64),
                np.full(np.count_nonzero(is_seed), offset + 1, np.int8),
            )
        )
        starts = starts[~is_seed]
        ngrams = ngrams[~is_seed]
        total_bits = total_bits[~is_seed]
    return tuple(map(np.concatenate, zip(*seeds)))


class SeedFilter:
    """A single-hash Bloom filter of at most 32 MB over ``count`` seeds. False positives are possible."""

    def __init__(self, seeds_df: DataFrame, count: int) -> None:
        index_bits = np.clip(
            (count * _FILTER_BITS_PER_SEED).bit_length(),
            _FILTER_BITS[0],
            _FILTER_BITS[-1],
        )
        self._mask = (1 << int(index_bits)) - 1
        word_index = F.shiftright(F.col("seed").bitwiseAND(self._mask), 6).alias(
            "place"
        )
        bitmap_words = (
            seeds_df.groupBy(word_index)
            .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
            .toArrow()
        )
        self._words = np.zeros((self._mask + 1) // 64, np.int64)
        self._words[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        """Return a mask of the seeds that may be in the filter, for pruning before a join."""
        return (self._words[(seeds & self._mask) >> 6] >> (seeds & 63)) & 1 == 1


def _count_words_per_bucket(df: DataFrame, bucket_mask: np.ndarray) -> np.ndarray:
    """Return the word count per bucket (0 outside ``bucket_mask``), followed by the total word count."""
    mask_bc = df.sparkSession.sparkContext.broadcast(
        np.packbits(np.append(bucket_mask, True))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_WORD_BUCKETS + 1, np.int64)
        for batch in batches:
            for block in iter_blocks(batch["text"]):
                np.add.at(
                    counts,
                    (
                        tokenize_words(batch["text"][block]).hashes % _WORD_BUCKETS
                    ).astype(np.intp),
                    1,
                )
        counts[-1] = counts.sum()
        buckets = np.flatnonzero(
            counts * np.unpackbits(mask_bc.value, count=len(counts))
        )
        yield buckets, counts[buckets]

    totals = (
        map_partitions(count_partition, "cell long, n long", df.select("text"))
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_WORD_BUCKETS + 1, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
