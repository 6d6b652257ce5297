"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Implemented entirely with Spark SQL expressions: nothing is shuffled, and no Python runs on the executors.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of letters, marks and digits. Each Chinese or Japanese character counts as a separate word.
_WORD = r"[\p{L}\p{M}\p{N}&&[^\x{2E80}-\x{9FFF}]]+|[\p{L}\p{M}\p{N}]"
# Appending to a SQL array copies it, so rolling hashes are computed in chunks of this many positions.
_RUN = 16
# Hashes are ranked by the bits above this mask, so a position can be packed into the low bits.
_POSITION_MASK = 2**31 - 1


def winnow(text: Column | str, k: int = 5, window: int = 8) -> Column:
    """Compute a text's fingerprint as an array of ``(hash, position)`` structs in text order.

    Keeps the minimum of every ``window`` consecutive word k-gram hashes, taking the rightmost on ties.
    ``position`` is a zero-based word index. Texts that share ``window + k - 1`` consecutive words are
    guaranteed to share a hash at the same offset within that passage. Case and punctuation are ignored.

    A text with fewer than ``k`` words forms one k-gram, and fewer than ``window`` k-grams form one
    window. Null texts and texts without words have an empty fingerprint. Runtime is linear in text length.
    """
    if not (1 <= k < 64 and window >= 1):
        raise ValueError("k must be from 1 to 63, and window at least 1")
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)

    def build_fingerprint(word_hashes: Column) -> Column:
        minima = _let(
            rolling_hashes(word_hashes, k),
            lambda gram_hashes: window_minima(gram_hashes, window),
        )
        return F.when(F.size(word_hashes) > 0, minima).otherwise(F.array())

    return _let(F.transform(words, lambda word: F.xxhash64(word)), build_fingerprint)


def fingerprint_documents(docs: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Add or replace the ``fingerprint`` column, keeping duplicate rows; see :func:`winnow`."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes. Returns 1.0 if both are empty."""
    left_hashes, right_hashes = (
        F.transform(side, lambda entry: entry["hash"]) for side in (left, right)
    )
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: Column | str, right: Column | str) -> Column:
    """Return the first ``left`` and ``right`` position of each hash that is in both fingerprints.

    Pairs are ordered by left position. A repeated hash produces only one pair, so runtime is dominated
    by sorting the fingerprints. An empty fingerprint matches nothing.
    """

    def encode_positions(
        fingerprint: Column | str, encode: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            fingerprint,
            lambda entry: F.struct(
                entry["hash"].alias("hash"), encode(entry["position"]).alias("place")
            ),
        )

    def match_entries(entry: Column, next_entry: Column) -> Column:
        is_match = (
            (entry["hash"] == next_entry["hash"])
            & (entry["place"] < 0)
            & (next_entry["place"] >= 0)
        )
        return F.when(
            is_match,
            F.struct(
                F.bitwise_not(entry["place"]).alias("left"),
                next_entry["place"].alias("right"),
            ),
        )

    def find_adjacent_matches(entries: Column) -> Column:
        return F.array_compact(
            F.zip_with(entries, F.slice(entries, 2, F.size(entries)), match_entries)
        )

    # Bitwise NOT on the left positions makes a hash's first occurrences on both sides adjacent after sorting.
    combined = F.concat(
        encode_positions(left, F.bitwise_not),
        encode_positions(right, lambda position: position),
    )
    return F.sort_array(_let(F.sort_array(combined), find_adjacent_matches))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries, with hashes in hexadecimal."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(
            entry["position"].cast("string"), F.lit(":"), F.hex(entry["hash"])
        ),
    )
    return F.array_join(entries, " ")


def rolling_hashes(hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial rolling hash (Buzhash) of every ``k`` consecutive values."""
    last_start = F.greatest(F.size(hashes) - k, F.lit(0))

    def update_hash(gram_hash: Column, delta: Column) -> Column:
        return _rotate_left(gram_hash, 1).bitwiseXOR(delta)

    def append_next_hash(gram_hashes: Column, delta: Column) -> Column:
        return F.array_append(
            gram_hashes, update_hash(F.element_at(gram_hashes, -1), delta)
        )

    def compute_delta(outgoing: Column, incoming: Column) -> Column:
        return _rotate_left(outgoing, k).bitwiseXOR(incoming)

    def hash_chunk(start: Column) -> Column:
        num_steps = F.least(last_start + 1 - start, F.lit(_RUN - 1))
        initial_hash = F.aggregate(
            F.slice(hashes, start, k), F.lit(0).cast("long"), update_hash
        )
        deltas = F.zip_with(
            F.slice(hashes, start, num_steps),
            F.slice(hashes, start + k, num_steps),
            compute_delta,
        )
        return F.aggregate(deltas, F.array(initial_hash), append_next_hash)

    return F.flatten(
        F.transform(F.sequence(F.lit(1), last_start + 1, F.lit(_RUN)), hash_chunk)
    )


def window_minima(gram_hashes: Column, window: int) -> Column:
    """Return the ``hash`` and ``position`` of each window's rightmost minimum, deduplicated by position."""

    def widen_windows(step: int, minima: Column) -> Column:
        return F.zip_with(
            minima,
            F.slice(minima, step + 1, F.size(minima)),
            lambda left, right: F.least(left, right),
        )

    def decode_entry(rank: Column) -> Column:
        position = F.bitwise_not(rank).bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.get(gram_hashes, position).alias("hash"), position.alias("position")
        )

    # Among equal hashes, the later position ranks lower. Each pass then doubles the window width.
    minima, width = (
        F.transform(
            gram_hashes,
            lambda gram_hash, position: gram_hash.bitwiseOR(_POSITION_MASK) - position,
        ),
        1,
    )
    while step := min(width, window - width):
        minima, width = _let(minima, partial(widen_windows, step)), width + step
    full_window_minima = F.slice(
        minima, 1, F.greatest(F.size(gram_hashes) - (window - 1), F.lit(1))
    )
    return F.transform(F.array_distinct(full_window_minima), decode_entry)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.get(F.transform(F.array(value), body), 0)
