"""Filter each document's word shingles to those shared with at least one other document.

Nearly all shingles in a corpus occur only once. These singletons contribute to set sizes but never to
intersections, so a similarity join only needs their count. Each shingle is stored as a 64-bit hash.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.ragged import (
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
)
from reelmart.llm.tasks import (
    Columns,
    iter_blocks,
    to_list_array,
    map_groups,
    map_partitions,
)
from reelmart.llm.text import GRAM_MULTIPLIER, tokenize_whitespace
from reelmart.session import get_shuffle_partitions

# Target bytes of input text per bucket. A task sorts each bucket's shingles in memory.
_BUCKET_TEXT_BYTES = 8 << 20
# Shingles are shuffled in packets: run ``i`` has ``runs[i]`` consecutive shingles from document ``holders[i]``.
_PACKET_SCHEMA = (
    "bucket int, holders array<long>, runs array<int>, shingles array<long>"
)
# For each bucket, a block emits its singleton shingles and, deduplicated, those ``repeated`` within the block.
# Packets with non-null ``sizes`` instead list documents and the shingles already known to be shared.
_REPORT_SCHEMA = f"{_PACKET_SCHEMA}, sizes array<int>, repeated array<long>"


def shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and sorted ``shared`` shingles.

    Document ids must be unique. Shingles are deduplicated per block before the shuffle, so even a passage
    in a third of all texts does not create a hot key. They are shuffled in arrays, costing 8 bytes each
    rather than a full row.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(docs.sparkSession), -(-text_bytes // _BUCKET_TEXT_BYTES)
    )
    # A block's output depends on the documents it contains, so sort to get the same blocks on task retries.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    reports = map_partitions(
        partial(_emit_block_shingles, width, buckets), _REPORT_SCHEMA, sorted_docs
    )

    def map_buckets(
        func: Callable[[pa.Table], Columns], schema: str, packets: DataFrame
    ) -> DataFrame:
        return map_groups(
            func, schema, packets.repartitionById(buckets, "bucket"), "bucket"
        )

    shared_packets = map_buckets(
        partial(_route_shared_shingles, buckets),
        f"{_PACKET_SCHEMA}, sizes array<int>",
        reports,
    )
    return map_buckets(
        _assemble_sets, "doc_id long, size long, shared array<long>", shared_packets
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle, text index) pairs as two parallel arrays.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    tokens = tokenize_whitespace(texts)
    text_indices = row_indices(tokens.bounds)
    positions = np.arange(len(tokens.codes))
    remaining_words = tokens.bounds[text_indices + 1] - positions
    hashes = np.pad(tokens.hashes, (0, width))
    shingles = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        shingles = shingles * GRAM_MULTIPLIER + hashes[
            offset : offset + len(positions)
        ] * (offset < remaining_words)
    starts = np.flatnonzero(
        (remaining_words >= width) | (positions == tokens.bounds[text_indices])
    )
    starts = starts[np.argsort(shingles[starts], kind="stable")]
    shingles = shingles[starts]
    text_indices = text_indices[starts]
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first].view(np.int64), text_indices[is_first]


def _emit_block_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for docs in (
        batch[block] for batch in batches for block in iter_blocks(batch["text"])
    ):
        doc_ids = docs["doc_id"].to_numpy().astype(np.int64)
        shingles, text_indices = shingle_sets(docs["text"], width)
        doc_freqs = np.diff(run_bounds(shingles))
        is_singleton = np.repeat(doc_freqs == 1, doc_freqs)

        run_lengths, sizes = (
            np.bincount(indices, minlength=len(docs))
            for indices in (text_indices[~is_singleton], text_indices)
        )
        shared = shingles[~is_singleton][np.argsort(text_indices[~is_singleton])]
        packets = _build_packets(
            _doc_bucket(doc_ids, buckets), doc_ids, run_lengths, shared, sizes
        )
        yield *packets, pa.nulls(len(packets[0]))

        keys = (
            _hash_bucket(shingles[is_singleton], buckets) * len(docs)
            + text_indices[is_singleton]
        )
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        bucket_ids, doc_indices = np.divmod(keys[order[bounds[:-1]]], len(docs))
        packets = _build_packets(
            bucket_ids,
            doc_ids[doc_indices],
            np.diff(bounds),
            shingles[is_singleton][order],
        )
        yield *packets, *[pa.nulls(len(packets[0]))] * 2

        repeated = shingles[lengths_to_bounds(doc_freqs)[:-1][doc_freqs > 1]]
        bucket_ids = _hash_bucket(repeated, buckets)
        bounds = run_bounds(bucket_ids)
        yield bucket_ids[bounds[:-1]], *[pa.nulls(len(bounds) - 1)] * 4, to_list_array(
            repeated, bounds
        )


def _route_shared_shingles(buckets: int, reports: pa.Table) -> Columns:
    """Route singletons that also occur in another block to their document's bucket, and forward document packets."""
    is_doc_packet = reports["sizes"].is_valid()
    doc_ids, run_lengths, singletons, repeated = _flatten_packets(
        reports.filter(pc.invert(is_doc_packet)), "repeated"
    )
    shingles = np.sort(np.concatenate([singletons, repeated]))
    is_shared = np.asarray(
        pc.is_in(singletons, pa.array(shingles[1:][shingles[1:] == shingles[:-1]]))
    )
    n_shared = row_sums(is_shared.astype(np.int32), lengths_to_bounds(run_lengths))
    matches = (
        doc_ids[n_shared > 0],
        n_shared[n_shared > 0],
        singletons[is_shared],
        np.zeros(np.count_nonzero(n_shared), np.int32),
    )
    doc_ids, *rest = map(
        np.concatenate,
        zip(matches, _flatten_packets(reports.filter(is_doc_packet), "sizes")),
    )
    return _build_packets(_doc_bucket(doc_ids, buckets), doc_ids, *rest)


def _assemble_sets(answers: pa.Table) -> Columns:
    run_doc_ids, run_lengths, shingles, sizes = _flatten_packets(answers, "sizes")
    doc_ids, doc_indices = np.unique(run_doc_ids, return_inverse=True)
    order = np.lexsort([shingles, np.repeat(doc_indices, run_lengths)])
    sizes, counts = (
        np.bincount(doc_indices, values).astype(np.int64)
        for values in (sizes, run_lengths)
    )
    return doc_ids, sizes, to_list_array(shingles[order], lengths_to_bounds(counts))


def _build_packets(
    bucket_ids: np.ndarray,
    doc_ids: np.ndarray,
    run_lengths: np.ndarray,
    shingles: np.ndarray,
    *run_columns: np.ndarray,
) -> Columns:
    """Group runs of shingles into one packet per destination bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    packet_bounds = run_bounds(bucket_ids[order])
    shingle_lists = to_list_array(
        shingles[
            concat_ranges(lengths_to_bounds(run_lengths)[order], run_lengths[order])
        ],
        lengths_to_bounds(run_lengths[order])[packet_bounds],
    )
    doc_ids, run_lengths, *extra_columns = (
        to_list_array(values[order], packet_bounds)
        for values in (doc_ids, run_lengths, *run_columns)
    )
    return (
        bucket_ids[order[packet_bounds[:-1]]],
        doc_ids,
        run_lengths,
        shingle_lists,
        *extra_columns,
    )


def _flatten_packets(packets: pa.Table, extra_column: str) -> list[np.ndarray]:
    return [
        pc.list_flatten(packets[name]).to_numpy()
        for name in ("holders", "runs", "shingles", extra_column)
    ]


def _hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign buckets from the high bits, so that sorted hashes are also sorted by bucket."""
    return ((hashes.view(np.uint64) >> 32) * buckets >> 32).astype(np.int64)


def _doc_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return _hash_bucket(doc_ids.view(np.uint64) * GRAM_MULTIPLIER, buckets)
