"""Read and write token ids as Huffman-coded binary files, sorted by ascending ``doc_id``.

Each folder contains ``files/`` and ``manifest/``, a Parquet table that lists the file segments. Readers
only use segments in the manifest, so failed or duplicate task attempts are harmless. All numbers are
little-endian.

    file     "RMHUFF01", u32 size of the code lengths, the zlib-compressed u8 lengths, segments
    segment  u32 CRC-32 of the rest of the segment, u32 document count, u32 block count,
             per document: i64 doc_id, u32 token count, u8 null flag for doc_id,
             per block: u64 checkpoint (the block's bit offset in the stream),
             the encoded bitstream, in which each document is byte-aligned

A block holds up to 256 consecutive ids from one document and can be decoded independently.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from struct import Struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.huffman import CanonicalCode, code_lengths
from reelmart.llm.ragged import lengths_to_bounds, row_indices, run_bounds, subdivide
from reelmart.llm.tasks import (
    Columns,
    to_binary_array,
    iter_blocks,
    create_file,
    flatten_binary,
    open_file,
    map_blocks,
    map_partitions,
    unique_name,
)
from reelmart.llm.tokenizing import TOKEN_ID_DTYPE
from reelmart.operators.numbering import RowOrder
from reelmart.session import get_shuffle_partitions
from reelmart.sources.folders import Folder
from reelmart.sources.scratch import ScratchTable

IDS_PER_BLOCK = 256

_MAGIC = b"RMHUFF01"
_FILE_HEADER = Struct("<8sI")
_CHECKSUM = Struct("<I")
_SEGMENT_HEADER = Struct("<II")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])
_CHECKPOINT_DTYPE = np.dtype("<i8")
_SEGMENT_BYTES = 1 << 20
_SEGMENTS_SCHEMA = "shard long, file string, offset long, length long, first_id long, last_id long, n_tokens long"


def write_token_files(
    tokenized: DataFrame, folder: Folder, *, max_bits: int = 18
) -> None:
    """Write ``doc_id`` and ``ids`` to a new folder, using one Huffman code built from global id frequencies.

    ``max_bits`` limits the codeword length and determines the size of the decoding table. Documents are
    encoded before sorting, so only compressed data is shuffled.

    Every row is stored regardless of length. Null ``ids`` are stored as empty, a null ``doc_id`` sorts
    first, and rows with the same ``doc_id`` are ordered by their encoded bytes. Other columns are ignored.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.path} already holds token files")
    (folder / "files").create()
    with ScratchTable(tokenized.select("doc_id", "ids"), compression="zstd") as staged:
        code = CanonicalCode(code_lengths(count_ids(staged.rows), max_bits))
        keyed = staged.rows.withColumn(
            "key", F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min))
        )
        schema = "n_tokens long, checkpoints binary, stream binary"
        encoded = keyed.select(
            "doc_id",
            "key",
            map_blocks(partial(_encode, code), schema, "ids").alias("coded"),
        )
        shards = (
            RowOrder(keyed, "key")
            .with_ranges(encoded)
            .select(F.col("_range").cast("long").alias("shard"), "doc_id", "coded.*")
            .repartition(get_shuffle_partitions(folder.spark), "shard")
            .sortWithinPartitions("shard", "doc_id", "stream", "n_tokens")
        )
        write_partition = partial(_write_shards, (folder / "files").uri, code.lengths)
        with ScratchTable(
            map_partitions(write_partition, _SEGMENTS_SCHEMA, shards)
        ) as segments:
            order = RowOrder(segments.rows, "shard", "offset")
            manifest = order.sums_before(segments.rows, {"start": F.col("n_tokens")})
            manifest.write.parquet((folder / "manifest").path)


def read_token_files(
    folder: Folder, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. If an inclusive ``id_range`` is given,
    only overlapping segments are read. A corrupt segment raises an error.
    """
    segments = folder.spark.read.schema(f"{_SEGMENTS_SCHEMA}, start long").parquet(
        (folder / "manifest").path
    )
    if id_range:
        segments = segments.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )
    repartitioned = segments.repartition(
        get_shuffle_partitions(folder.spark), "file", "offset"
    )
    read_partition = partial(_read_segments, (folder / "files").uri)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    docs = map_partitions(
        read_partition, schema, repartitioned.sortWithinPartitions("file", "offset")
    )
    return docs.filter(F.col("doc_id").between(*id_range)) if id_range else docs


def count_ids(tokenized: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, so their output is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for block in iter_blocks(batch["ids"]):
                block_counts = np.bincount(
                    flatten_binary(batch["ids"][block], TOKEN_ID_DTYPE)[0],
                    minlength=len(counts),
                )
                counts = block_counts + np.pad(
                    counts, (0, len(block_counts) - len(counts))
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        count_partition, "id long, n long", tokenized.select("ids")
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["n"].to_numpy()
    return counts


def _encode(code: CanonicalCode, documents: pa.Array) -> Columns:
    """Encode each document and return its token count, document-relative checkpoints and bitstream."""
    ids, bounds = flatten_binary(documents, TOKEN_ID_DTYPE)
    encoded = code.encode(ids, bounds)
    block_bounds, doc_block_bounds = subdivide(bounds, IDS_PER_BLOCK)
    checkpoints = (
        encoded.bit_offsets[block_bounds[:-1]]
        - 8 * encoded.bounds[row_indices(doc_block_bounds)]
    )
    return (
        np.diff(bounds),
        to_binary_array(checkpoints.astype(_CHECKPOINT_DTYPE), doc_block_bounds),
        to_binary_array(encoded.content, encoded.bounds),
    )


def _write_shards(
    uri: str, lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write one file per shard and yield the manifest entries for its segments."""
    compressed_lengths = zlib.compress(lengths.tobytes())
    for shard, segments in groupby(_iter_segments(batches), itemgetter(0)):
        name = unique_name(f"{shard:06d}", ".huff")
        entries = []
        with create_file(f"{uri}/{name}") as file:
            file.write(
                _FILE_HEADER.pack(_MAGIC, len(compressed_lengths)) + compressed_lengths
            )
            for _, docs in segments:
                doc_ids = docs["doc_id"].drop_null().to_pylist() or [None]
                offset, length = file.tell(), file.write(_pack_segment(docs))
                entries.append(
                    (
                        shard,
                        name,
                        offset,
                        length,
                        doc_ids[0],
                        doc_ids[-1],
                        docs["n_tokens"].sum().as_py(),
                    )
                )
        yield list(zip(*entries))


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        bounds = run_bounds(shards)
        for start, stop in zip(bounds[:-1], bounds[1:]):
            docs = batch[start:stop]
            yield from (
                (int(shards[start]), docs[segment])
                for segment in iter_blocks(docs["stream"], _SEGMENT_BYTES)
            )


def _pack_segment(docs: pa.RecordBatch) -> bytes:
    index = np.empty(len(docs), _DOCUMENT_DTYPE)
    index["doc_id"] = docs["doc_id"].fill_null(0)
    index["n_tokens"] = docs["n_tokens"]
    index["is_null"] = docs["doc_id"].is_null()
    stream, stream_bounds = flatten_binary(docs["stream"])
    checkpoints, doc_block_bounds = flatten_binary(
        docs["checkpoints"], _CHECKPOINT_DTYPE
    )
    checkpoints = (
        checkpoints + 8 * stream_bounds[row_indices(doc_block_bounds)]
    ).astype(_CHECKPOINT_DTYPE)
    body = b"".join(
        [_SEGMENT_HEADER.pack(len(index), len(checkpoints)), index, checkpoints, stream]
    )
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def _read_segments(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    entries = (segment for batch in batches for segment in batch.to_pylist())
    code = None
    for name, segments in groupby(entries, itemgetter("file")):
        with open_file(f"{uri}/{name}") as file:
            magic, size = _FILE_HEADER.unpack(file.read(_FILE_HEADER.size))
            if magic != _MAGIC:
                raise ValueError(f"{name} is not a token file")
            lengths = np.frombuffer(zlib.decompress(file.read(size)), np.uint8)
            if code is None or not np.array_equal(code.lengths, lengths):
                code = CanonicalCode(lengths)
            for segment in segments:
                content = file.read_at(segment["length"], segment["offset"])
                checksum, body = content[: _CHECKSUM.size], content[_CHECKSUM.size :]
                if checksum != _CHECKSUM.pack(zlib.crc32(body)):
                    raise ValueError(
                        f"{name} is damaged in the segment at byte {segment['offset']}"
                    )
                yield _unpack_segment(body, code, segment["start"])


def _unpack_segment(body: bytes, code: CanonicalCode, token_offset: int) -> Columns:
    n_docs, n_blocks = _SEGMENT_HEADER.unpack_from(body)
    index = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs, _SEGMENT_HEADER.size)
    checkpoints = np.frombuffer(
        body, _CHECKPOINT_DTYPE, n_blocks, _SEGMENT_HEADER.size + index.nbytes
    )
    stream = np.frombuffer(
        body, np.uint8, offset=_SEGMENT_HEADER.size + index.nbytes + checkpoints.nbytes
    )
    bounds = lengths_to_bounds(index["n_tokens"])
    ids = code.decode(stream, checkpoints, np.diff(subdivide(bounds, IDS_PER_BLOCK)[0]))
    doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
    return (
        doc_ids,
        token_offset + bounds[:-1],
        np.diff(bounds),
        to_binary_array(ids.astype(TOKEN_ID_DTYPE, copy=False), bounds),
    )
