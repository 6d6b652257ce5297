"""Write, index and read web archive (WARC) files.

The index stores the file, offset, length, URL and digest of every record. Callers filter it with
any DataFrame operation, and only the byte ranges of the selected records are fetched.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.tasks import (
    Columns,
    iter_blocks,
    create_file,
    open_file,
    map_partitions,
    unique_name,
)
from reelmart.llm.warc_records import (
    REVISIT_PROFILE,
    gzip_members,
    pack_record,
    parse_record,
    payload_digest,
    safe_uri,
    unpack_record,
)
from reelmart.operators.joins import lookup_join
from reelmart.session import get_shuffle_partitions
from reelmart.sources.folders import Folder
from reelmart.sources.scratch import ScratchTable

_HEADERS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, "
    "refers_to_record string"
)
INDEX_SCHEMA = f"file string, offset long, length long, {_HEADERS_SCHEMA}"
RECORD_SCHEMA = f"{_HEADERS_SCHEMA}, payload binary"

_ROWS_PER_BATCH = 4096


def write_archives(
    pages: DataFrame,
    folder: Folder,
    *,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page that sorts last by ``page_id``
    and then ``url`` becomes the response, and the others become revisits of it. Files are written to
    ``files/``, roll over at about ``file_bytes``, and are gzipped at ``level``. The index is written
    last, to ``index/``, and excludes files left by failed or duplicate task attempts.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and a null ``page_id`` stays
    null and sorts first. Whitespace in URLs is percent-encoded. Duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces an empty index. Raises ``FileExistsError`` if the
    folder already has an index.
    """
    if (folder / "index").exists():
        raise FileExistsError(f"{folder.path} already holds archives")
    (folder / "files").create()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_id)

    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files, (folder / "files").uri, date, file_bytes, level
    )
    with ScratchTable(
        _find_revisit_targets(records.filter(F.length("payload") >= min_revisit_bytes))
    ) as revisits:
        records_with_targets = records.drop("content").join(
            revisits.rows, "record_id", "left"
        )
        map_partitions(
            write_partition, INDEX_SCHEMA, records_with_targets
        ).write.parquet((folder / "index").path)
    return read_index(folder)


def read_index(folder: Folder) -> DataFrame:
    """Read the index written by :func:`write_archives`, resolving paths against the folder's current location."""
    index = folder.spark.read.schema(INDEX_SCHEMA).parquet((folder / "index").path)
    return index.withColumn(
        "file", F.concat(F.lit(f"{(folder / 'files').uri}/"), "file")
    )


def index_archives(folder: Folder) -> DataFrame:
    """Index all ``*.warc.gz`` files under a folder, including third-party ones. Raises on a corrupt file."""
    reader = folder.spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(folder.path).select(F.col("_metadata.file_path").alias("file"))
    return map_partitions(_index_files, INDEX_SCHEMA, files)


def read_records(
    index_rows: DataFrame, *, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Read the archived headers and payload for each of the given index rows.

    The rows are sorted by file and offset. Records at most ``max_gap`` bytes apart are coalesced into
    one read of up to ``max_read`` bytes; a larger record is read on its own. Large files are split
    across tasks. Revisits have a null payload; see :func:`resolve_revisits`.
    """
    ranges = (
        index_rows.select("file", "offset", "length")
        .repartition(
            get_shuffle_partitions(index_rows.sparkSession),
            "file",
            F.floor(F.col("offset") / max_read),
        )
        .sortWithinPartitions("file", "offset")
    )
    return map_partitions(
        partial(_read_ranges, max_gap, max_read), RECORD_SCHEMA, ranges
    )


def resolve_revisits(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the ``responses`` row that each revisit refers to, or null if none."""
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    originals = responses.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup = originals.select(
        F.col("record_id").alias("refers_to_record"), F.struct("*").alias("original")
    )
    is_revisit = F.isnotnull("refers_to_record")
    resolved = lookup_join(
        records.drop("original").filter(is_revisit), lookup, "refers_to_record"
    )
    return resolved.unionByName(
        records.drop("original").filter(~is_revisit), allowMissingColumns=True
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, stop)`` byte ranges so that each group can be fetched in one read."""
    group: list[tuple[int, int]] = []
    for start, stop in ranges:
        if group and (start - group[-1][1] > max_gap or stop - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, stop))
    if group:
        yield group


def _find_revisit_targets(records: DataFrame) -> DataFrame:
    """Map each revisit to its original record. Payloads are not shuffled by digest, which may be skewed."""
    captures = records.select(
        "content", F.struct("page_id", "url", "record_id").alias("capture")
    )
    originals = captures.groupBy("content").agg(
        F.max("capture").alias("original"), F.count("*").alias("n")
    )
    return (
        lookup_join(captures, originals.filter(F.col("n") > 1), "content", "inner")
        .select(
            "capture.record_id",
            F.col("original.record_id").alias("refers_to_record"),
            F.col("original.url").alias("refers_to_url"),
        )
        .filter(F.col("record_id") != F.col("refers_to_record"))
        .distinct()
    )


def _write_files(
    uri: str, date: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    page_blocks = (
        batch[block].to_pylist()
        for batch in batches
        for block in iter_blocks(batch["payload"])
    )
    for first_block in page_blocks:
        file_name = unique_name("pages", ".warc.gz")
        with create_file(f"{uri}/{file_name}") as file:
            for pages in chain([first_block], page_blocks):
                yield list(
                    zip(
                        *[
                            (file_name, *_append_record(file, page, date, level))
                            for page in pages
                        ]
                    )
                )
                if file.tell() >= file_bytes:
                    break


def _append_record(file: pa.NativeFile, page: dict, date: str, level: int) -> tuple:
    """Write a page's record and return its index row, without the ``file`` column."""
    original_id = page["refers_to_record"]
    url = safe_uri(page["url"])
    digest = payload_digest(page["payload"])
    record_type = "revisit" if original_id else "response"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original_id:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": safe_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    offset = file.tell()
    length = file.write(pack_record(headers, page["payload"], level))
    return (
        offset,
        length,
        page["record_id"],
        record_type,
        page["page_id"],
        url,
        digest,
        original_id,
    )


def _index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = []
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        with open_file(uri) as file:
            for offset, length, content in gzip_members(file):
                rows.append((uri, offset, length, *parse_record(content)[:-1]))
                if len(rows) == _ROWS_PER_BATCH:
                    yield list(zip(*rows))
                    rows = []
    if rows:
        yield list(zip(*rows))


def _read_ranges(
    max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index_rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for uri, rows in groupby(index_rows, itemgetter(0)):
        with open_file(uri) as file:
            ranges = ((offset, offset + length) for _, offset, length in rows)
            for group in coalesce_ranges(ranges, max_gap, max_read):
                base_offset = group[0][0]
                content = file.read_at(group[-1][1] - base_offset, base_offset)
                yield list(
                    zip(
                        *(
                            unpack_record(
                                content[start - base_offset : stop - base_offset]
                            )
                            for start, stop in group
                        )
                    )
                )
