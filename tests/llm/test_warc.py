"""Test WARC archive round trips and index-based selective reads. All pages are synthetic."""

import gzip
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from reelmart.llm import jobs
from reelmart.llm.warc import (
    coalesce_ranges,
    resolve_revisits,
    index_archives,
    read_records,
    write_archives,
)
from reelmart.registry import get_equivalent_sql
from reelmart.sources.folders import Folder
from tests.llm.support import CONFLICTING_COLUMNS, make_df, generate_text, write_corpus
from tests.support import to_multiset

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né🎬\0"
PAGES = [
    (1, "http://a.example/", "same"),
    (9, "http://b.example/", "same"),
    (-5, None, "same"),
    (2, "http://a.example/x y\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (3, "http://é.example/", None),
    (4, "", ""),
    (5, "http://a.example/long", generate_text(0, 400_000)),
]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "web archives"))


@pytest.mark.parametrize("pages", ["sample", PAGES, []], ids=["sample", "odd", "empty"])
def test_job_matches_equivalent_sql(spark, sample_dir, tmp_path, pages):
    data_dir = sample_dir if pages == "sample" else write_corpus(tmp_path, pages=pages)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        expected = conn.sql(get_equivalent_sql(jobs.archive_pages))
        result_df = jobs.archive_pages(spark, data_dir)
        assert (result_df.columns, to_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def test_payloads_round_trip_with_duplicate_rows_and_null_ids(spark, folder):
    pages = [
        *PAGES,
        PAGES[0],
        PAGES[1],
        (9, "http://c.example/", "same"),
        (None, None, "same"),
        (None, None, "own"),
    ]
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "payload", "record_id"], F.lit("mine")
    )
    records_df = read_records(
        write_archives(
            make_df(spark, "pages", pages).withColumns(conflicting_columns), folder
        )
    )
    resolved_df = resolve_revisits(records_df, records_df).select(
        "page_id", F.coalesce("payload", "original.payload")
    )
    assert to_multiset(resolved_df) == to_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )
    assert to_multiset(
        records_df.filter(F.col("payload") == b"same").select("url")
    ) == {("http://c.example/",): 1}
    assert ("http://a.example/x%20y%0D%0AWARC-Type:%20revisit",) in to_multiset(
        records_df.select("url")
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, folder):
    index_df = write_archives(
        make_df(spark, "pages", PAGES), folder, min_revisit_bytes=1
    )
    assert to_multiset(
        index_df.filter("record_type = 'revisit'").select("page_id")
    ) == to_multiset([(1,), (-5,)])
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, "pages", PAGES), folder)


def test_scanning_archives_rebuilds_index(spark, folder):
    pages_df = make_df(
        spark,
        "pages",
        [*PAGES, *((i, None, generate_text(i, 350_000)) for i in (20, 21))],
    )
    index_df = write_archives(pages_df.coalesce(1), folder, file_bytes=1000)
    assert index_df.select("file").distinct().count() > 1
    assert to_multiset(index_archives(folder)) == to_multiset(index_df)
    for file in Path(folder.path, "files").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_only_selected_records_are_read(spark, folder):
    index_df = write_archives(
        make_df(
            spark, "pages", [(i, None, generate_text(i, 50)) for i in range(30)]
        ).coalesce(1),
        folder,
    )
    (file,) = Path(folder.path, "files").iterdir()
    content = bytearray(file.read_bytes())
    # Deliberately corrupt the unselected records by zeroing their bytes.
    for row in index_df.filter("page_id % 3 > 0").collect():
        content[row.offset : row.offset + row.length] = bytes(row.length)
    file.write_bytes(content)
    result_df = read_records(index_df.filter("page_id % 3 = 0"), max_read=3000).select(
        "page_id", "payload"
    )
    assert to_multiset(result_df) == to_multiset(
        (i, generate_text(i, 50).encode()) for i in range(0, 30, 3)
    )


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 20), (25, 30), (50, 60), (60, 95), (95, 500)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=40)) == [
        ranges[:3],
        *([byte_range] for byte_range in ranges[3:]),
    ]


def test_indexes_third_party_archive_and_rejects_truncated_file(spark, tmp_path):
    warcinfo_record = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    response_record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
        b"Content-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n"
    )
    file = tmp_path / "crawl.warc.gz"
    content = gzip.compress(warcinfo_record) + gzip.compress(response_record)
    file.write_bytes(content)
    records_df = read_records(index_archives(Folder(spark, str(tmp_path)))).select(
        "record_type", "url", "payload"
    )
    assert to_multiset(records_df) == to_multiset(
        [("warcinfo", None, b"hi"), ("response", "http://a.example/", b"body")]
    )
    file.write_bytes(content[:-9])
    with pytest.raises(Exception, match="ends inside the record"):
        index_archives(Folder(spark, str(tmp_path))).collect()
