"""Test reading and writing CSV exports. All files are synthetic, and many are deliberately malformed."""

import random
import re

import pytest

from reelmart.plans.loading import jobs
from reelmart.sources.csv_exports import HEADER, inspect_files, read_records
from reelmart.sources.csv_output import write_csv
from reelmart.sources.deliveries import Delivery
from reelmart.sources.warehouse import Warehouse
from tests.support import BOM, to_multiset, collect_as_dict, make_df, session_settings

HEADER_LINE = ",".join(HEADER)
FILE_ENDING_CASES = [
    f"{prefix}{HEADER_LINE}\nMovie,{ending}"
    for prefix in ("", BOM)
    for ending in (
        "Eta\r",
        "Eta\r\n",
        "Eta\r\n\r",
        '"Eta\r\n"\r',
        '"Eta\r\n',
        '"Eta\n\n\r',
    )
]
QUARANTINE_TABLES = ("quarantined_files", "quarantined_lines", "quarantined_records")


def parse_csv_reference(text):
    """Parse CSV character by character into lists of fields. Return None on an unterminated quote."""
    records = []
    fields = []
    field = ""
    state = "start"
    for token in re.findall(r"\r\n|.", text.removeprefix(BOM), re.DOTALL) + ["\n"]:
        if state == "quoted":
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == '"' and state != "plain":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def expected_records(contents):
    for file_id, content in enumerate(contents, 1):
        header, *records = parse_csv_reference(content) or [[]]
        if not set(HEADER) <= set(header):
            continue
        for record_no, fields in enumerate(records):
            if len(fields) <= len(header):
                record = {name: field for name, field in zip(header, fields) if field}
                year = record.get("release_year", "")
                record["release_year"] = (
                    int(year) if re.fullmatch("[0-9]{1,4}", year) else None
                )
                yield file_id, record_no, *map(record.get, HEADER)


def generate_csv_contents(files, pieces):
    rng = random.Random(files)
    alphabet = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "é",
        "19",
        "#",
    ]
    return [
        rng.choice(["", BOM, "\r\n"])
        + ",".join(rng.sample([*HEADER, '"ex\ntra"'], len(HEADER) + 1))
        + rng.choice(["\n", "\r\n"])
        + "".join(rng.choices(alphabet, k=pieces))
        for _ in range(files)
    ] + [
        "",
        BOM,
        "\n" * 300,
        HEADER_LINE,
        '"' + HEADER_LINE * 5,
        "title\n" + "Eta\n" * 99,
        *FILE_ENDING_CASES,
    ]


def create_catalog_files_df(spark, contents):
    return make_df(
        spark,
        "catalog_files",
        [(file_id, "a.csv", None, text) for file_id, text in enumerate(contents, 1)],
    )


def create_delivery(spark, contents):
    return Delivery.from_table(create_catalog_files_df(spark, contents))


def test_parsed_records_match_reference_parser(spark, warehouse):
    contents = generate_csv_contents(files=400, pieces=60)
    assert to_multiset(
        read_records(create_delivery(spark, contents), warehouse)
    ) == to_multiset(expected_records(contents))


def read_records_and_quarantines(spark, delivery):
    warehouse = Warehouse(spark)
    records_df = read_records(delivery, warehouse)
    return {"records": to_multiset(records_df)} | {
        name: to_multiset(warehouse.read(name)) for name in QUARANTINE_TABLES
    }


def test_whole_file_and_line_by_line_reads_match_for_table_source(spark):
    contents = generate_csv_contents(files=5, pieces=20_000) * 2
    files_df = create_catalog_files_df(spark, [*contents, None])
    whole = read_records_and_quarantines(spark, Delivery.from_table(files_df))
    split = read_records_and_quarantines(spark, Delivery.from_table(files_df, 0))
    assert (
        whole == split
        and whole["records"] == to_multiset(expected_records(contents))
        and all(whole.values())
    )
    assert to_multiset(inspect_files(files_df, whole_file_bytes=0)) == to_multiset(
        inspect_files(files_df)
    )


def test_whole_file_and_split_reads_match_for_folder_source(spark, tmp_path):
    contents = generate_csv_contents(files=12, pieces=2000)
    folder = tmp_path / "new exports"
    folder.mkdir()
    for i, content in enumerate(contents):
        (folder / f"part {i:02}.csv").write_bytes(content.encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        deliveries = (
            Delivery.from_folder(spark, str(folder), size) for size in (1 << 20, 200, 0)
        )
        whole, mixed, split = (
            read_records_and_quarantines(spark, delivery) for delivery in deliveries
        )
    assert whole == mixed == split and whole["records"] == to_multiset(
        expected_records(contents)
    )
    reasons = {file_id: reason for file_id, _, reason in whole["quarantined_files"]}
    assert [reasons.get(file_id) for file_id in range(13, 19)] == [
        *["empty"] * 3,
        None,
        "cut_off",
        "lacks_column",
    ]


def test_quarantines_hidden_files_and_ignores_marker_files(spark, warehouse, tmp_path):
    folder = tmp_path / "exports"
    for name in ("a.csv", "_b.csv", "deep/.c.csv", "_SUCCESS", "deep/.gone.crc"):
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(f"{HEADER_LINE}\nMovie,Eta")
    assert (
        read_records(Delivery.from_folder(spark, str(folder)), warehouse).count() == 1
    )
    expected = {
        f"file:{folder}/{name}": "hidden_name" for name in ("_b.csv", "deep/.c.csv")
    }
    assert (
        collect_as_dict(warehouse.read("quarantined_files"), "file_name", "reason")
        == expected
    )


def test_quarantines_invalid_files_and_records_with_raw_content(spark, warehouse):
    extra_fields_line = "Movie," * 11
    contents = [
        None,
        f'{HEADER_LINE}\nMovie,"Et',
        "title\nEta",
        f"{HEADER_LINE}\n{extra_fields_line}\nMovie,Eta",
    ]
    records_df = read_records(create_delivery(spark, contents), warehouse)

    assert to_multiset(
        records_df.select("file_id", "record_no", "title")
    ) == to_multiset([(4, 1, "Eta")])
    reasons = collect_as_dict(warehouse.read("quarantined_files"), "file_id", "reason")
    assert reasons == {1: "empty", 2: "cut_off", 3: "lacks_column"}
    lines_df = warehouse.read("quarantined_lines").select("file_id", "line_no", "text")
    assert to_multiset(lines_df) == to_multiset(
        [(2, 0, HEADER_LINE), (2, 1, 'Movie,"Et'), (3, 0, "title"), (3, 1, "Eta")]
    )
    assert to_multiset(warehouse.read("quarantined_records")) == to_multiset(
        [(4, 0, "a.csv", "surplus_cells", extra_fields_line)]
    )


def test_na_is_null_only_when_listed_in_null_tokens(spark, warehouse):
    delivery = create_delivery(spark, [f"{HEADER_LINE}\nMovie,NA"])
    assert read_records(delivery, warehouse).first().title == "NA"
    assert read_records(delivery, warehouse, null_tokens=["NA"]).first().title is None


def test_reads_large_field_without_truncation(spark, warehouse):
    title = 'word, "quote"\n' * 100_000
    content = HEADER_LINE + '\nMovie,"' + title.replace('"', '""') + '"'
    assert (
        read_records(create_delivery(spark, [content]), warehouse).first().title
        == title
    )


def test_reads_file_with_many_records_in_linear_time(spark, warehouse):
    content = (
        HEADER_LINE
        + "".join(f'\r\nMovie,"No. {record_no}"' for record_no in range(300_000))
        + "\n" * 300_000
    )
    records_df = read_records(create_delivery(spark, [content]), warehouse)
    assert records_df.filter("title = concat('No. ', record_no)").count() == 300_000


def test_write_csv_round_trips_field_values(spark, warehouse):
    rng = random.Random(5)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        BOM,
        "\0",
        "a",
        "🎬",
    ]
    values = [
        None,
        "NA",
        "null",
        *("".join(rng.choices(alphabet, k=k % 6 + 1)) for k in range(900)),
    ]
    df = spark.createDataFrame(
        list(zip(range(999), values, values[::-1])), "id int, a string, b string"
    )
    assert to_multiset(write_csv(df, warehouse.root / "out")) == to_multiset(df)


def test_star_schema_export_round_trips(spark, awkward_dir, target):
    exported_df = jobs.export_flat_catalog(spark, awkward_dir, target).drop("show_id")
    reloaded_df = jobs.read_catalog_csv(spark, awkward_dir, csv_folder=target)
    assert to_multiset(reloaded_df.select(*exported_df.columns)) == to_multiset(
        exported_df
    )
