"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size row score count fingerprint ids key shard offset sequence_id found seeded turn label".split()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "vo", "ri", "pe", "du", "ga", "ho"),
):
    """Generate random words of two to four syllables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "!!! ... ???",
    "Ünïcödé İ ß 中文字 🎬\N{NO-BREAK SPACE}x\0y",
    "it's  two\n\n spaces <|endoftext|> ",
    "a" * 30_000,
    generate_text(0, 40_000),
]
# The edge-case texts, plus a duplicate row, an ID with two texts, a null ID, and the min and max 64-bit IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "word"),
    (4, "other"),
    (None, "nameless"),
    (2**63 - 1, "z"),
    (-(2**63), "z"),
]


def make_documents_df(spark, rows, partitions=3):
    """Build documents from ``(doc_id, text)`` tuples or texts, with other fields null and conflicting columns added."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = spark.createDataFrame(table("documents", rows), SCHEMAS["documents"])
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    ).repartition(partitions)


def table(name, rows):
    """Build an Arrow input table from tuples of its leading columns. The remaining columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, name, rows):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(table(name, rows), SCHEMAS[name])


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def read_sample_rows(data_dir, name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
