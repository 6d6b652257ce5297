"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns.

    python corpus_pipeline.py --data /data/corpus --target /data/stages --output /data/packed
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cli import main
from reelmart.llm.corpus import compute_content_hash, read_table, ensure_min_partitions
from reelmart.llm.decontamination import drop_leaks, find_leaks
from reelmart.llm.near_duplicates import drop_near_duplicates, jaccard_join
from reelmart.llm.packing import split_documents, pack_pieces
from reelmart.llm.secret_scan import default_scanner, redact_secrets
from reelmart.llm.tokenizing import BYTE_VOCABULARY, tokenize, vocabulary_file
from reelmart.llm.toxicity import drop_toxic, fit_toxicity
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.warehouse import Warehouse

SEQUENCE_TOKENS = 1024
END_ID = 2

log = logging.getLogger("reelmart.corpus_pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Empty and null texts are kept."""
    return drop_toxic(
        ensure_min_partitions(docs),
        fit_toxicity(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Empty and null texts are kept."""
    return drop_near_duplicates(docs, jaccard_join(ensure_min_partitions(docs)))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Empty and null texts are kept."""
    return drop_leaks(
        docs,
        find_leaks(ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``. No documents are dropped."""
    scanner = default_scanner(spark, vocabulary_file(BYTE_VOCABULARY))
    return redact_secrets(ensure_min_partitions(docs), scanner).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and packed position. Null text yields only ``END_ID``."""
    tokenized_df = tokenize(
        ensure_min_partitions(docs), vocabulary_file(BYTE_VOCABULARY), END_ID
    )
    chunks_df = split_documents(tokenized_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and replaces the previous one.

    If ``target`` is set, all outputs are kept there so an interrupted run can resume; see :func:`run_pending_stages`.
    """
    if target:
        return run_pending_stages(Warehouse(spark, target), sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.drop()
    return current_table.keep()


def run_pending_stages(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Run the stages with no output in the warehouse, publishing each output as a table named after its stage.

    Outputs are versioned by a content hash of the input tables, so any input change reruns every stage.
    Changes to code or vocabularies are not detected and require a new warehouse.
    """
    spark = warehouse.spark
    docs = read_table(spark, sf_dir, "documents")
    input_hash = compute_content_hash(
        docs,
        read_table(spark, sf_dir, "labels"),
        read_table(spark, sf_dir, "benchmark"),
    )
    for name, stage in STAGES:
        if not warehouse.has(name, input_hash):
            warehouse.replace(name, stage(spark, docs, sf_dir), input_hash)
        docs = warehouse.read(name, input_hash)
        log.info("%s: %d rows", name, docs.count())
    return docs


if __name__ == "__main__":
    main(["run", "pipeline", *sys.argv[1:]], {"pipeline": run})
