"""Corpus preparation jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that train a model save it to ``model_file`` if given; the file must not already exist. With
``train=False`` they load the model from that file instead and need no labels.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
    warc,
    winnowing,
)
from reelmart.llm.corpus import in_fold, read_table, ensure_min_partitions
from reelmart.llm.model_files import Model, load_model, save_model
from reelmart.llm.tokenizing import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    tokenize,
    vocabulary_file,
)
from reelmart.sources.folders import Folder
from reelmart.sources.scratch import materialize, resolve_target_folder


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    vocabulary: str = BYTE_VOCABULARY,
    end_id: int = 2,
) -> DataFrame:
    """Bin-pack documents into sequences and return each chunk with its position and checksum."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    chunks = packing.split_documents(
        tokenize(docs, vocabulary_file(vocabulary), end_id), capacity
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    vocabulary: str = BYTE_VOCABULARY,
    end_id: int = 0,
) -> DataFrame:
    """Write token ids to Huffman-coded files, then read them back and return one row per document."""
    folder = resolve_target_folder(spark, target)
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    token_files.write_token_files(
        tokenize(docs, vocabulary_file(vocabulary), end_id), folder
    )
    return (
        token_files.read_token_files(folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str = PIECE_VOCABULARY
) -> DataFrame:
    """Count the tokens in each document using a unigram model of the vocabulary."""
    model = token_counts.UnigramModel.from_sentencepiece(vocabulary_file(vocabulary))
    return token_counts.count_tokens(
        ensure_min_partitions(read_table(spark, data_dir, "documents")), model
    )


def fingerprint_corpus(
    spark: SparkSession, data_dir: str, k: int = 5, window: int = 8
) -> DataFrame:
    """Fingerprint every document, so that its passages can be recognised and located in other texts."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return winnowing.fingerprint_documents(docs, k, window).select(
        "doc_id", "fingerprint"
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages to indexed WARC files, then read them back and return one row per page."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(
        pages, resolve_target_folder(spark, target), min_revisit_bytes=min_revisit_bytes
    )
    with_sizes = warc.read_records(index).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    records = materialize(with_sizes.drop("payload", "url"))
    return warc.resolve_revisits(records, records).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def score_toxic_documents(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    held_out_fold: int = 0,
    model_file: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Score every document for toxicity and mark its toxic spans, holding one fold out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(folds, held_out_fold)

    def fit() -> toxicity.ToxicityModel:
        return toxicity.fit_toxicity(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        )

    model = _fit_or_load(spark, toxicity.ToxicityModel, fit, model_file, train)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(ensure_min_partitions(docs), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "toxic_tokens",
        "spans",
    )


def scan_for_secrets(
    spark: SparkSession,
    data_dir: str,
    findings: str | None = None,
    vocabulary: str = BYTE_VOCABULARY,
    threshold: float = 0.5,
    model_file: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Locate the credentials in every document, omitting their values from the output.

    ``findings`` is the path to a Parquet table of labelled findings that supplement the synthetic training data.
    """

    def fit() -> secret_scan.SecretScanner:
        custom_findings = spark.read.parquet(findings) if findings else None
        return secret_scan.default_scanner(
            spark, vocabulary_file(vocabulary), custom_findings
        )

    scanner = _fit_or_load(spark, secret_scan.SecretScanner, fit, model_file, train)
    scan_results = secret_scan.find_secrets(
        ensure_min_partitions(read_table(spark, data_dir, "documents")), scanner
    )
    secrets = F.filter("findings", lambda finding: finding["score"] >= threshold)
    return scan_results.select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(secrets).alias("n_secrets"),
        F.transform(
            secrets, lambda finding: finding.dropFields("before", "value", "after")
        ).alias("secrets"),
    )


def identify_document_languages(
    spark: SparkSession,
    data_dir: str,
    folds: int = 4,
    held_out_fold: int = 2,
    model_file: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict every document's language, holding one fold out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(folds, held_out_fold)

    def fit() -> language.LanguageModel:
        return language.fit_languages(docs.filter(~held_out))

    model = _fit_or_load(spark, language.LanguageModel, fit, model_file, train)
    predictions = language.identify_languages(ensure_min_partitions(docs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def flag_benchmark_leaks(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the span of its best match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        ensure_min_partitions(docs),
        read_table(spark, data_dir, "benchmark"),
        share=share,
    )
    return decontamination.flag_leaks(docs, leaks)


def group_near_duplicates(
    spark: SparkSession, data_dir: str, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its links."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return near_duplicates.jaccard_join(docs, width=width, threshold=threshold)


def _fit_or_load(
    spark: SparkSession,
    kind: type[Model],
    fit: Callable[[], Model],
    model_file: str | None,
    train: bool,
) -> Model:
    if not train:
        if not model_file:
            raise ValueError("without training, model_file must name a saved model")
        return load_model(kind, Folder(spark, model_file))
    model = fit()
    if model_file:
        save_model(model, Folder(spark, model_file))
    return model
