"""Scan text for credentials: high-recall regexes find candidates and a random forest filters false positives."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.secret_candidates import (
    SECRET_PATTERNS,
    Candidate,
    extract_features,
    build_dictionary,
    find_candidates,
)
from reelmart.llm.secret_examples import generate_synthetic_findings
from reelmart.llm.tasks import Columns, map_blocks, map_partitions
from reelmart.llm.text import decode_strings
from reelmart.sources.folders import Folder, TemporaryFolder
from reelmart.sources.scratch import ScratchTable, get_shared_folder

MASK = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: int, end: int, before: string, value: string, "
    "after: string, score: double>>"
)


@dataclass(frozen=True)
class Forest:
    """A Spark ML random forest flattened into arrays, so candidates can be scored in the task that finds them.

    This avoids joining findings back to the documents during redaction. Leaf nodes point to themselves.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    secret_shares: np.ndarray

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved ``RandomForestClassificationModel``. Its size is bounded by tree count and depth."""
        nodes_df = folder.spark.read.parquet((folder / "data").path).selectExpr(
            "treeID",
            "nodeData.id",
            "greatest(nodeData.split.featureIndex, 0)",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "coalesce(try_divide(nodeData.impurityStats[1], nodeData.impurityStats[0] + nodeData.impurityStats[1]), 0)",
        )
        tree_ids, node_ids, features, thresholds, *children, probs = map(
            np.array, zip(*sorted(nodes_df.collect()))
        )
        roots = np.flatnonzero(node_ids == 0)
        return cls(
            roots,
            features,
            thresholds,
            roots[tree_ids] + np.where(np.less(children, 0), node_ids, children),
            probs,
        )

    def scores(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of being a secret, averaged over the leaf it reaches in each tree."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        prev_nodes = None
        while not np.array_equal(nodes, prev_nodes):
            goes_right = (
                np.take_along_axis(feature_matrix, self.features[nodes], 1)
                > self.thresholds[nodes]
            )
            prev_nodes = nodes
            nodes = self.children[goes_right.astype(np.intp), nodes]
        return self.secret_shares[nodes].mean(1)


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the dictionary used to extract its features."""

    forest: Forest
    dictionary: frozenset[str]

    @classmethod
    def from_fields(cls, forest: dict[str, list], dictionary: list[str]) -> Self:
        """Rebuild a scanner from its deserialized JSON fields."""
        return cls(
            Forest(**{name: np.array(values) for name, values in forest.items()}),
            frozenset(dictionary),
        )

    def scan(
        self, texts: pa.Array, paths: pa.Array
    ) -> list[list[tuple[Candidate, float]]]:
        """Return the ``(candidate, score)`` pairs for each text."""
        # Prefilter with RE2, which rules out most texts many times faster than Python's re.
        has_match = pc.match_substring_regex(
            texts.cast(pa.large_binary()), "|".join(SECRET_PATTERNS.values())
        )
        rows = pc.indices_nonzero(has_match)
        findings = [
            (
                row,
                c,
                extract_features(c.before, c.value, c.after, path, self.dictionary),
            )
            for row, text, path in zip(
                rows.to_pylist(),
                decode_strings(texts.take(rows)),
                decode_strings(paths.take(rows)),
            )
            for c in find_candidates(text)
        ]
        results = [[] for _ in range(len(texts))]
        if findings:
            scores = self.forest.scores(
                np.array([features for *_, features in findings])
            )
            for (row, candidate, _), score in zip(
                findings, scores.tolist(), strict=True
            ):
                results[row].append((candidate, score))
        return results


def fit_scanner(
    findings_df: DataFrame,
    dictionary: frozenset[str],
    *,
    num_trees: int = 40,
    max_depth: int = 12
) -> SecretScanner:
    """Train a scanner on all findings, using ``path``, ``before``, ``value``, ``after`` and the label ``is_secret``.

    Null strings are treated as empty and unlabelled rows are ignored. Both classes must be present.
    """
    spark = findings_df.sparkSession
    dictionary_bc = spark.sparkContext.broadcast(dictionary)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            findings = zip(
                *(
                    decode_strings(batch[name])
                    for name in ("before", "value", "after", "path")
                )
            )
            yield [
                extract_features(*finding, dictionary_bc.value) for finding in findings
            ], batch["is_secret"]

    labelled_df = findings_df.filter(F.isnotnull("is_secret")).select(
        "before", "value", "after", "path", "is_secret"
    )
    with ScratchTable(
        map_partitions(featurize, "features array<double>, label double", labelled_df)
    ) as training_table:
        if training_table.rows.agg(F.max("label") - F.min("label")).first()[0] != 1:
            raise ValueError("the findings must include both secrets and false alarms")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        model = classifier.fit(
            training_table.rows.withColumn("features", array_to_vector("features"))
        )
    with TemporaryFolder(get_shared_folder(spark), "forest") as folder:
        model.save(folder.path)
        return SecretScanner(Forest.load(folder), dictionary)


def default_scanner(
    spark: SparkSession, tokenizer_path: Path | str, extra_df: DataFrame | None = None
) -> SecretScanner:
    """Train on synthetic findings plus any in ``extra_df``, using the tokenizer vocabulary as the dictionary."""
    dictionary = build_dictionary(tokenizer_path)
    findings_df = generate_synthetic_findings(spark, dictionary)
    return fit_scanner(
        (
            findings_df
            if extra_df is None
            else findings_df.union(extra_df.select(*findings_df.columns))
        ),
        dictionary,
    )


def find_secrets(
    docs_df: DataFrame, scanner: SecretScanner, path: Column | str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``path`` and ``findings`` (candidates with context and score) for every row.

    Manually labelled findings can be passed to :func:`fit_scanner`. They contain the candidates in plaintext,
    so store them as securely as credentials. Null or empty text has no findings; a null path is treated as empty.
    """
    scanner_bc = docs_df.sparkSession.sparkContext.broadcast(scanner)

    def scan_block(texts: pa.Array, paths: pa.Array) -> Columns:
        return [
            [
                [(*candidate, score) for candidate, score in matches]
                for matches in scanner_bc.value.scan(texts, paths)
            ]
        ]

    path = F.col(path) if isinstance(path, str) else path
    findings = map_blocks(scan_block, _FINDINGS_SCHEMA, "text", path)["findings"]
    return docs_df.select("doc_id", path.alias("path"), findings.alias("findings"))


def redact_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace candidates scoring at least ``threshold`` with ``[REDACTED]``, merging overlapping spans.

    All rows and columns are preserved, and null or secret-free text is unchanged. Requires no shuffle.
    """
    scanner_bc = docs_df.sparkSession.sparkContext.broadcast(scanner)

    def redact_block(texts: pa.Array, paths: pa.Array) -> Columns:
        secrets_by_row = (
            [c for c, score in matches if score >= threshold]
            for matches in scanner_bc.value.scan(texts, paths)
        )
        return [
            [
                (
                    _mask_secrets(*decode_strings(texts[i : i + 1]), secrets)
                    if secrets
                    else None
                )
                for i, secrets in enumerate(secrets_by_row)
            ]
        ]

    return docs_df.withColumn(
        "text",
        F.coalesce(
            map_blocks(redact_block, "text string", "text", path)["text"], "text"
        ),
    )


def _mask_secrets(text: str, secrets: list[Candidate]) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], MASK]
        cursor = max(cursor, secret.end)
    return "".join(parts) + text[cursor:]
