"""Toxic span detection and document scoring with a conditional random field (CRF)."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.crf import Posterior, fit_chain
from reelmart.llm.ragged import lengths_to_bounds, concat_ranges, row_sums, subdivide
from reelmart.llm.tasks import Columns, iter_blocks, to_list_array, map_blocks
from reelmart.llm.text import Tokens, spelling, tokenize_words
from reelmart.llm.toxic_cues import label_toxic_words
from reelmart.llm.worker import get_or_create_state, release_memory
from reelmart.operators.groups import union_all

# A word's features are the full word (0) and its stems, which generalize to other forms of the word.
_STEM_LENGTHS = (0, 7, 6, 5, 4, 3)
_PASSAGE_TOKENS = 8
_WORD_CACHE_SIZE = 1 << 18
# Training shares the machine with the Spark driver, so it uses smaller blocks than an executor task.
_SAMPLE_BLOCK_BYTES = 1 << 18
_TOXICITY_SCHEMA = (
    "score double, toxic_tokens double, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the logistic ``calibration`` that maps token marginals to a document score."""

    weights: Mapping[str, float]
    bias: float
    transitions: np.ndarray
    calibration: np.ndarray

    @classmethod
    def from_fields(
        cls,
        weights: Mapping[str, float],
        bias: float,
        transitions: list,
        calibration: list,
    ) -> Self:
        """Build a model from fields deserialized from JSON."""
        return cls(weights, bias, np.array(transitions), np.array(calibration))

    def emission(self, word: bytes) -> float:
        """Return the word's emission score for the toxic tag."""
        text = spelling(word)
        return self.bias + sum(
            self.weights.get(_feature(text, length), 0.0) for length in _STEM_LENGTHS
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    spans: str | None = None,
    sample_docs: int = 2000,
    sample_chars: int = 6_000_000,
    sample_passages: int | None = 24_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    The CRF needs token labels. They come from the ``labels`` column named by ``spans``, an array of
    ``start``/``end`` structs, or are inferred by :mod:`~reelmart.llm.toxic_cues` if none is given.
    Each class is randomly sampled down to ``sample_docs`` documents and ``sample_chars`` total characters.
    The documents are split into eight-word passages, and the CRF is fitted on a random sample of
    ``sample_passages`` of them (all if None). Passages with toxic tokens make up at most half of that
    limit, and only features of toxic tokens in the sampled passages get a weight.

    Rows with a null id, label or text are ignored, texts are deduplicated, and conflicting labels
    resolve to toxic. Unless both classes have examples, the model scores no text as toxic.
    """
    spans_col = (
        F.col(spans)
        if spans
        else F.lit(None).cast("array<struct<start: long, end: long>>")
    )
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max(spans_col).alias("spans"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("turn", F.xxhash64("doc_id"))
    )
    sampled_labels = union_all(
        doc_labels.filter(F.col("toxic") == label).orderBy("turn").limit(sample_docs)
        for label in (0, 1)
    )
    eligible_docs = docs.select("doc_id", "text").filter(
        F.length("text") <= sample_chars
    )
    sample = (
        eligible_docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*(F.max(column).alias(column) for column in ("toxic", "spans", "turn")))
        .withColumn(
            "chars",
            F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy("turn")),
        )
        .filter(F.col("chars") <= sample_chars)
        .toArrow()
        .sort_by([("turn", "ascending"), ("text", "ascending")])
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    span_labels = sample["spans"].to_pylist() if spans else None
    return fit_sample(
        sample["text"].combine_chunks(), is_toxic, span_labels, sample_passages
    )


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of ``score`` (0 to 1), the expected number of ``toxic_tokens``, and ``spans``.

    A span is a run of words with a toxic probability of at least 0.5 each, given as ``[start, end)`` in
    code points. The whole text is tagged as one sequence. Null texts and texts without words score 0.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def predict_block(texts: pa.Array) -> Columns:
        tokens = tokenize_words(texts)
        cached_emission = get_or_create_state(
            lambda: lru_cache(_WORD_CACHE_SIZE)(broadcast_model.value.emission)
        )
        emissions = np.fromiter(map(cached_emission, tokens.distinct), float)[
            tokens.codes
        ]
        marginals = Posterior(
            emissions, broadcast_model.value.transitions, tokens.bounds
        ).marginals()
        scores = _sigmoid(
            _calibration_features(marginals, tokens.bounds)
            @ broadcast_model.value.calibration
        )
        # Round off floating-point noise, which depends on the text's position in its block.
        scores, expected_counts = np.round(
            [scores * (np.diff(tokens.bounds) > 0), row_sums(marginals, tokens.bounds)],
            9,
        )
        return scores, expected_counts, _extract_spans(tokens, marginals >= 0.5)

    return map_blocks(predict_block, _TOXICITY_SCHEMA, text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_toxicity` fields for each row, based only on its text."""
    return docs.select("doc_id", predict_toxicity("text", model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(predict_toxicity("text", model)["score"] < threshold)


def fit_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    spans: Sequence[list[dict] | None] | None,
    sample_passages: int | None,
) -> ToxicityModel:
    """Fit the CRF on the sample's tokens, then fit the calibration on its documents."""
    vocabulary, codes, bounds, offsets = _tokenize_sample(
        texts, keep_offsets=spans is not None
    )
    feature_names, features = _index_features(vocabulary)
    release_memory()
    if spans is None:
        tags = label_toxic_words(features, codes, bounds, is_toxic)[codes] & np.repeat(
            is_toxic, np.diff(bounds)
        )
    else:
        tags = np.zeros(len(codes), bool)
        for doc_start, doc_end, doc_spans in zip(bounds, bounds[1:], spans):
            starts, ends = offsets[:, doc_start:doc_end]
            for span in doc_spans or []:
                tags[doc_start:doc_end] |= (ends > span["start"]) & (
                    starts < span["end"]
                )

    passage_bounds, _ = subdivide(bounds, _PASSAGE_TOKENS)
    passage_ids = np.random.default_rng(0).permutation(len(passage_bounds) - 1)
    if sample_passages is not None:
        has_tag = row_sums(tags.astype(np.int8), passage_bounds)[passage_ids] > 0
        passage_ids = np.concatenate(
            [passage_ids[has_tag][: sample_passages // 2], passage_ids[~has_tag]]
        )[:sample_passages]
    lengths = np.diff(passage_bounds)[passage_ids]
    token_indices = concat_ranges(passage_bounds[passage_ids], lengths)
    # Only features of toxic tokens get a weight, which keeps the model small.
    active_features = np.union1d(
        features[codes[token_indices][tags[token_indices]]], [0]
    )
    reindexed = np.where(
        np.isin(features, active_features),
        np.searchsorted(active_features, features),
        0,
    )
    weights, bias, transitions = fit_chain(
        reindexed[codes[token_indices]], tags[token_indices], lengths_to_bounds(lengths)
    )
    weights_by_name = dict(
        zip(feature_names.take(active_features[1:]).to_pylist(), weights[1:].tolist())
    )
    model = ToxicityModel(
        weights_by_name, bias, transitions, calibration=np.array([-30.0, 0, 0])
    )
    if not tags.any() or is_toxic.all():
        return model

    emissions = weights[reindexed].sum(1) + bias
    doc_features = []
    for block in iter_blocks(texts):
        block_bounds = bounds[block.start : block.stop + 1]
        marginals = Posterior(
            emissions[codes[block_bounds[0] : block_bounds[-1]]],
            transitions,
            block_bounds - block_bounds[0],
        ).marginals()
        doc_features.append(
            _calibration_features(marginals, block_bounds - block_bounds[0])
        )
    return replace(
        model, calibration=_fit_logistic(np.concatenate(doc_features), is_toxic)
    )


def _feature(word: str, stem_length: int) -> str:
    """Return the word's stem, the full word if ``stem_length`` is 0, or '' if the word is too short."""
    if not stem_length:
        return word
    return f"{word[:stem_length]}*" if len(word) > stem_length else ""


def _index_features(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all feature names, most specific first, and the feature ids of each word."""
    words = vocabulary.to_pylist()
    names = [pa.array([""])]
    id_columns = []
    next_id = count(1).__next__
    # Stem lengths share no features, so only one length's names are held as Python objects at a time.
    for length in _STEM_LENGTHS:
        feature_ids = defaultdict(next_id, {"": 0})
        id_columns.append(
            np.fromiter(
                (feature_ids[_feature(word, length)] for word in words), np.int32
            )
        )
        names.append(pa.array(list(feature_ids))[1:])
    return pa.concat_arrays(names), np.column_stack(id_columns)


def _tokenize_sample(
    texts: pa.Array, keep_offsets: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize in blocks and return the combined vocabulary, token codes, text bounds and token offsets."""
    word_ids = defaultdict(count().__next__)
    codes = [np.zeros(0, np.int32)]
    lengths = []
    offsets = [np.zeros((2, 0), np.int32)]
    for block in iter_blocks(texts, _SAMPLE_BLOCK_BYTES):
        tokens = tokenize_words(texts[block])
        codes.append(
            np.array([word_ids[word] for word in tokens.distinct], np.int32)[
                tokens.codes
            ]
        )
        lengths.extend(np.diff(tokens.bounds))
        if keep_offsets:
            offsets.append(
                np.array(tokens.offsets(np.arange(len(tokens.codes))), np.int32)
            )
    return (
        pa.array(map(spelling, word_ids), pa.string()),
        np.concatenate(codes),
        lengths_to_bounds(lengths),
        np.hstack(offsets),
    )


def _calibration_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build each text's calibration features from its soft count of toxic tokens and its length.

    Length is included because long texts are more likely to contain false positives. Squaring the
    marginals stops many low-probability tokens from adding up to a detection.
    """
    soft_counts = row_sums(marginals**2, bounds)
    lengths = np.diff(bounds)
    return np.column_stack(
        [np.ones(len(lengths)), np.log(soft_counts + 0.1), np.log1p(lengths / 500)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, num_iterations: int = 25
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(3)
    ridge = np.diag([0.01, 0.3, 0.3])
    for _ in range(num_iterations):
        scores = _sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + ridge @ weights
        )
    return weights


def _extract_spans(tokens: Tokens, is_toxic: np.ndarray) -> pa.Array:
    continues_span = np.zeros(len(is_toxic) + 1, bool)
    continues_span[1:-1] = is_toxic[1:] & is_toxic[:-1]
    continues_span[tokens.bounds] = False
    first_tokens = np.flatnonzero(is_toxic & ~continues_span[:-1])
    last_tokens = np.flatnonzero(is_toxic & ~continues_span[1:])
    spans = pa.StructArray.from_arrays(
        [tokens.offsets(first_tokens)[0], tokens.offsets(last_tokens)[1]],
        ["start", "end"],
    )
    return to_list_array(spans, np.searchsorted(first_tokens, tokens.bounds))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
