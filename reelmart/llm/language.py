"""Language identification with a byte-level recurrent network."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.gru import ByteGru, fit_gru
from reelmart.llm.ragged import row_indices, row_sums, subdivide
from reelmart.llm.tasks import Columns, flatten_binary, to_list_array, map_blocks
from reelmart.operators.groups import top_per_group

UNDETERMINED = "und"

# Texts are split into consecutive windows of this many bytes so the network can process them in batches.
_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 1024
_EXCERPT_CHARS = 512
# Oversampling margin, since sampling variance could otherwise leave a very small sample short of excerpts.
_SPARE_EXCERPTS = 50


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` is in label order; if it is empty, ``network`` is None."""

    languages: list[str]
    network: ByteGru | None

    @classmethod
    def from_fields(cls, languages: list[str], network: list | None) -> Self:
        """Rebuild a model from its JSON-serialized fields."""
        return cls(
            languages,
            (
                ByteGru(*(np.array(param, np.float32) for param in network))
                if network
                else None
            ),
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        content, bounds = flatten_binary(texts)
        windows, mask, text_bounds = _split_into_windows(content, bounds)
        sums = np.empty((windows.shape[1], len(self.languages)))
        for start in range(0, len(sums), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            sums[batch] = (
                (self.network.probabilities(windows[:, batch]) * mask[:, None, batch])
                .sum(0)
                .T
            )
        return row_sums(sums, text_bounds) / np.maximum(np.diff(bounds), 1)[:, None]


def fit_languages(
    docs: DataFrame,
    *,
    sample_docs: int = 1000,
    max_languages: int = 256,
    hidden: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    The network is fitted on a random excerpt of 512 characters from each of ``sample_docs`` documents
    per language. Raises an error if there are more than ``max_languages`` languages. For more than a few
    languages, increase ``hidden`` and ``steps``. Rows with a null language or no letters are ignored, and
    duplicate rows count once.
    """
    sample_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(
            sample_hash, F.greatest(F.length("text") - (_EXCERPT_CHARS - 1), F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")).select(
        "lang",
        sample_hash.alias("turn"),
        F.substring("text", start, _EXCERPT_CHARS).alias("text"),
    )
    lang_counts = dict(
        excerpts.groupBy("lang")
        .agg(F.approx_count_distinct("turn"))
        .head(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_counts:
        return LanguageModel([], None)
    sample = _sample_per_language(excerpts, lang_counts, sample_docs).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    labels = sample["lang"].combine_chunks().dictionary_encode()
    windows, mask, text_bounds = _split_into_windows(
        *flatten_binary(sample["text"].combine_chunks())
    )
    network = fit_gru(
        windows,
        mask,
        labels.indices.to_numpy()[row_indices(text_bounds)],
        hidden,
        steps,
    )
    return LanguageModel(labels.dictionary.to_pylist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, its ``score``, and all probabilities as ``shares``.

    Every byte of every row is classified, and predictions depend only on the text. Ties go to the
    language that sorts first. Texts that are null or have no letters get ``und`` with score 0 and null
    ``shares``, as do all texts if the model has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_probs(texts: pa.Array) -> Columns:
        probs = model_bc.value.shares(texts).round(6).clip(0, 1)
        return [
            to_list_array(probs.ravel(), np.arange(len(texts) + 1) * probs.shape[1])
        ]

    raw_probs = (
        map_blocks(predict_probs, "shares array<double>", "text")["shares"]
        if model.languages
        else None
    )
    probs = F.when(F.col("text").rlike(r"\p{L}"), raw_probs).cast("array<double>")
    languages = F.lit(model.languages).cast("array<string>")
    top_language = F.get(
        languages, F.array_position("shares", F.array_max("shares")).cast("int") - 1
    )
    return docs.select("doc_id", probs.alias("shares")).select(
        "doc_id",
        F.coalesce(top_language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(F.array_max("shares"), F.lit(0.0)).alias("score"),
        F.map_from_arrays(languages, "shares").alias("shares"),
    )


def _sample_per_language(
    excerpts: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` excerpts with the lowest ``turn`` hash per language, given approximate counts.

    Hashes are uniform over the 64-bit range, so a hash estimates its rank well enough to prefilter on.
    Only about twice the requested excerpts are shuffled, however common their language is.
    """
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    expected_rank = (F.col("turn") / 2.0**64 + 0.5) * lang_count
    candidates = excerpts.filter(
        expected_rank < 2 * sample_size + _SPARE_EXCERPTS
    ).distinct()
    return top_per_group(candidates, ["lang"], [F.col("turn")], sample_size)


def _split_into_windows(
    content: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded windows, a mask of non-padding positions, and each text's bounds as window indices."""
    window_bounds, text_bounds = subdivide(bounds, _WINDOW_BYTES)
    mask = np.arange(_WINDOW_BYTES) < np.diff(window_bounds)[:, None]
    windows = np.full(mask.shape, ord(" "), np.uint8)
    windows[mask] = content
    return np.ascontiguousarray(windows.T), np.ascontiguousarray(mask.T), text_bounds
