"""Compute unigram tokenizer token counts without tokenizing every word.

The best segmentation of a prefix is independent of the text that follows it. Distinct pre-tokens are
therefore stored in a trie, where each node's Viterbi forward score is computed once and reused by all
pre-tokens with that prefix. A pre-token's token count is read from its terminal node.

A pre-token is a word plus its leading whitespace. As in SentencePiece, each text has an implicit
leading space, and out-of-vocabulary characters fall back to one token per byte.
"""

import math
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelmart.llm.ragged import lengths_to_bounds, row_sums
from reelmart.llm.tasks import (
    Columns,
    iter_blocks,
    flatten_binary,
    map_blocks,
    map_partitions,
)
from reelmart.llm.text import Tokens, split_chunks, is_space
from reelmart.llm.worker import get_or_create_state

# A worker resets its trie above this size to limit memory usage. Token counts are unaffected.
_MOST_NODES = 800_000
_BYTE_PENALTY = 10.0


class UnigramModel:
    """Log probabilities of vocabulary pieces, with spaces stored as literal spaces."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.byte_score = min(log_probabilities.values(), default=0.0) - _BYTE_PENALTY
        # Index every suffix of each piece so the search for longer pieces can stop at the first miss.
        self.endings = {
            piece[start:]: -math.inf
            for piece in log_probabilities
            for start in range(1, len(piece))
        }
        self.endings.update(log_probabilities)

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> Self:
        """Load the vocabulary from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store only ranks, which are converted to
        probabilities using Zipf's law, so the resulting counts only approximate actual BPE token counts.
        """
        model = SentencePieceProcessor(model_file=str(path))
        scores = {
            model.id_to_piece(piece_id).replace(
                "\N{LOWER ONE EIGHTH BLOCK}", " "
            ): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        ranked = sorted(scores, key=scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return cls(
            {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        )


class PrefixTrie:
    """A trie that caches the forward score and token count of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel) -> None:
        self._model = model
        self._clear()

    def __len__(self) -> int:
        """Return the number of scored prefixes."""
        return len(self._children)

    def measure(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log probability of each pre-token, inserting any not yet in the trie."""
        if len(self) > _MOST_NODES:
            self._clear()
        nodes = [
            self._terminals.get(pretoken) or self._insert(pretoken)
            for pretoken in pretokens
        ]
        return np.asarray(self._counts).take(nodes), np.asarray(self._scores).take(
            nodes
        )

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._terminals: dict[bytes, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _insert(self, pretoken: bytes) -> int:
        text = pretoken.decode(errors="replace")
        path = [0]
        for character in text:
            edge = path[-1] << 21 | ord(character)
            node = self._children.get(edge)
            if node is None:
                node = self._children[edge] = self._forward(text, path)
            path.append(node)
        self._terminals[pretoken] = path[-1]
        return path[-1]

    def _forward(self, text: str, path: list[int]) -> int:
        """Score and add the node that extends ``path``. Ties are broken in favor of the longer final piece."""
        end = len(path)
        scores = self._scores
        suffix_scores = self._model.endings
        prev_node = path[-1]
        added_tokens = len(text[end - 1].encode())
        best_score = scores[prev_node] + added_tokens * self._model.byte_score
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(text[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                prev_node = path[start]
                added_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[prev_node] + added_tokens)
        return len(scores) - 1


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each row's best segmentation.

    Each worker keeps its own trie, which avoids a shuffle and skew from frequent words. Every row produces
    a result, regardless of its ``doc_id`` or length. Null or empty texts produce zeros. Other columns are
    ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_block(texts: pa.Array) -> Columns:
        pretokens = pretokenize(texts)
        totals = (
            row_sums(metric[pretokens.codes], pretokens.bounds)
            for metric in _get_cached_trie(broadcast_model).measure(pretokens.distinct)
        )
        return np.diff(pretokens.bounds), *totals

    counts = map_blocks(
        count_block, "n_pretokens long, n_tokens long, log_probability double", "text"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def count_pretokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each distinct ``pretoken`` in the corpus with its ``occurrences`` and ``n_tokens``.

    Useful for finding words with poor vocabulary coverage. Counts are pre-aggregated within each task.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in (
            batch["text"][block]
            for batch in batches
            for block in iter_blocks(batch["text"])
        ):
            pretokens = pretokenize(texts)
            decoded = [
                pretoken.decode(errors="replace") for pretoken in pretokens.distinct
            ]
            yield decoded, np.bincount(pretokens.codes), _get_cached_trie(
                broadcast_model
            ).measure(pretokens.distinct)[0]

    partial_counts = map_partitions(
        count_partition,
        "pretoken string, occurrences long, n_tokens long",
        docs.select("text"),
    )
    return partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences"), F.max("n_tokens").alias("n_tokens")
    )


def pretokenize(texts: pa.Array) -> Tokens:
    """Prepend a space to each non-empty text and split at the start of each whitespace run."""
    content, bounds = flatten_binary(texts)
    lengths = np.diff(bounds)
    content = np.insert(content, bounds[:-1][lengths > 0], ord(" "))
    space_mask = is_space(content)
    return split_chunks(
        content,
        lengths_to_bounds(lengths + (lengths > 0)),
        space_mask & ~np.roll(space_mask, 1),
    )


def _get_cached_trie(broadcast_model: Broadcast) -> PrefixTrie:
    return get_or_create_state(lambda: PrefixTrie(broadcast_model.value))
