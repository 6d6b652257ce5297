"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Each DP cell packs the score in its high bits and the start offset in its low bits, so one max selects both.
_SCORE_SCALE = 1 << 32
_MATCH = 2 * _SCORE_SCALE
_MISMATCH = -_SCORE_SCALE
_GAP = -_SCORE_SCALE


class Alignment(NamedTuple):
    """The best-matching span ``passage[start:end]`` and its score, measured in words."""

    score: float
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment. A match scores 1; a substitution, insertion or deletion costs 0.5.

    Ties are broken by earliest end, then shortest span. Memory is linear in the passage length.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = _GAP * initial_row
    row, best_scores = initial_row, initial_row.copy()
    for word in query:
        candidates = initial_row.copy()
        diagonal = row[:-1] + np.where(passage == word, _MATCH, _MISMATCH)
        np.maximum(
            candidates[1:], np.maximum(diagonal, row[1:] + _GAP), out=candidates[1:]
        )
        # The gap penalty is linear, so horizontal gaps can be scored with a cumulative maximum.
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    end = int(np.argmax(best_scores // _SCORE_SCALE))
    raw_score, start = divmod(int(best_scores[end]), _SCORE_SCALE)
    return Alignment(raw_score * _SCORE_SCALE / _MATCH, start, end)
