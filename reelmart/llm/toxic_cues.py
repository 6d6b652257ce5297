"""Derive token-level toxicity labels from document-level labels.

Toxic documents are assumed to contain toxic words, and clean documents almost none. A cue is a word
feature that is much more frequent in toxic documents. Cues are selected greedily: each iteration picks
the one that best explains the toxic documents not yet explained by earlier cues. This avoids labeling
words that only occur in toxic documents incidentally.
"""

import numpy as np

from reelmart.llm.ragged import row_indices

# Minimum factor by which a cue must increase a document's odds of being toxic.
_MIN_ODDS_RATIO = 8.0
# Minimum log-likelihood gain required to select a cue.
_MIN_GAIN = 6.0
# Decay factor applied to a document's residual weight for each labeled word it contains.
_STILL_UNEXPLAINED = 0.7


def label_toxic_words(
    features: np.ndarray, codes: np.ndarray, bounds: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the distinct words to label as toxic.

    Row ``w`` of ``features`` holds the zero-padded feature ids of word ``w``. Ties between cues go to
    the lowest feature id. Document ``d`` contains the words ``codes[bounds[d]:bounds[d + 1]]``.
    """
    is_labeled = np.zeros(len(features), bool)
    if is_toxic.all() or not is_toxic.any() or not len(codes):
        return is_labeled
    doc_indices, word_ids = np.divmod(
        _sorted_unique(row_indices(bounds) * len(features) + codes), len(features)
    )
    doc_sizes = np.bincount(doc_indices, minlength=len(is_toxic))
    candidates = _find_candidate_cues(features, doc_indices, word_ids, is_toxic)
    pair_indices, slots = np.nonzero(np.isin(features, candidates)[word_ids])
    doc_indices, word_ids = doc_indices[pair_indices], word_ids[pair_indices]
    cues = np.searchsorted(candidates, features[word_ids, slots])

    residual_weights = is_toxic.astype(float)
    while len(cues):
        n_toxic = np.bincount(cues, residual_weights[doc_indices])
        n_clean = np.bincount(cues, ~is_toxic[doc_indices])
        base_rate = (residual_weights @ doc_sizes + 1) / (
            residual_weights @ doc_sizes + doc_sizes[~is_toxic].sum() + 2
        )
        gains = _log_likelihood_term(
            n_toxic, (n_toxic + n_clean) * base_rate
        ) + _log_likelihood_term(n_clean, (n_toxic + n_clean) * (1 - base_rate))
        best_cue = np.argmax(gains * (n_toxic > (n_toxic + n_clean) * base_rate))
        if (
            gains[best_cue] < _MIN_GAIN
            or n_toxic[best_cue] <= (n_toxic + n_clean)[best_cue] * base_rate
        ):
            break
        is_selected = cues == best_cue
        is_labeled[word_ids[is_selected]] = True
        residual_weights *= _STILL_UNEXPLAINED ** np.bincount(
            doc_indices[is_selected], minlength=len(is_toxic)
        )
        doc_indices, word_ids, cues = (
            column[~is_labeled[word_ids]] for column in (doc_indices, word_ids, cues)
        )
    return is_labeled


def _find_candidate_cues(
    features: np.ndarray,
    doc_indices: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return the ids of features that occur in at least two toxic documents and meet ``_MIN_ODDS_RATIO``."""
    n_features = features.max() + 1
    doc_freqs = np.zeros((2, n_features))
    # Each feature always occupies the same slot, so slots can be counted independently.
    for slot_features in features.T:
        pair_docs, pair_features = np.divmod(
            _sorted_unique(doc_indices * n_features + slot_features[word_ids]),
            n_features,
        )
        doc_freqs += np.bincount(
            is_toxic[pair_docs] * n_features + pair_features, minlength=2 * n_features
        ).reshape(2, n_features)
    clean_freqs, toxic_freqs = doc_freqs
    is_candidate = (toxic_freqs >= 2) & (
        toxic_freqs * (~is_toxic).sum()
        >= _MIN_ODDS_RATIO * clean_freqs * is_toxic.sum()
    )
    return np.flatnonzero(is_candidate[1:]) + 1


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) > 0]


def _log_likelihood_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(np.maximum(observed, 1e-12) / np.maximum(expected, 1e-12))
