"""A linear-chain conditional random field (CRF) that tags words as clean or toxic.

The score of a tag sequence is the sum of the toxic words' feature weights, plus a coupling weight for each adjacent
pair of toxic words. With only two tags, this single weight captures everything a transition matrix would add.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from outfall.llm.arrays import SpanHasher, strings_to_buffers
from outfall.llm.segments import Segments, character_offsets

# Features are the full word plus its prefixes of these lengths, so that inflected forms share weights.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_MAX_LOG_ODDS = 30
_WORDS_PER_BATCH = 1 << 15


def extract_word_features(distinct_words: pa.Array) -> np.ndarray:
    """Return the feature hashes of each word. A prefix longer than the word gets 0, meaning no feature."""
    data, offsets = strings_to_buffers(distinct_words)
    char_offsets = character_offsets(data)
    hasher = SpanHasher(data)
    word_bounds = char_offsets.searchsorted(offsets)
    features = [~hasher(offsets[:-1], offsets[1:])]
    for length in _STEM_LENGTHS:
        ends = word_bounds[:-1] + length
        features.append(
            hasher(offsets[:-1], char_offsets[np.minimum(ends, word_bounds[1:])])
            * (ends <= word_bounds[1:])
        )
    return np.stack(features, axis=1)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` for every ``t``, with initial state 0.

    Two steps compose into one of the same form, so each recursive call halves the chain regardless of document length.
    """
    if len(a) <= 1:
        return b
    (a0, b0, c0), (a1, b1, c1) = (coeffs[:-1:2] for coeffs in (a, b, c)), (
        coeffs[1::2] for coeffs in (a, b, c)
    )
    scale, values = 1 / (c1 * b0 + 1), b.copy()
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values


def _compute_marginals(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    ones = np.ones(len(scores))
    has_transition = np.ones(len(scores) + 1, bool)
    has_transition[offsets] = False
    transitions = np.where(has_transition, np.exp(coupling), 1)
    forward = _solve_recurrence(odds * transitions[:-1], odds, ones)
    backward = _solve_recurrence((odds * transitions[1:])[::-1], odds[::-1], ones)[::-1]
    both_toxic = forward[:-1] * backward[1:] * transitions[1:-1]
    return 1 / (1 + odds / (forward * backward)), has_transition[1:-1] * both_toxic / (
        1 + forward[:-1] + backward[1:] + both_toxic
    )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability that each word is toxic, and that it and the next word in its document both are.

    Whole documents are processed in batches to keep the intermediate arrays small.
    """
    word_probs, pair_probs = np.zeros((2, len(scores)))
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // _WORDS_PER_BATCH, prepend=-1))
    for start_doc, end_doc in pairwise([*batch_starts, len(offsets) - 1]):
        if (start := offsets[start_doc]) < (end := offsets[end_doc]):
            batch_offsets = offsets[start_doc : end_doc + 1] - start
            word_probs[start:end], pair_probs[start : end - 1] = _compute_marginals(
                scores[start:end], batch_offsets, coupling
            )
    return word_probs, pair_probs[:-1]


@dataclass(frozen=True)
class CRFTagger:
    """A fitted CRF. ``weights`` has one entry per feature, plus a trailing 0 used for unknown features."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, segments: Segments) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        features = extract_word_features(segments.distinct)
        scores = (
            self.weights[self.features.get_indexer(features.ravel())]
            .reshape(features.shape)
            .sum(axis=1)
        )
        return forward_backward(
            scores[segments.codes] + self.bias, segments.offsets, self.coupling
        )[0]


def fit_tagger(
    segments: Segments,
    tags: np.ndarray,
    l2_penalty: float = 0.1,
    num_iterations: int = 40,
) -> CRFTagger:
    """Fit a CRF by maximizing the log-likelihood of ``tags`` minus ``l2_penalty / 2`` times the squared parameter norm.

    Uses resilient propagation (Rprop), whose per-parameter step sizes suit both rare and frequent features.
    """
    hashes = extract_word_features(segments.distinct)
    features = pd.Index(pd.unique(hashes[hashes != 0]))
    feature_indices = features.get_indexer(hashes.ravel()) % (len(features) + 1)
    has_transition = np.ones(len(tags) + 1, bool)
    has_transition[segments.offsets] = False
    num_toxic_pairs = np.count_nonzero(tags[:-1] & tags[1:] & has_transition[1:-1])
    prior_log_odds = np.log((tags.sum() + 0.5) / (len(tags) - tags.sum() + 0.5))

    parameters, direction = np.zeros((2, len(features) + 3))
    step_sizes = np.full(len(parameters), 0.2)
    for _ in range(num_iterations):
        weights = parameters[:-2]
        bias = prior_log_odds + parameters[-2]
        coupling = parameters[-1]
        scores = weights[feature_indices].reshape(hashes.shape).sum(axis=1) + bias
        word_probs, pair_probs = forward_backward(
            scores[segments.codes], segments.offsets, coupling
        )
        residuals = np.bincount(segments.codes, tags - word_probs, len(hashes))
        feature_gradient = np.bincount(
            feature_indices, residuals.repeat(hashes.shape[1]), len(weights)
        )
        gradient = (
            np.append(
                feature_gradient[:-1],
                [0, residuals.sum(), num_toxic_pairs - pair_probs.sum()],
            )
            - l2_penalty * parameters
        )
        sign_agreement = direction * np.sign(gradient)
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        direction = np.where(sign_agreement < 0, 0, np.sign(gradient))
        parameters = parameters + direction * step_sizes
    return CRFTagger(
        features, parameters[:-2], prior_log_odds + parameters[-2], parameters[-1]
    )
