"""Language identification: detect the languages in each document and estimate their proportions.

Each language is modelled as a distribution over within-word character n-grams. A document is a mixture in which each
phrase of a few words comes from one language. Expectation-maximization (EM) estimates the proportions, and languages
are added greedily, largest share first, while the log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    strings_to_buffers,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    slice_batches,
    ragged_indices,
)
from outfall.llm.documents import doc_id, sanitized_text
from outfall.llm.segments import words

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BIN_BITS = 17
# Sentinel bin for n-grams that would cross a word boundary. It has zero weight in every language.
_NO_NGRAM_BIN = 1 << _BIN_BITS
_PHRASE_WORDS = 4
_EM_STEPS = 12
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _compute_ngram_bins(
    distinct_words: pa.Array,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the character offsets of the space-padded words and, per n-gram length, the hash bin at each position."""
    padded = pc.binary_join_element_wise(" ", distinct_words, " ", "")
    code_points = np.frombuffer(
        strings_to_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = lengths_to_offsets(lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    bins = []
    remaining_chars = offsets[1:].repeat(lengths) - np.arange(len(code_points))
    for step in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(code_points, -step)) * GOLDEN_RATIO_64
        bins.append(
            np.where(
                remaining_chars > step,
                (hashes >> np.uint64(64 - _BIN_BITS)).view(np.int64),
                _NO_NGRAM_BIN,
            )
        )
    return offsets, bins


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = {}
    for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            segments = words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            offsets, bins = _compute_ngram_bins(segments.distinct)
            frequencies = (
                np.bincount(segments.codes).astype(np.float64).repeat(np.diff(offsets))
            )
            counts_by_lang[lang] = counts_by_lang.get(lang, 0) + sum(
                np.bincount(bin_ids, frequencies, _NO_NGRAM_BIN + 1) for bin_ids in bins
            )
    for lang, counts in counts_by_lang.items():
        seen_bins = np.flatnonzero(counts[:_NO_NGRAM_BIN])
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen_bins)),
                "bin": seen_bins,
                "count": counts[seen_bins].astype(np.int64),
            }
        )


def _compute_responsibilities(
    likelihoods: np.ndarray, offsets: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's posterior over languages and its marginal likelihood, given its document's ``shares``."""
    joint = likelihoods * shares.repeat(np.diff(offsets), axis=0)
    marginal = np.einsum("ij->i", joint)
    return joint / marginal[:, None], marginal


def estimate_shares(
    likelihoods: np.ndarray, offsets: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask`` and return each document's shares and log-likelihood."""
    shares = language_mask / language_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS if (language_mask.sum(axis=1) > 1).any() else 0):
        shares = (
            row_sums(
                _compute_responsibilities(likelihoods, offsets, shares)[0], offsets
            )
            / np.diff(offsets)[:, None]
        )
    return shares, row_sums(
        np.log(_compute_responsibilities(likelihoods, offsets, shares)[1]), offsets
    )


def select_languages(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shares over its selected languages and its unconstrained shares over all languages.

    Each additional language must raise the log-likelihood by more than ``penalty + log(phrase count) / 2``.
    """
    phrase_counts = np.diff(offsets)
    unconstrained_shares, max_loglik = estimate_shares(
        likelihoods, offsets, np.ones((len(phrase_counts), likelihoods.shape[1]), bool)
    )
    ranks = np.argsort(-unconstrained_shares, axis=1, kind="stable").argsort(axis=1)
    min_gain = penalty + np.log(phrase_counts) / 2
    shares, loglik = estimate_shares(likelihoods, offsets, ranks < 1)
    is_active = np.ones(len(phrase_counts), bool)
    num_languages = 1
    while (is_active := is_active & (max_loglik - loglik > min_gain)).any():
        num_languages += 1
        candidate_shares, candidate_loglik = estimate_shares(
            likelihoods[is_active.repeat(phrase_counts)],
            lengths_to_offsets(phrase_counts[is_active]),
            ranks[is_active] < num_languages,
        )
        is_accepted = candidate_loglik - loglik[is_active] > min_gain[is_active]
        is_active[is_active] = is_accepted
        shares[is_active], loglik[is_active] = (
            candidate_shares[is_accepted],
            candidate_loglik[is_accepted],
        )
    return shares, unconstrained_shares


@dataclass(frozen=True)
class LanguageModel:
    """Language names in code point order and their log-probabilities per n-gram bin (0.5 MB per language)."""

    names: list[str]
    log_probabilities: np.ndarray

    def _phrase_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's per-language likelihoods relative to its maximum, and each text's phrase count."""
        segments = words(texts)
        offsets, bins = _compute_ngram_bins(segments.distinct)
        # Each character appears in n-grams of every length, so average over the lengths instead of summing.
        word_scores = (
            row_sums(
                sum(self.log_probabilities.take(bin_ids, axis=0) for bin_ids in bins),
                offsets,
            )
            / _MAX_NGRAM_LENGTH
        )
        phrase_counts = -(-np.diff(segments.offsets) // _PHRASE_WORDS)
        doc_indices, positions = ragged_indices(phrase_counts)
        phrase_offsets = np.append(
            segments.offsets[doc_indices] + positions * _PHRASE_WORDS,
            len(segments.codes),
        )
        scores = row_sums(
            word_scores.take(segments.codes, axis=0), phrase_offsets
        ).astype(np.float64)
        return (
            np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -500)),
            phrase_counts,
        )

    def identify(self, texts: pa.Array, penalty: float) -> dict[str, pa.Array]:
        """Return the ``lang_pred``, ``score`` and ``languages`` columns for a batch of texts."""
        likelihoods, phrase_counts = self._phrase_likelihoods(texts)
        non_empty_docs = np.flatnonzero(phrase_counts)
        offsets = lengths_to_offsets(phrase_counts[non_empty_docs])
        counts = phrase_counts[non_empty_docs, None]
        shares, confidence = np.zeros((2, len(texts), len(self.names)))
        shares[non_empty_docs], unconstrained_shares = select_languages(
            likelihoods, offsets, penalty
        )
        # Add a pseudocount of one phrase per language to avoid overconfidence on short texts.
        confidence[non_empty_docs] = (
            row_sums(
                _compute_responsibilities(
                    likelihoods, offsets, unconstrained_shares * counts + 1
                )[0],
                offsets,
            )
            / counts
        )

        names, top_lang, (doc_indices, lang_indices) = (
            pa.array([*self.names, UNDETERMINED]),
            shares.argmax(axis=1),
            np.nonzero(shares),
        )
        order = np.lexsort((-shares[doc_indices, lang_indices], doc_indices))
        mixture = pa.StructArray.from_arrays(
            [names.take(lang_indices[order]), shares[doc_indices, lang_indices][order]],
            ["lang", "share"],
        )
        return {
            "lang_pred": names.take(
                np.where(phrase_counts > 0, top_lang, len(self.names))
            ),
            "score": np.minimum(confidence[np.arange(len(texts)), top_lang], 1),
            "languages": to_list_array(
                mixture, doc_indices.searchsorted(np.arange(len(texts) + 1))
            ),
        }


def fit_languages(docs_df: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on the full ``text`` of every row with a non-null ``lang``.

    Each task emits one count table per language. The model is sent to every executor, so exceeding ``max_languages``
    raises ``ValueError``. With no training data, the model's only language is ``und``.
    """
    train_df = docs_df.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.col("lang").isNotNull()
    )
    if (num_languages := train_df.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"There are {num_languages} languages, more than max_languages={max_languages}."
        )
    partial_counts_df = train_df.mapInArrow(
        _count_ngrams, "lang string, bin long, count long"
    )
    table = (
        partial_counts_df.groupBy("lang", "bin")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    names = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((_NO_NGRAM_BIN, len(names)))
    counts[
        table["bin"].to_numpy(), pc.index_in(table["lang"], pa.array(names)).to_numpy()
    ] = table["count"].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING / _NO_NGRAM_BIN
    return LanguageModel(
        names,
        np.vstack([np.log(probabilities), np.zeros(len(names))]).astype(np.float32),
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 20.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``languages`` with their shares.

    The score is the expected share of the text in the primary language. Each additional language must raise the
    log-likelihood by ``penalty``, roughly one unambiguous phrase. Null text and text with no letters return ``und``
    with score 0. Ties go to the first language in code point order. Texts are never truncated, duplicate rows and
    null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    slice_size = 4 * SLICE_BYTES // max(len(model.names), 4)

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", slice_size):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.identify(batch["text"], penalty)}
            )

    return docs_df.select(doc_id(), sanitized_text()).mapInArrow(
        identify_batches, _PREDICTION_SCHEMA
    )
