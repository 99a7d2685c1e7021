"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF is trained on word labels, derived from span annotations where available. For a toxic document with only a
document-level label, a word is weakly labelled toxic if its form or stem is significantly more common in toxic
documents than in clean ones. A document's score is a logistic function of its words' marginals and its length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.llm.arrays import (
    SpanHasher,
    strings_to_buffers,
    hash_strings,
    to_list_array,
    row_sums,
    slice_batches,
)
from outfall.llm.crf import CRFTagger, fit_tagger, extract_word_features
from outfall.llm.documents import doc_id, sanitized_text
from outfall.llm.segments import Segments, words
from outfall.workspace import materialize

# Minimum lift (toxic over clean document frequency) and log-likelihood ratio for a feature to count as a cue.
_CUE_LIFT, _CUE_EVIDENCE = 8, 9.0
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PREDICTION_SCHEMA = f"score double, toxic_words double, spans {_SPANS_TYPE}"


def _get_word_char_offsets(
    texts: pa.Array, segments: Segments, word_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document index and the start and end code point offsets of each word in ``word_idx``."""
    data, offsets = strings_to_buffers(texts)
    doc_idx = segments.offsets.searchsorted(word_idx, "right") - 1
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    doc_start, start, end = (
        pos - continuation_idx.searchsorted(pos)
        for pos in (
            offsets[doc_idx],
            segments.byte_starts[word_idx],
            segments.byte_ends[word_idx],
        )
    )
    return doc_idx, start - doc_start, end - doc_start


def _compute_score_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build document-level features. Squaring keeps the many small marginals of a long text from adding up."""
    lengths = np.diff(offsets)
    return np.stack(
        [
            np.log1p(row_sums(marginals**2, offsets)),
            np.log1p(lengths / 100),
            np.ones(len(lengths)),
        ],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the calibration weights that map its marginals to a document score."""

    tagger: CRFTagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's score, expected toxic word count, and spans of consecutive words with marginal >= 0.5."""
        segments = words(texts)
        marginals = self.tagger.marginals(segments)
        score = _sigmoid(
            _compute_score_features(marginals, segments.offsets) @ self.calibration
        ) * (np.diff(segments.offsets) > 0)

        toxic_idx = np.flatnonzero(marginals >= 0.5)
        doc_idx, start, end = _get_word_char_offsets(texts, segments, toxic_idx)
        is_span_start = np.diff(toxic_idx + doc_idx, prepend=-2) > 1
        bounds = [
            start[is_span_start].astype(np.int32),
            end[np.roll(is_span_start, -1)].astype(np.int32),
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
            doc_idx[is_span_start].searchsorted(np.arange(len(texts) + 1)),
        )
        return pa.StructArray.from_arrays(
            [score, row_sums(marginals, segments.offsets), spans],
            ["score", "toxic_words", "spans"],
        )


def _first_occurrence_mask(segments: Segments) -> np.ndarray:
    """Mark the first document with each word-trigram MinHash, which excludes almost all near-duplicates."""
    hashes = hash_strings(segments.distinct)
    min_hashes = []
    for start, end in pairwise(segments.offsets):
        starts = np.arange(max(end - start - 2, 1))
        min_hashes.append(
            SpanHasher(hashes[segments.codes[start:end]])(
                starts, starts + min(end - start, 3)
            ).min()
        )
    return ~pd.Index(min_hashes).duplicated()


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = np.stack([first, second], axis=1, dtype=np.int32)
    (keys := pairs.view(np.int64).ravel()).sort()
    return np.delete(pairs, np.flatnonzero(keys[1:] == keys[:-1]), axis=0).T


def find_cue_words(segments: Segments, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the distinct words that are strongly associated with toxic documents.

    The search repeats on the toxic documents not yet covered by a cue, so that cues in less common languages are also
    found. Documents are deduplicated first; otherwise every word of a duplicated document would qualify as a cue.
    """
    is_first = _first_occurrence_mask(segments)
    hashes = extract_word_features(segments.distinct)
    feature_codes, features = pd.factorize(hashes.ravel())
    feature_codes = feature_codes.reshape(hashes.shape)
    doc_idx, word_codes = _distinct_pairs(
        np.arange(len(is_toxic)).repeat(np.diff(segments.offsets)), segments.codes
    )
    doc_features = [
        _distinct_pairs(doc_idx, codes[word_codes]) for codes in feature_codes.T
    ]

    def count_docs_per_feature(mask: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(codes[mask[docs]], minlength=len(features))
            for docs, codes in doc_features
        )

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / max(trials, 1))
            for count in (successes, trials - successes)
        )

    is_cue = np.zeros(len(features), bool)
    is_uncovered = is_toxic & is_first
    n_clean = np.count_nonzero(~is_toxic & is_first)
    clean_freq = count_docs_per_feature(~is_toxic & is_first)
    while True:
        n_toxic = np.count_nonzero(is_uncovered)
        toxic_freq = count_docs_per_feature(is_uncovered)
        alt_log_likelihood = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
            clean_freq, n_clean
        )
        llr = alt_log_likelihood - log_likelihood(
            toxic_freq + clean_freq, n_toxic + n_clean
        )
        is_new_cue = (
            (llr >= _CUE_EVIDENCE)
            & (toxic_freq * n_clean >= _CUE_LIFT * clean_freq * n_toxic)
            & (features != 0)
        )
        if not is_new_cue.any():
            return is_cue[feature_codes].any(axis=1)
        is_cue |= is_new_cue
        for docs, codes in doc_features:
            is_uncovered[docs[is_new_cue[codes]]] = False


def _build_word_tags(
    sample: pa.RecordBatch, segments: Segments, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag words that overlap an annotated span as toxic. In toxic documents with null spans, tag the cue words."""
    is_annotated = sample["spans"].is_valid().to_numpy(zero_copy_only=False)
    lengths = np.diff(segments.offsets)
    tags = find_cue_words(segments, is_toxic)[segments.codes] & (
        is_toxic & ~is_annotated
    ).repeat(lengths)
    word_idx = np.flatnonzero(is_annotated.repeat(lengths))
    doc_idx, start, end = _get_word_char_offsets(sample["text"], segments, word_idx)
    for row in np.flatnonzero(is_annotated):
        doc_slice = slice(*doc_idx.searchsorted([row, row + 1]))
        for span in sample["spans"][row].as_py():
            tags[word_idx[doc_slice]] |= (start[doc_slice] < span["end"]) & (
                end[doc_slice] > span["start"]
            )
    return tags


def _calibrate(
    features: np.ndarray,
    is_toxic: np.ndarray,
    weight: np.ndarray,
    penalty: float = 0.05,
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps.

    With no examples, the prior predicts non-toxic. The length coefficient is constrained to be non-positive.
    """
    prior = coef = np.array([0.0, 0.0, -3.0])
    for _ in range(60):
        score = _sigmoid(features @ coef)
        gradient = features.T @ (weight * (is_toxic - score)) - penalty * (coef - prior)
        hessian = features.T * (
            weight * score * (1 - score)
        ) @ features + penalty * np.eye(len(prior))
        coef = coef + np.linalg.solve(hessian, gradient) / 2
    return (
        _calibrate(features * [1, 0, 1], is_toxic, weight, penalty)
        if coef[1] > 0
        else coef
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample whole documents by id hash, stratified by label. ``weight`` restores the original class proportions."""
    spans = F.col("spans") if "spans" in labels.columns else F.lit(None)
    doc_labels = materialize(
        labels.select(
            doc_id(),
            F.col("toxic").cast("boolean"),
            spans.cast(_SPANS_TYPE).alias("spans"),
        )
        .dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("spans").alias("spans"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id"))
    )
    label_counts = {True: 0, False: 0} | dict(
        doc_labels.groupBy("toxic").count().collect()
    )
    toxic, clean = (
        doc_labels.where(predicate).orderBy("lot").limit(max_documents // 2)
        for predicate in ("toxic", "NOT toxic")
    )

    label_window = Window.partitionBy("toxic")
    sample = (
        docs.select(doc_id(), sanitized_text())
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .where(F.octet_length("text") <= max_bytes // 2)
        .groupBy("lot", "toxic", "spans")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "bytes", F.sum(F.octet_length("text")).over(label_window.orderBy("lot"))
        )
        .where(F.col("bytes") <= max_bytes // 2)
    )
    weight = F.when(F.col("toxic"), label_counts[True]).otherwise(
        label_counts[False]
    ) / F.count("*").over(label_window)
    return sample.withColumn("weight", weight).toArrow().sort_by("lot")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on ``labels`` with ``doc_id``, ``toxic`` and optional ``spans`` in the scoring output format.

    The model is fitted in a single process on a sample of at most ``max_documents`` whole documents and ``max_bytes``
    of text, with both limits split evenly between the classes. Null labels and labels without a matching document are
    ignored, and conflicting labels resolve to toxic. With no toxic examples, the model predicts nothing as toxic.
    """
    table = _sample_training_data(docs, labels, max_documents, max_bytes)
    sample = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
    segments = words(sample["text"])
    is_toxic = table["toxic"].to_numpy()
    weight = table["weight"].to_numpy()
    tagger = fit_tagger(segments, _build_word_tags(sample, segments, is_toxic))
    features = _compute_score_features(tagger.marginals(segments), segments.offsets)
    return ToxicityModel(
        tagger,
        _calibrate(features, is_toxic, weight * len(weight) / max(weight.sum(), 1)),
    )


def verdict(model: ToxicityModel) -> Column:
    """Return a struct column with the predicted ``score``, ``toxic_words`` and ``spans`` of each row's ``text``."""

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.judge(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})], "text")
            ]
        )

    return predict_toxicity(sanitized_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, expected number of ``toxic_words`` and toxic ``spans``.

    Spans are zero-based code point ranges, with ``start`` inclusive and ``end`` exclusive. The result depends only on
    the text, which is never truncated. Null texts and texts without words score 0. Duplicate rows and rows with null
    ids are scored normally, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(doc_id(), verdict(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.where(verdict(model)["score"] < threshold)
