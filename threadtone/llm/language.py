"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from threadtone.llm.batches import (
    Kernel,
    make_batch_udf,
    to_code_points,
    segment_sums,
    iter_slices,
    pad_texts,
)
from threadtone.llm.columns import to_valid_text, with_struct_fields

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_MAX_HASH_BITS = 16
_MIN_HASH_BITS = 10
# Caps the model matrix at 2^24 cells (64 MB). With more than 256 languages, fewer hash bits are used.
_MATRIX_BITS = 24
# 2^32 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, their ``log_priors``, and ``log_probabilities`` by language and hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the 1- to 3-grams of all labelled texts that contain a letter, including duplicate rows.

    Counts are pre-aggregated per task, so the data shuffled and collected is bounded by the model size.
    """
    labelled_docs = docs.filter(col(label).isNotNull()).select(
        col(label).cast("string").alias("label"), to_valid_text(text)
    )
    hash_bits = min(
        _MAX_HASH_BITS,
        _MATRIX_BITS
        - (labelled_docs.select("label").distinct().count() - 1).bit_length(),
    )
    if hash_bits < _MIN_HASH_BITS:
        raise ValueError(
            f"The column {label} has too many distinct values to hold languages."
        )

    partial_counts = labelled_docs.mapInArrow(
        lambda batches: _count_ngrams(batches, hash_bits),
        "label string, bucket bigint, n bigint",
    )
    totals = (
        partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["label"].unique().to_pylist())
    row_indices = pc.index_in(
        totals["label"], pa.array(languages, totals["label"].type)
    ).to_numpy()
    counts = np.zeros((len(languages), (1 << hash_bits) + 1))
    counts[row_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()

    smoothed_counts = counts[:, :-1] + smoothing
    doc_counts = counts[:, -1]
    # Zero out n-grams unseen in training; smoothing alone would favour the language with the least data.
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ) * counts[:, :-1].any(axis=0)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities.astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its probability.

    Ties resolve to the first language in sort order. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the model is empty. A text also scores 0 if most of its letters
    are rare in every trained language, since even the most likely language is then wrong.
    Rows are processed independently, and output columns overwrite input columns of the same name.
    """
    return with_struct_fields(docs, _predict(docs, model, text), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.65,
    text: str = "text",
) -> DataFrame:
    """Filter to rows in a ``wanted`` language (default: any trained language) that score at least ``min_score``."""
    prediction = _predict(docs, model, text)
    allowed_languages = [
        language
        for language in (model.languages if wanted is None else wanted)
        if language != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_code_points(pad_texts(pc.utf8_lower(texts), " ", " "))


def _hash_ngrams(
    code_points: np.ndarray, bounds: np.ndarray, hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield, per n-gram length, the column indices of a sparse text-by-bucket matrix with row offsets ``bounds``.

    N-grams that would cross a text boundary are assigned the sentinel bucket ``2 ** hash_bits``.
    """
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes[: len(code_points) - offset] ^= code_points[offset:]
        hashes *= _HASH_MULTIPLIER
        buckets = (hashes >> (32 - hash_bits)).astype(np.intp)
        buckets[bounds[1:, None] - np.arange(1, offset + 1)] = 1 << hash_bits
        yield buckets


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. The sentinel bucket stores the document count."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros((1 << hash_bits) + 1, np.int64)
    )
    for batch in batches:
        has_letter = _has_letter(batch[1])
        for language in batch[0].unique().to_pylist():
            for texts in iter_slices(
                batch[1].filter(pc.and_(has_letter, pc.equal(batch[0], language)))
            ):
                counts[language][-1] += len(texts)
                for buckets in _hash_ngrams(
                    *_to_normalized_code_points(texts), hash_bits
                ):
                    counts[language][:-1] += np.bincount(
                        buckets, minlength=(1 << hash_bits) + 1
                    )[:-1]
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "label": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _compute_letter_votes(log_probabilities: np.ndarray, hash_bits: int) -> np.ndarray:
    """Return a vote per code point: 1 for letters of above-average probability in any language, -1 for other letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    buckets = next(
        _hash_ngrams(code_points, np.array([0, len(code_points)]), hash_bits)
    )
    is_common = (
        (log_probabilities < 0) & (log_probabilities > -hash_bits * np.log(2))
    ).any(axis=0)
    return np.where(is_common, 1, -1).astype(np.int8)[buckets] * np.strings.isalpha(
        code_points.view("U1")
    )


def _predict(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    hash_bits = model.log_probabilities.shape[1].bit_length() - 1
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        np.pad(model.log_probabilities, ((0, 0), (0, 1)))
    )

    def make_kernel() -> Kernel:
        return partial(
            predict_batch, _compute_letter_votes(broadcast_weights.value, hash_bits)
        )

    def predict_batch(letter_votes: np.ndarray, texts: pa.Array) -> pa.Array:
        code_points, bounds = _to_normalized_code_points(texts)
        log_likelihoods = np.zeros((len(log_priors), len(texts)))
        for buckets in _hash_ngrams(code_points, bounds, hash_bits):
            log_likelihoods += [
                segment_sums(weights.take(buckets), bounds, np.float32)
                for weights in broadcast_weights.value
            ]
        # Each character is counted once per n-gram length, so scale down to avoid overconfident scores.
        log_joint = log_priors[:, None] + log_likelihoods / _MAX_NGRAM_LENGTH
        score = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        has_known_alphabet = segment_sums(letter_votes.take(code_points), bounds) >= 0
        predictions = pa.array(labels).take(
            np.where(has_letter, log_joint.argmax(axis=0), len(log_priors))
        )
        return pa.StructArray.from_arrays(
            [predictions, score * has_letter * has_known_alphabet],
            ["lang_pred", "score"],
        )

    return make_batch_udf("lang_pred string, score double", make_kernel)(
        to_valid_text(text)
    )
