"""Identify languages with averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on passages from a size-limited sample, then calibrated on
held-out passages: temperature scaling turns scores into probabilities, and a threshold flags low-confidence results.

Text that is null or contains no letters is labelled ``und`` with score 0 and is not accepted. The same applies to all
texts if no labelled training text contained a letter. Ties go to the first language in model order, and duplicate rows
get identical predictions. ``text`` is the only input column. Very long texts are embedded in slices. Empty input
produces an empty DataFrame. Other columns pass through unless overwritten by an output column of the same name.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.sampling import collect_by_label
from candlehouse.llm.texts import (
    sum_over_slices,
    blockwise_udf,
    flatten_to_bytes,
    build_struct_array,
    sanitize_text,
    with_fields,
    words_of,
)

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 2 * 2**20
PRECISION = 0.99

SUBWORD_BYTES = (1, 2, 3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 16

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_WORDS = (2, 4, 8, 16, 32, 64)
_SGD_STEPS = 30_000
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Linear language classifier with logits ``mean_subword_embedding @ weights + bias``."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per language."""
        sums = sum_over_slices(self._embedding_sums, texts)
        return _softmax(
            sums[:, 1:] / np.maximum(sums[:, :1], 1) @ self.weights + self.bias
        )

    def _embedding_sums(self, texts: pa.Array) -> np.ndarray:
        """Return each text's subword count followed by its embedding sum. Each distinct word is embedded once."""
        vocabulary, word_ids, row_ids = words_of(pc.utf8_lower(texts))
        vocab_ids, buckets = _hash_subwords(vocabulary)
        word_sums = [
            np.bincount(vocab_ids, column[buckets], len(vocabulary))
            for column in self.embeddings.T
        ]
        word_features = [np.bincount(vocab_ids, minlength=len(vocabulary)), *word_sums]
        return np.stack(
            [
                np.bincount(row_ids, feature[word_ids], len(texts))
                for feature in word_features
            ],
            axis=1,
        )


def fit_language_identifier(
    docs: DataFrame,
    label_col: str = "lang",
    max_bytes: int = MAX_TRAINING_BYTES,
    precision: float = PRECISION,
) -> LanguageIdentifier:
    """Train on a sample of at most ``max_bytes``, split evenly across the non-null values of ``label_col``.

    The acceptance threshold is the lowest score that achieves the target ``precision`` on the calibration set.
    """
    labelled_df = docs.select(
        F.col(label_col).alias("label"), sanitize_text("text").alias("text")
    ).dropna()
    # Chunk texts before sampling so that languages with only very long texts are still represented.
    chunks_df = labelled_df.select(
        "label",
        F.explode(F.regexp_extract_all("text", F.lit(r"(?s).{1,2000}"), 0)).alias(
            "text"
        ),
    )
    samples = collect_by_label(
        chunks_df.filter(F.col("text").rlike(_LETTER_PATTERN)), max_bytes
    )
    samples = {language: sample for language, sample in samples.items() if sample[0]}
    rng = np.random.default_rng(0)
    train, holdout = [], []
    for label_id, (texts, _) in enumerate(samples.values()):
        for i, text in enumerate(texts):
            (holdout if i % 5 == 4 else train).extend(
                (passage, label_id) for passage in _split_into_passages(text, rng)
            )
    embeddings, weights = _train_sgd(train, len(samples), rng)
    # The weights have rank at most the number of languages, so project the embeddings onto that subspace.
    basis, weights = np.linalg.qr(weights)
    model = LanguageIdentifier(
        list(samples),
        np.asfortranarray(embeddings @ basis),
        weights,
        np.zeros(len(samples)),
        0.0,
    )
    return _calibrate(
        model,
        holdout or train,
        np.array([row_count for _, row_count in samples.values()]),
        precision,
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` (most likely language), ``score`` (its probability) and ``accepted`` columns.

    A prediction is accepted if its score is at or above the calibrated threshold.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        is_valid = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        probs = (
            model.probabilities(texts) if model.languages else np.zeros((len(texts), 1))
        )
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            is_valid * (1 + probs.argmax(axis=1))
        )
        scores = is_valid * probs.max(axis=1)
        return build_struct_array(
            lang_pred=predictions,
            score=scores,
            accepted=is_valid & (scores >= model.threshold),
        )

    predict_udf = blockwise_udf(
        predict_batch,
        "lang_pred string, score double, accepted boolean",
        limit=4 * 2**20,
    )
    return with_fields(docs, predict_udf(sanitize_text("text")))


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every byte n-gram in the space-padded words."""
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    hashes = np.zeros(len(data), np.uint32)
    ngrams = []
    for size in range(1, max(SUBWORD_BYTES) + 1):
        hashes = (
            hashes[: max(len(data) - size + 1, 0)] + data[size - 1 :] + 1
        ) * np.uint32(0x9E3779B1)
        in_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
        if size in SUBWORD_BYTES:
            ngrams.append(
                (
                    word_ids[: len(hashes)][in_word],
                    (hashes[in_word] >> (32 - BUCKET_BITS)).astype(np.int32),
                )
            )
    return tuple(np.concatenate(parts) for parts in zip(*ngrams))


def _split_into_passages(text: str, rng: np.random.Generator) -> Iterator[str]:
    """Split the text into random-length passages so that the model also trains on short inputs."""
    words, start = text.split(), 0
    while start < len(words):
        size = rng.choice(_PASSAGE_WORDS)
        yield " ".join(words[start : start + size])
        start += size


def _train_sgd(
    passages: Sequence[tuple[str, int]], n_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax weights by SGD, with one random passage per step and linear learning rate decay."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, n_languages)).astype(np.float32)
    if not passages:
        return embeddings, weights
    texts, labels = zip(*passages)
    passage_ids, buckets = _hash_subwords(pc.utf8_lower(pa.array(texts)))
    packed_keys, counts = np.unique(
        passage_ids.astype(np.int64) << BUCKET_BITS | buckets, return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> BUCKET_BITS, np.arange(len(texts) + 1))
    freqs = (counts / np.bincount(passage_ids)[packed_keys >> BUCKET_BITS]).astype(
        np.float32
    )
    n_steps = min(_SGD_STEPS, 50 * len(texts))
    for step, passage_id in enumerate(rng.integers(len(texts), size=n_steps)):
        span = slice(offsets[passage_id], offsets[passage_id + 1])
        passage_buckets = packed_keys[span] % 2**BUCKET_BITS
        passage_freqs = freqs[span]
        vectors = embeddings[passage_buckets]
        mean_embedding = passage_freqs @ vectors
        gradient = _softmax(mean_embedding @ weights)
        gradient[labels[passage_id]] -= 1
        gradient *= _LEARNING_RATE * (1 - step / n_steps)
        embeddings[passage_buckets] = vectors - np.outer(
            passage_freqs, weights @ gradient
        )
        weights -= 0.1 * np.outer(mean_embedding, gradient)
    return embeddings, weights


def _calibrate(
    model: LanguageIdentifier,
    passages: Sequence[tuple[str, int]],
    class_counts: np.ndarray,
    precision: float,
) -> LanguageIdentifier:
    """Return the model with a temperature that minimizes log loss, corpus class priors and an acceptance threshold."""
    if not passages:
        return model
    texts, labels = zip(*passages)
    logits = np.log(np.maximum(model.probabilities(pa.array(texts)), 1e-300))
    # The sample is class-balanced, so weight each passage by its language's frequency in the full corpus.
    log_prior = np.log(class_counts / class_counts.sum())
    sample_weights = (
        class_counts / np.maximum(np.bincount(labels, minlength=len(class_counts)), 1)
    )[list(labels)]

    def log_loss(scale: float) -> float:
        probs = _softmax(scale * logits + log_prior)[np.arange(len(labels)), labels]
        return -sample_weights @ np.log(np.maximum(probs, 1e-12))

    scale = min(2.0 ** np.arange(-4, 3.1, 0.25), key=log_loss)
    probs = _softmax(scale * logits + log_prior)
    order = np.argsort(-probs.max(axis=1))
    precisions = np.cumsum(
        (sample_weights * (probs.argmax(axis=1) == labels))[order]
    ) / np.cumsum(sample_weights[order])
    threshold = probs.max(axis=1)[order][precisions >= precision].min(initial=1.0)
    return LanguageIdentifier(
        model.languages,
        model.embeddings,
        scale * model.weights,
        log_prior,
        float(threshold),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
