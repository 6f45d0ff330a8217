"""Classify toxic text by compression distance, using one Zstandard dictionary each for toxic and non-toxic text.

Each dictionary is trained only on its own class, and every window of a text is compressed with both. Common words
appear in both and cancel out. A window is flagged if the toxic dictionary compresses it better by a given margin, and a
logistic regression maps a document's flagged windows to a probability. The window width, dictionary sizes, margin and
regression coefficients are all calibrated by cross-validation.

Null or blank texts have no windows and are scored like any text with no flagged windows. Identical texts get identical
scores. Unless both labels occur, every score is the smoothed fraction of toxic examples. Very long texts are scored in
slices. Empty input produces empty output. Only the ``text`` column is read. Other columns pass through, unless an
output column of the same name replaces them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.dictionaries import (
    rank_windows_by_frequency,
    compressed_lengths,
    build_dictionary,
    split_into_windows,
)
from candlehouse.llm.sampling import collect_by_label, sample_labelled_texts
from candlehouse.llm.texts import (
    BLOCK_BYTES,
    Words,
    sum_over_slices,
    split_into_blocks,
    blockwise_udf,
    sigmoid,
    value_lengths,
    build_struct_array,
    sanitize_text,
    with_fields,
)

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000
MAX_TRAINING_BYTES = 16 * 2**20

# Hyperparameter grid. Dictionary sizes are in windows, and the non-toxic dictionary is always the larger one.
WINDOW_WIDTHS = (6, 7)
NON_TOXIC_DICT_SIZES = (512, 1024, 2048, 4096, 8192)
TOXIC_DICT_SIZES = (256, 512, 1024, 2048)
MARGINS = (2, 3, 4, 5)

_FOLDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Flags windows of ``width`` that compress at least ``margin`` bytes smaller with ``toxic`` than ``ordinary``."""

    ordinary: bytes
    toxic: bytes
    width: int
    margin: int
    coefficients: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        n_flagged, n_windows = sum_over_slices(self._count_windows, texts)
        scores = sigmoid(_build_features(n_flagged, n_windows) @ self.coefficients)
        return build_struct_array(
            score=scores, n_windows=n_windows, n_flagged=n_flagged
        )

    def _count_windows(self, texts: pa.Array) -> np.ndarray:
        vocabulary, ids, rows = split_into_windows(texts, self.width)
        flags = (
            compressed_lengths(vocabulary, self.ordinary)
            - compressed_lengths(vocabulary, self.toxic)
            >= self.margin
        )
        return np.stack(
            [
                np.bincount(row_ids, minlength=len(texts))
                for row_ids in (rows[flags[ids]], rows)
            ]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on whole documents totalling at most ``max_bytes``, sampled from at most ``max_rows`` rows of ``labels``.

    Documents larger than an eighth of ``max_bytes`` are skipped, since their label may not apply to a truncated text.
    """
    sample = collect_by_label(
        sample_labelled_texts(docs, labels, label, max_rows), max_bytes
    )
    return _select_best_model(
        *zip(*(sample.get(class_label, ([], 0)) for class_label in (0, 1)))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least ``threshold``), ``n_windows`` and ``n_flagged``."""
    score_udf = blockwise_udf(
        model.assess, "score double, n_windows long, n_flagged long"
    )
    scored = with_fields(docs, score_udf(sanitize_text("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_best_model(
    class_texts: Sequence[list[str]], class_totals: Sequence[int]
) -> ToxicityModel:
    """Return the lowest-loss model, weighting the non-toxic and toxic samples up to their total document counts."""
    if not all(class_texts):
        empty_dict = build_dictionary(pa.array([], pa.string()))
        prior = np.log((class_totals[1] + 0.5) / (class_totals[0] + 0.5))
        return ToxicityModel(
            empty_dict, empty_dict, WINDOW_WIDTHS[0], 1, np.array([prior, 0, 0, 0])
        )
    texts = pa.array([*class_texts[0], *class_texts[1]], pa.string())
    sample_sizes = list(map(len, class_texts))
    labels = np.repeat([0, 1], sample_sizes)
    weights = np.repeat(np.divide(class_totals, sample_sizes), sample_sizes)
    return min(
        (
            result
            for width in WINDOW_WIDTHS
            for result in _cross_validate_candidates(texts, labels, weights, width)
        ),
        key=itemgetter(0),
    )[1]


def _cross_validate_candidates(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, width: int
) -> Iterator[tuple[float, ToxicityModel]]:
    """Yield ``(loss, model)`` for each candidate of one window width, scoring texts with out-of-fold dictionaries."""
    vocabulary, ids, rows = _extract_windows_in_blocks(texts, width)
    is_toxic = labels.astype(bool)[rows]
    folds = rows % _FOLDS

    def train_dictionaries(mask: np.ndarray) -> dict[tuple[bool, int], bytes]:
        ranked = {
            label: rank_windows_by_frequency(
                ids[mask & (is_toxic == label)], vocabulary
            )
            for label in (False, True)
        }
        configs = [
            *product([False], NON_TOXIC_DICT_SIZES),
            *product([True], TOXIC_DICT_SIZES),
        ]
        return {
            (label, size): build_dictionary(ranked[label][:size])
            for label, size in configs
        }

    final_dicts = train_dictionaries(np.ones(len(ids), bool))
    lengths = {
        config: np.zeros((_FOLDS, len(vocabulary)), np.int16) for config in final_dicts
    }
    for fold in range(_FOLDS):
        held_out_ids = np.flatnonzero(np.bincount(ids[folds == fold]))
        for config, dictionary in train_dictionaries(folds != fold).items():
            lengths[config][fold, held_out_ids] = compressed_lengths(
                vocabulary.take(held_out_ids), dictionary
            )

    flat_indices = folds * len(vocabulary) + ids
    n_windows = np.bincount(rows, minlength=len(texts))
    for non_toxic_size, toxic_size in (
        sizes
        for sizes in product(NON_TOXIC_DICT_SIZES, TOXIC_DICT_SIZES)
        if sizes[0] >= 2 * sizes[1]
    ):
        bytes_saved = (lengths[False, non_toxic_size] - lengths[True, toxic_size]).take(
            flat_indices
        )
        for margin in MARGINS:
            n_flagged = np.bincount(rows[bytes_saved >= margin], minlength=len(texts))
            loss, coefficients = _fit_logistic(
                _build_features(n_flagged, n_windows), labels, weights
            )
            yield loss, ToxicityModel(
                final_dicts[False, non_toxic_size],
                final_dicts[True, toxic_size],
                width,
                margin,
                coefficients,
            )


def _extract_windows_in_blocks(texts: pa.Array, width: int) -> Words:
    """Apply ``split_into_windows`` one block at a time to reduce peak memory."""
    parts = {
        block.start: split_into_windows(texts[block], width)
        for block in split_into_blocks(value_lengths(texts), BLOCK_BYTES)
    }
    combined = pa.concat_arrays(
        [
            pa.DictionaryArray.from_arrays(part.ids, part.vocabulary)
            for part in parts.values()
        ]
    )
    rows = np.concatenate(
        [
            (row_offset + part.rows).astype(np.int32)
            for row_offset, part in parts.items()
        ]
    )
    return Words(combined.dictionary, combined.indices.to_numpy(), rows)


def _build_features(n_flagged: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    flagged_ratio = n_flagged / np.maximum(n_windows, 1)
    return np.stack(
        [
            np.ones(len(n_flagged)),
            n_flagged > 0,
            np.log1p(n_flagged),
            np.sqrt(flagged_ratio),
        ],
        axis=1,
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with a small L2 penalty by damped Newton steps. Return its loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + penalty * coefficients
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + penalty * np.eye(len(coefficients))
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    logits = features @ coefficients
    return float(weights @ (np.logaddexp(0, logits) - labels * logits)), coefficients
