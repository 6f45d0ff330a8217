"""Classify text quality with gradient-boosted trees over document-level features.

Null text is treated as empty and scored normally. Identical texts get identical scores, so duplicate rows are kept or
dropped together. Long texts are not truncated and use about 20 bytes of memory per word. Empty input produces empty
output. Only ``text`` is read. Other columns pass through unless an output column of the same name overwrites them.
"""

import string
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.boosting import Forest, fit_forest
from candlehouse.llm.sampling import sample_labelled_texts
from candlehouse.llm.texts import (
    Words,
    sum_over_slices,
    blockwise_udf,
    flatten_to_bytes,
    flatten_token_lists,
    value_lengths,
    sanitize_text,
    tokenize_block,
)

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000

# The fraction of the text in each character class is a feature. All remaining bytes form one extra class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*+=@^_~\\",
    "()[]{}<>",
    "\"'`-/",
)
_CLASS_BY_CODE_POINT = {
    ord(character): class_id
    for class_id, characters in enumerate(CHARACTER_CLASSES)
    for character in characters
}
_CLASS_BY_BYTE = np.array(
    [_CLASS_BY_CODE_POINT.get(byte, len(CHARACTER_CLASSES)) for byte in range(256)]
)

_ITEMS_AT_ONCE = 2**20


class _ItemCounts(NamedTuple):
    """Sparse counts: ``items[i]`` occurs ``times[i]`` times in the text at index ``rows[i]``."""

    rows: np.ndarray
    items: np.ndarray
    times: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train on at most ``max_rows`` rows of ``labels``, where ``label`` is 1 for high quality and 0 for low quality.

    Features are computed on the executors, so the texts are never collected. Without valid labels, all scores are 0.5.
    """
    examples = sample_labelled_texts(docs, labels, label, max_rows)
    features_df = examples.select(
        "label",
        blockwise_udf(_statistics_lists, "array<float>")("text").alias("statistics"),
    )
    table = (
        features_df.orderBy(F.xxhash64("statistics"), "label").limit(max_rows).toArrow()
    )
    features = table["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(len(table), -1) if len(table) else features,
        table["label"].to_numpy(),
    )


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the probability that the text is high quality."""

    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics(texts)))

    return blockwise_udf(predict_quality, "double")(sanitize_text(text))


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise."""
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(quality_score("text", model) >= threshold)


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text, covering size, character class ratios, word lengths and repetition."""
    count, sizes = len(texts), value_lengths(texts)
    class_ratios = (
        sum_over_slices(_count_byte_classes, texts) / np.maximum(sizes, 1)[:, None]
    )

    lines = flatten_token_lists(pc.split_pattern(texts, "\n"))._replace(vocabulary=None)
    words = tokenize_block(texts)
    word_counts = list(_count_items(words.ids, words.rows))
    n_words, *word_stats = _sum_word_statistics(words, word_counts, count)

    features = [
        np.log1p(sizes),
        np.log1p(n_words),
        n_words / np.maximum(np.bincount(lines.rows, minlength=count), 1),
        *class_ratios.T,
        *(word_stats / np.maximum(n_words, 1)),
        *_repetition_ratios(word_counts, count),
        *_repetition_ratios(_count_items(*_hash_word_trigrams(words)), count),
        *_repetition_ratios(_count_items(lines.ids, lines.rows), count),
    ]
    return np.stack(features, axis=1).astype(np.float32)


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    (data, offsets), n_classes = flatten_to_bytes(texts), len(CHARACTER_CLASSES) + 1
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + _CLASS_BY_BYTE[data]
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        len(texts), n_classes
    )


def _statistics_lists(texts: pa.Array) -> pa.Array:
    features = statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(features) + 1, dtype=np.int32) * features.shape[1],
        features.ravel(),
    )


def _sum_word_statistics(
    words: Words, word_counts: Iterable[_ItemCounts], count: int
) -> list[np.ndarray]:
    """Sum word features per text.

    Return the word count, the sums of lengths and squared lengths, and the counts of short, long, alphabetic and
    consecutively repeated words.
    """
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
    features = (
        np.ones(len(lengths)),
        lengths,
        lengths**2.0,
        lengths <= 3,
        lengths >= 20,
        is_alpha,
    )
    sums = np.zeros((len(features), count))
    for rows, word_ids, frequencies in word_counts:
        sums += [
            np.bincount(rows, frequencies * feature[word_ids], count)
            for feature in features
        ]
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    return [*sums, np.bincount(words.rows[1:][repeats_previous], minlength=count)]


def _hash_word_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word trigram's 32-bit hash, the row of its last word, and whether it lies within a single text."""
    hashes = np.fromiter(
        map(zlib.crc32, words.vocabulary.cast(pa.binary()).to_pylist()), np.uint32
    )[words.ids]
    return (
        hashes[:-2] * 961 + hashes[1:-1] * 31 + hashes[2:],
        words.rows[2:],
        words.rows[:-2] == words.rows[2:],
    )


def _count_items(
    items: np.ndarray, rows: np.ndarray, mask: np.ndarray | bool = True
) -> Iterator[_ItemCounts]:
    """Count occurrences of each item per text. Large inputs are partitioned by item and counted a partition at a time."""
    n_partitions = 1 << (len(items) // _ITEMS_AT_ONCE).bit_length()
    for partition in range(n_partitions):
        selected = (items & (n_partitions - 1) == partition) & mask
        keys, frequencies = np.unique(
            rows[selected] << 32 | items[selected], return_counts=True
        )
        yield _ItemCounts(keys >> 32, keys & 0xFFFFFFFF, frequencies)


def _repetition_ratios(item_counts: Iterable[_ItemCounts], count: int) -> np.ndarray:
    """Return the fractions of each text's items that duplicate an earlier item and that duplicate its most frequent one."""
    total, distinct, max_repeats = np.zeros((3, count), np.int64)
    for rows, _, frequencies in item_counts:
        np.add.at(total, rows, frequencies)
        np.maximum.at(max_repeats, rows, frequencies - 1)
        distinct += np.bincount(rows, minlength=count)
    return np.stack([total - distinct, max_repeats]) / np.maximum(total, 1)
