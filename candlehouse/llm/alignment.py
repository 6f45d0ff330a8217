"""Align the output of two tokenizers on the same texts, for cross-tokenizer model distillation.

Both tokenizers encode the text with a leading space, so each token spans a range of the same bytes. Tokens from A and
B are *linked* if their spans overlap, meaning that one starts inside the other. An as-of join keyed by document finds
the token containing each start offset of the other tokenizer, and running it in both directions gives all links. A
link whose tokens end at the same byte ends a *group*.

A text has no tokens if it is null or empty, or does not round-trip exactly through both tokenizers. Rows are aligned
independently and need no id, so a duplicate row counts as a separate document. Very long texts are aligned one slice
of words at a time, and only the result is held in full. Empty input produces empty output. Other columns pass through
unless an output column of the same name replaces them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.llm.texts import (
    blockwise_udf,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    unused_column_name,
    build_struct_array,
    sanitize_text,
    with_fields,
)
from candlehouse.llm.vocabularies import Encoded, Vocabulary, find_word_starts
from candlehouse.operators.joins import join_lookup
from candlehouse.storage import stage

SLICE_BYTES = 2**20

# Each pair takes about 60 bytes in a hash table. Above this threshold, use a shuffle join.
MAX_BROADCAST_PAIRS = 2_000_000

_WORD_CACHE_SLICES = 12
_PAIR_KEYS = ["a_id", "b_id"]
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "groups string",
        "links array<struct<a_id: int, b_id: int, times: int>>",
    ]
)

# Prefix of an id in ``groups``: within a side, at the start of side B, of a group, and of the document, respectively.
_SEPARATORS = (",", "|", ";", "")


class _TokenSpans(NamedTuple):
    """One tokenizer's ordered token spans for a slice. Byte offsets are cumulative across documents."""

    ids: np.ndarray
    documents: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def align_tokens(
    docs_df: DataFrame, a: Vocabulary, b: Vocabulary, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add ``groups``, ``links`` and the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` to each document.

    ``groups`` holds all ids in order, serialized as ``a1,a2|b1;a3|b2,b3``; ``parse_group_ids`` converts it to arrays.
    ``links`` holds each distinct linked (``a_id``, ``b_id``) pair, with its count in the document as ``times``.
    """
    align_udf = blockwise_udf(
        Aligner(a, b, slice_bytes).align_texts, _ALIGNMENT_SCHEMA, limit=slice_bytes
    )
    return with_fields(docs_df, align_udf(sanitize_text("text")))


def parse_group_ids(groups: Column | str) -> Column:
    """Parse a document's ``groups`` string into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_side(group: Column, part: int) -> Column:
        return F.split(F.split_part(group, F.lit("|"), F.lit(part)), ",").cast(
            "array<int>"
        )

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: F.struct(
            parse_side(group, 1).alias("a"), parse_side(group, 2).alias("b")
        ),
    )


def count_linked_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked id pair, and flag the most frequent pair per A id as ``best``.

    All tied pairs are flagged. An A id has at most one row per B id, so window partition sizes are bounded.
    """
    counts_df = (
        aligned_df.select(F.inline("links"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("documents"))
    )
    return counts_df.withColumn(
        "best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add ``n_best`` (number of links with a ``best`` pair) and ``count_sum`` (sum of the links' document counts).

    The input is staged so that it is tokenized only once. Drop unneeded columns before calling this.
    """
    row_id_col = unused_column_name(aligned_df)
    staged_df = stage(
        aligned_df.drop("n_best", "count_sum").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    links_df = staged_df.select(row_id_col, F.inline("links"))
    link_count = F.col("times").cast("long")
    joined_df = join_lookup(
        links_df,
        stage(count_linked_pairs(staged_df)),
        _PAIR_KEYS,
        F.col(row_id_col),
        max_broadcast_rows=max_broadcast_pairs,
    )
    support_df = joined_df.groupBy(row_id_col).agg(
        F.sum(F.when(F.col("best"), link_count)).alias("n_best"),
        F.sum(link_count * F.col("documents")).alias("count_sum"),
    )
    return (
        staged_df.join(support_df.hint("merge"), row_id_col, "left")
        .fillna({"n_best": 0, "count_sum": 0})
        .drop(row_id_col)
    )


class Aligner:
    """Aligns blocks of texts within a task, using a bounded cache of tokenized words."""

    def __init__(self, a: Vocabulary, b: Vocabulary, slice_bytes: int):
        self.a = a
        self.b = b
        self.slice_bytes = slice_bytes
        token_ids = range(max(len(a.tokens), len(b.tokens)))
        self._labels = pa.array(
            [
                f"{separator}{token_id}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ]
        )
        self._forget_words()

    def align_texts(self, texts: pa.Array) -> pa.Array:
        num_docs = len(texts)
        shape = (len(texts), len(self.a.tokens), len(self.b.tokens))
        is_lossless = np.ones(num_docs, bool)
        total_counts = np.zeros((len(_COUNT_COLUMNS), num_docs), np.int64)
        groups_buffer = bytearray()
        groups_lengths = np.zeros(num_docs, np.int64)
        keys = link_counts = np.zeros(0, np.int64)
        for words, doc_indices in _iter_word_slices(texts, self.slice_bytes):
            a, b = self._sides(words, doc_indices, is_lossless)
            a_indices, b_indices = _find_links(a, b)
            ends_group = a.stops[a_indices] == b.stops[b_indices]
            last_a = np.sort(a_indices[ends_group])
            last_b = np.sort(b_indices[ends_group])
            docs_by_metric = (
                a.documents,
                b.documents,
                a.documents[last_a],
                a.documents[a_indices],
            )
            slice_counts = np.stack(
                [
                    np.bincount(documents, minlength=num_docs)
                    for documents in docs_by_metric
                ]
            )
            label_indices = _order_labels_by_group(a, b, last_a, last_b)
            doc_offsets = sizes_to_offsets(slice_counts[0] + slice_counts[1])
            label_indices[
                doc_offsets[:-1][(slice_counts[0] > 0) & (groups_lengths == 0)]
            ] += 1
            label_bytes, label_offsets = flatten_to_bytes(
                self._labels.take(label_indices)
            )
            total_counts += slice_counts
            groups_buffer += label_bytes.data
            groups_lengths += np.diff(label_offsets[doc_offsets])
            keys, link_counts = _merge_counts(
                keys,
                link_counts,
                np.ravel_multi_index(
                    (docs_by_metric[-1], a.ids[a_indices], b.ids[b_indices]), shape
                ),
            )

        documents, a_ids, b_ids = np.unravel_index(keys, shape)
        valid_mask = is_lossless[documents]
        pairs = build_struct_array(
            **dict(
                zip(
                    [*_PAIR_KEYS, "times"],
                    np.stack([a_ids, b_ids, link_counts]).astype(np.int32)[
                        :, valid_mask
                    ],
                )
            )
        )
        links = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(documents[valid_mask], minlength=num_docs)),
            pairs,
        )
        groups = _build_string_array(
            groups_buffer, sizes_to_offsets(groups_lengths)
        ).cast(pa.string())
        groups = groups if is_lossless.all() else pc.if_else(is_lossless, groups, "")
        return build_struct_array(
            **dict(zip(_COUNT_COLUMNS, total_counts * is_lossless)),
            groups=groups,
            links=links,
        )

    def _sides(
        self, words: pa.Array, doc_indices: np.ndarray, is_lossless: np.ndarray
    ) -> tuple[_TokenSpans, _TokenSpans]:
        """Return the token spans for both tokenizers.

        Documents with a word that fails either round trip are excluded and set to false in ``is_lossless``, in place.
        """
        word_indices = self._learn(words)
        a, b = self._encoded
        is_lossless[doc_indices[~(a.faithful & b.faithful)[word_indices]]] = False
        word_indices = word_indices[is_lossless[doc_indices]]
        doc_indices = doc_indices[is_lossless[doc_indices]]
        return _build_token_spans(
            self.a, a, word_indices, doc_indices
        ), _build_token_spans(self.b, b, word_indices, doc_indices)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each input word."""
        if self._words.nbytes > _WORD_CACHE_SLICES * self.slice_bytes:
            self._forget_words()
        distinct = words.dictionary_encode()
        # Look up the large cache in this slice's few distinct words to keep the hash table small.
        positions = (
            pc.index_in(self._words, distinct.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._encoded = [
            cached.followed_by(vocabulary.encode(new_words))
            for cached, vocabulary in zip(self._encoded, (self.a, self.b))
        ]
        return cache_indices[distinct.indices.to_numpy()]

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._encoded = [
            vocabulary.encode(self._words) for vocabulary in (self.a, self.b)
        ]


def _iter_word_slices(
    texts: pa.Array, limit: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield slices of words with each word's document index, after prepending a space to each non-empty text."""
    data, offsets = flatten_to_bytes(texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[non_empty], ord(" "))
    doc_starts = offsets[non_empty] + np.arange(len(non_empty))
    doc_offsets = np.append(doc_starts, len(data))
    last_boundary = 0
    for start in range(0, len(data), limit):
        word_starts = start + find_word_starts(data[start : start + limit + 2])
        boundaries = np.sort(
            np.concatenate(
                [
                    [last_boundary],
                    doc_offsets[(start < doc_offsets) & (doc_offsets <= start + limit)],
                    word_starts,
                ]
            )
        )
        boundaries, last_boundary = (
            boundaries[np.diff(boundaries, prepend=-1) > 0],
            boundaries[-1],
        )
        if len(boundaries) > 1:
            yield _build_string_array(data, boundaries), non_empty[
                np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
            ]


def _build_string_array(data: np.ndarray | bytearray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _build_token_spans(
    vocabulary: Vocabulary,
    encoded: Encoded,
    word_indices: np.ndarray,
    doc_indices: np.ndarray,
) -> _TokenSpans:
    token_counts = np.diff(encoded.bounds)[word_indices]
    ids = encoded.ids[concat_ranges(encoded.bounds[word_indices], token_counts)]
    offsets = sizes_to_offsets(vocabulary.sizes[ids])
    return _TokenSpans(
        ids, np.repeat(doc_indices, token_counts), offsets[:-1], offsets[1:]
    )


def _find_links(a: _TokenSpans, b: _TokenSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's A and B token indices. Tokens with equal starts match both ways and are deduplicated."""
    a_to_b = _find_covering_tokens(a, b)
    b_to_a = _find_covering_tokens(b, a)
    b_only = np.flatnonzero(a.starts[b_to_a] != b.starts)
    return np.concatenate([np.arange(len(a.ids)), b_to_a[b_only]]), np.concatenate(
        [a_to_b, b_only]
    )


def _find_covering_tokens(left: _TokenSpans, right: _TokenSpans) -> np.ndarray:
    """Return, for each token in ``left``, the index of the token in ``right`` that contains its start offset."""
    left_pdf = pd.DataFrame(
        {"document": left.documents, "start": left.starts}, copy=False
    )
    right_columns = {
        "document": right.documents,
        "start": right.starts,
        "token": np.arange(len(right.ids)),
    }
    return pd.merge_asof(
        left_pdf, pd.DataFrame(right_columns, copy=False), on="start", by="document"
    )["token"].to_numpy()


def _order_labels_by_group(
    a: _TokenSpans, b: _TokenSpans, last_a: np.ndarray, last_b: np.ndarray
) -> np.ndarray:
    """Return the label indices of all tokens, ordered by group, with side A before side B in each group."""
    sizes = np.stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)], axis=1
    ).ravel()
    is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    label_indices = np.empty(len(is_a), np.int32)
    label_indices[is_a], label_indices[~is_a] = a.ids * len(_SEPARATORS), b.ids * len(
        _SEPARATORS
    )
    label_indices[sizes_to_offsets(sizes)[:-1]] += (
        2 - np.arange(len(sizes), dtype=np.int32) % 2
    )
    return label_indices


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the occurrences in ``new_keys`` to the running counts, and return the sorted distinct keys and counts."""
    new_keys, new_counts = np.unique(new_keys, return_counts=True)
    if not len(keys):
        return new_keys, new_counts
    merged_keys, inverse = np.unique(
        np.concatenate([keys, new_keys]), return_inverse=True
    )
    return merged_keys, np.bincount(
        inverse, np.concatenate([counts, new_counts])
    ).astype(np.int64)
