"""Byte-level BPE encoding and decoding with a given vocabulary in tiktoken's rank-file format.

Texts are pre-tokenized with a regex, and each distinct piece in a block is encoded once. Pieces of similar length are
batched into a padded matrix. Each round merges the leftmost lowest-ranked pair in every row, using a hash table to look
up ranks. After half as many rounds as the matrix width, the rows are compacted into the next narrower matrix.

Null text is treated as empty and has no tokens, and null ids decode to empty bytes. There are no special tokens. Rows
are encoded independently, so duplicate rows get identical ids. Very long texts are encoded in batches of pieces. Empty
input produces empty output. Other columns pass through, unless an output column of the same name replaces them.
"""

import base64
from collections.abc import Mapping
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.texts import (
    blockwise_udf,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    value_lengths,
    sanitize_text,
)

# Pre-tokenization regex used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_BATCH_SIZE = 2**18
_ID_BATCH_SIZE = 2**20
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """An open-addressing hash table mapping a token pair to the merged token's id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys, self._ranks = np.full(2**self._bits, -1), np.full(
            2**self._bits, _NO_MERGE, np.int32
        )
        keys = left << 32 | right
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Tokenizer:
    """A byte-level BPE tokenizer. The vocabulary must contain a token for each of the 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern may have no capturing group")

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Executors do not need a copy of the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column into token ids, without truncation."""
        return blockwise_udf(self.encode_texts, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids into bytes. An out-of-vocabulary id fails the job."""
        return blockwise_udf(self.decode_ids, "binary", limit=_ID_BATCH_SIZE)(ids)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        if len(texts) != 1:
            return self._encode_split(
                [self._pattern.findall(text) for text in texts.to_pylist()]
            )
        # A single-text block can be arbitrarily large, so encode its pieces in batches.
        pieces = (match[0] for match in self._pattern.finditer(texts[0].as_py()))
        ids = [np.zeros(0, np.int32)]
        while batch := list(islice(pieces, _PIECE_BATCH_SIZE)):
            ids.append(self._encode_split([batch]).values.to_numpy())
        return pa.ListArray.from_arrays([0, sum(map(len, ids))], np.concatenate(ids))

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        id_offsets = sizes_to_offsets(value_lengths(ids))
        data = bytearray()
        offsets = np.zeros(len(id_offsets), np.int32)
        for start in range(0, len(flat_ids), _ID_BATCH_SIZE):
            tokens = self._tokens.take(flat_ids[start : start + _ID_BATCH_SIZE])
            if tokens.null_count:
                raise ValueError("an id is null or not in the vocabulary")
            token_bytes, token_offsets = flatten_to_bytes(tokens)
            data += token_bytes.data
            offsets += token_offsets[np.clip(id_offsets - start, 0, len(tokens))]
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    def _encode_split(self, split_texts: list[list[str]]) -> pa.Array:
        pieces = pa.array(
            list(chain.from_iterable(split_texts)), pa.large_string()
        ).dictionary_encode()
        ids, starts, lengths = self._encode_pieces(
            pieces.dictionary.cast(pa.large_binary())
        )
        indices = pieces.indices.to_numpy()
        offsets = sizes_to_offsets(lengths[indices])[
            sizes_to_offsets([len(row) for row in split_texts])
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            ids[concat_ranges(starts[indices], lengths[indices])],
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus the start offset and token count of each piece."""
        data, offsets = flatten_to_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # A piece already in the vocabulary maps directly to its token, even if merging would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        pending = (vocab_ids < 0) | (lengths == 0)
        ids[starts[~pending]], lengths[~pending] = vocab_ids[~pending], 1
        for power in range(int(lengths.max(initial=1) - 1).bit_length(), 0, -1):
            rows = np.flatnonzero(pending & (lengths > 2 ** (power - 1)))
            if len(rows):
                matrix = np.full((len(rows), 2**power + 1), _NO_MERGE, np.int32)
                matrix[np.arange(2**power + 1) < lengths[rows, None]] = ids[
                    concat_ranges(starts[rows], lengths[rows])
                ]
                pending[rows] = self._merge_rows(matrix, rounds=2 ** (power - 1))
                is_token = matrix != _NO_MERGE
                lengths[rows] = is_token.sum(axis=1)
                ids[concat_ranges(starts[rows], lengths[rows])] = matrix[is_token]
        return ids, starts, lengths

    def _merge_rows(self, matrix: np.ndarray, rounds: int) -> np.ndarray:
        """Apply merges in place and return a mask of the rows that can be merged further.

        Each row is a doubly linked list that skips removed tokens. The last column is padding and the sentinel for both ends.
        """
        all_rows = np.arange(len(matrix))
        width = matrix.shape[1]
        ranks = self._pairs.ranks(matrix, np.roll(matrix, -1, axis=1))
        next_col = np.tile(np.arange(1, width + 1, dtype=np.int32), (len(matrix), 1))
        prev_col = next_col - 2
        for _ in range(rounds):
            best_cols = ranks.argmin(axis=1)
            rows = np.flatnonzero(ranks[all_rows, best_cols] != _NO_MERGE)
            if not len(rows):
                break
            cols = best_cols[rows]
            merged = ranks[rows, cols]
            removed = next_col[rows, cols]
            left = prev_col[rows, cols]
            right = next_col[rows, removed]
            matrix[rows, cols], matrix[rows, removed], ranks[rows, removed] = (
                merged,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_col[rows, cols], prev_col[rows, right] = right, cols
            triples = np.stack([matrix[rows, left], merged, matrix[rows, right]])
            ranks[rows, left], ranks[rows, cols] = self._pairs.ranks(
                triples[:2], triples[1:]
            )
        return ranks.min(axis=1) != _NO_MERGE


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns to the documents."""
    encoded = docs.withColumn("token_ids", tokenizer.encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
