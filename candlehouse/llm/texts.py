"""NumPy and Arrow utilities for processing text columns in size-bounded blocks."""

import re
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 2**20

_WHITE_SPACE = re.compile(rb"\s")


class Words(NamedTuple):
    """Dictionary-encoded words in input order: ``vocabulary[ids[i]]`` is a word of the text at index ``rows[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    key = F.struct(docs["doc_id"].isNull(), docs["doc_id"], F.xxhash64(docs["text"]))
    # Match the type the key has when read back from files, so joins on it need no cast and preserve partitioning.
    return key.cast(
        f"struct<no_id: boolean, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, content: long>"
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any existing column of the same name."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def split_into_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most ``limit``. A larger item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield blocks of texts for computations that are additive over words. Oversized texts are split at whitespace."""
    for block in split_into_blocks(value_lengths(texts), limit):
        data, _ = flatten_to_bytes(texts[block])
        if len(data) <= limit:
            yield texts[block]
            continue
        start = 0
        while start < len(data):
            separator = _WHITE_SPACE.search(data, start + limit)
            stop = separator.start() if separator else len(data)
            yield pa.array([data[start:stop].tobytes()], texts.type)
            start = stop


def sum_over_slices(
    compute_stats: Callable[[pa.Array], np.ndarray], block: pa.Array
) -> np.ndarray:
    """Apply ``compute_stats``, which must be additive over words. A single text may be very long, so it is sliced."""
    return (
        sum(map(compute_stats, iter_text_slices(block)))
        if len(block) == 1
        else compute_stats(block)
    )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def blockwise_udf(
    function: Callable[..., pa.Array], return_type: str, limit: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap ``function`` in a UDF that passes it Arrow arrays in blocks sized by its first argument."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in split_into_blocks(value_lengths(columns[0]) + 64, limit):
                yield function(*(column[block] for column in columns))

    apply.__name__ = function.__name__.strip("_")
    # Marked nondeterministic only so the optimizer does not evaluate it once for a filter and again for the output.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    _, offset_buffer, data = texts.buffers()
    dtype = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, dtype, len(texts) + 1, texts.offset * dtype().itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def words_of(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return flatten_token_lists(pc.ascii_split_whitespace(texts))


def tokenize_block(block: pa.Array) -> Words:
    """Apply ``words_of`` to a block. A single text may be very long, so it is sliced and uses four bytes per word."""
    if len(block) != 1:
        return words_of(block)
    parts = [
        pa.DictionaryArray.from_arrays(ids, words)
        for words, ids, _ in map(words_of, iter_text_slices(block))
    ]
    combined = pa.chunked_array(parts).unify_dictionaries().combine_chunks()
    return Words(
        combined.dictionary,
        combined.indices.to_numpy(),
        np.broadcast_to(np.int64(0), len(combined)),
    )


def flatten_token_lists(token_lists: pa.ListArray) -> Words:
    """Flatten and dictionary-encode lists of tokens, dropping empty strings."""
    tokens = token_lists.flatten()
    non_empty = value_lengths(tokens) > 0
    rows = np.repeat(np.arange(len(token_lists)), value_lengths(token_lists))
    if not non_empty.all():
        tokens = tokens.filter(non_empty)
        rows = rows[non_empty]
    encoded = tokens.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
