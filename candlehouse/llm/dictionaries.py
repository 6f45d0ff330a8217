"""Split text into short windows, build per-class Zstandard dictionaries from frequent ones, and measure compressed sizes.

An insult makes up only a few percent of a sentence's bytes, less than chance matches with any dictionary would save.
Windows are therefore limited to one word. Long words and runs in scripts without spaces are split into several windows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from candlehouse.llm.texts import (
    Words,
    flatten_to_bytes,
    sizes_to_offsets,
    flatten_token_lists,
    concat_ranges,
    words_of,
)

_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 6,
    "min_match": 4,
}

# Zstandard stores a block raw unless compression saves several bytes, and does not search for matches in the last eight
# bytes. Each window is therefore padded with a compressible prefix and an incompressible suffix.
_LEAD = "\0" * 32
_END = "\n"
_TAIL = "\x11\x12\x13\x14\x15\x16\x17\x18"


def split_into_windows(texts: pa.Array, width: int) -> Words:
    """Extract lowercased alphanumeric runs, prefix each with a space, and split it every ``width`` characters."""
    tokens = words_of(pc.utf8_lower(texts))
    words = flatten_token_lists(
        pc.split_pattern_regex(tokens.vocabulary, r"[^\pL\pN\pM]+")
    )
    prefixed = pc.binary_join_element_wise(" ", words.vocabulary, "")
    windows = flatten_token_lists(
        pc.split_pattern(
            pc.replace_substring_regex(prefixed, f".{{{width}}}", rf"\0{_END}"), _END
        )
    )
    return _split_into_subwords(tokens, _split_into_subwords(words, windows))


def rank_windows_by_frequency(ids: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """Return the distinct windows in one class's text, most frequent first.

    A window is counted once per distinct preceding window, so heavily duplicated documents cannot skew the ranking.
    """
    bigrams, _ = np.unique(
        np.roll(ids, 1).astype(np.int64) << 32 | ids, return_counts=True
    )
    counts = np.bincount(bigrams & 0xFFFFFFFF)
    return vocabulary.take(
        np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    )


def build_dictionary(windows: pa.Array) -> bytes:
    """Build a raw-content dictionary with the top-ranked windows last, where matches are cheapest to encode."""
    return (
        "".join(window + _END for window in reversed(windows.to_pylist())) + _END * 8
    ).encode()


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return the size in bytes of each window when compressed independently with the dictionary."""
    if not len(windows):
        return np.zeros(0, np.int16)
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(_LEAD, windows, _END + _TAIL, "")
    )
    segments = zstandard.BufferWithSegments(
        data.tobytes(), np.stack([offsets[:-1], np.diff(offsets)], axis=1).tobytes()
    )
    params = zstandard.ZstdCompressionParameters.from_level(6, **_COMPRESSION_PARAMS)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    frames = compressor.multi_compress_to_buffer(segments)
    return np.fromiter((len(frames[i]) for i in range(len(windows))), np.int16)


def _split_into_subwords(words: Words, subwords: Words) -> Words:
    """Retokenize ``words`` using the ``subwords`` of each vocabulary entry."""
    offsets = sizes_to_offsets(
        np.bincount(subwords.rows, minlength=len(words.vocabulary))
    )
    counts = np.diff(offsets)[words.ids]
    return Words(
        subwords.vocabulary,
        subwords.ids[concat_ranges(offsets[words.ids], counts)],
        np.repeat(words.rows, counts),
    )
