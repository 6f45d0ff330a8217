"""Context-triggered piecewise hashes (Kornblum, 2006): short fingerprints that stay alike when a text is edited.

A rolling hash of the last few bytes ends a chunk once in ``block size`` bytes on average, wherever the content says
so. Each chunk gives one character, so an edit changes only the characters of the chunks that it touches. A fingerprint
is ``size:signature:signature``, at a block size and at twice that size. The size is chosen so that a signature of at
most 64 characters covers the whole text, however long. The format follows that of ssdeep, but the values differ.

A null text is empty, and has the fingerprint ``2::``. Equal texts have equal fingerprints, and equal fingerprints have
likeness 1. A null or malformed fingerprint has likeness 0 to any. Both functions are columns, so they touch no other.
A very long text is hashed a stretch at a time, and keeps four bytes for each of its own.
"""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlehouse.llm.edit_distance import WORD_BITS, iter_edit_distances
from candlehouse.llm.texts import blockwise_udf

ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
).encode()
WINDOW_BYTES = 7
MIN_COMMON_SUBSTRING = 7

_NARROW_BITS = 5
_SLICE_BYTES = 2**20
_FINGERPRINT_PATTERN = re.compile(
    r"([0-9]{1,20}):([A-Za-z0-9+/]{0,64}):([A-Za-z0-9+/]{0,64})"
)


def fingerprint(text: Column | str) -> Column:
    def piecewise_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [piecewise_hash(text) for text in texts.to_pylist()], pa.string()
        )

    return blockwise_udf(piecewise_hashes, "string")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """From 0 to 1: one less the edit distance over the longer length, for the likest signatures of equal block size.

    It is 0 without such signatures, or if they share no run of characters, as those of unrelated texts do not.
    """
    return blockwise_udf(likenesses, "double", limit=2**19)(one, other)


def piecewise_hash(text: bytes) -> str:
    rolling = _rolling_hashes(text)
    signatures: dict[int, bytes] = {}

    def signature(power: int) -> bytes:
        if power not in signatures:
            signatures[power] = _build_signature(
                text, chain([0], _chunk_ends(rolling, power), [len(text)])
            )
        return signatures[power]

    # The length gives a first guess. Repetitive text needs smaller blocks than that, or larger ones.
    power = max(1, (len(text) // WORD_BITS).bit_length())
    while power > 1 and len(signature(power)) < WORD_BITS // 4:
        power -= 1
    while max(len(signature(power)), len(signature(power + 1))) > WORD_BITS:
        power += 1
    return f"{2**power}:{signature(power).decode()}:{signature(power + 1).decode()}"


def likenesses(ones: pa.Array, others: pa.Array) -> pa.Array:
    scores, rows, pairs = np.zeros(len(ones)), [], []
    for row, both in enumerate(zip(ones.to_pylist(), others.to_pylist())):
        one, other = map(_parse_fingerprint, both)
        scores[row] = bool(one) and one == other
        for size in one.keys() & other.keys():
            if one[size] and other[size]:
                rows.append(row)
                pairs.append((one[size], other[size]))
    if pairs:
        np.maximum.at(
            scores, rows, _compare_signatures(*np.array(pairs, f"S{WORD_BITS}").T)
        )
    return pa.array(scores)


def _chunk_ends(rolling: np.ndarray, power: int) -> Iterator[int]:
    for origin in range(0, len(rolling) - 1, _SLICE_BYTES):
        yield from (
            origin
            + 1
            + np.flatnonzero(
                rolling[:-1][origin : origin + _SLICE_BYTES] < 2**32 >> power
            )
        ).tolist()


def _rolling_hashes(text: bytes) -> np.ndarray:
    hashes = np.empty(len(text), np.uint32)
    for origin in range(0, len(text), _SLICE_BYTES):
        lead = min(origin, 4 * WINDOW_BYTES)
        hashes[origin : origin + _SLICE_BYTES] = _hash_slice(
            text[origin - lead : origin + _SLICE_BYTES]
        )[lead:]
    return hashes


def _hash_slice(text: bytes) -> np.ndarray:
    """A 32-bit hash of what comes up to each byte. The top bits, which decide small blocks, see one window.

    The others see four, since a text with few different words would otherwise have no boundaries of large blocks.
    """
    last_eight = np.ndarray(len(text), "<u8", bytes(7) + text + bytes(1), strides=(1,))
    windows = last_eight >> np.uint64(64 - 8 * WINDOW_BYTES)
    windows *= np.uint64(0x9E3779B97F4A7C15)
    windows ^= windows >> np.uint64(32)
    windows *= np.uint64(0x9E3779B97F4A7C15)
    narrow = (windows >> np.uint64(32)).astype(np.uint32)
    wide = narrow.copy()
    for reach in (WINDOW_BYTES, 2 * WINDOW_BYTES):
        wide[reach:] += wide[:-reach] * np.uint32(2 * reach + 1)
    return narrow >> (32 - _NARROW_BITS) << (32 - _NARROW_BITS) | wide >> _NARROW_BITS


def _build_signature(text: bytes, edges: Iterable[int]) -> bytes:
    """A character per chunk. Chunks that repeat the one before add none, so periodic text cannot fill a signature.

    One that proves too long, so that a larger block size must be tried, is not finished.
    """
    fresh = (
        chunk
        for chunk, _ in groupby(text[start:stop] for start, stop in pairwise(edges))
        if chunk
    )
    return bytes(
        [
            ALPHABET[xxhash.xxh32_intdigest(chunk) % len(ALPHABET)]
            for chunk in islice(fresh, WORD_BITS + 1)
        ]
    )


def _parse_fingerprint(fingerprint: str | None) -> dict[int, str]:
    parts = _FINGERPRINT_PATTERN.fullmatch(fingerprint or "")
    return {int(parts[1]): parts[2], 2 * int(parts[1]): parts[3]} if parts else {}


def _compare_signatures(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The likeness of each pair of signatures, which are not empty."""
    lengths = np.char.str_len(patterns)
    text_lengths = np.char.str_len(texts)
    ours, theirs = (
        np.ascontiguousarray(each).view(np.uint8).reshape(-1, WORD_BITS)
        for each in (patterns, texts)
    )
    equal = (theirs.T[:, :, None] == ours) & (ours != 0)
    matches = (
        np.packbits(equal, axis=2, bitorder="little").reshape(WORD_BITS, -1).view("<u8")
    )
    edits = np.stack(
        list(iter_edit_distances(matches, lengths.astype(np.uint64), anywhere=False))
    )
    longest = np.zeros(len(ours), np.int64)
    runs = matches
    for _ in range(MIN_COMMON_SUBSTRING):
        longest += runs.any(axis=0)
        runs = (runs[:-1] << np.uint64(1)) & runs[1:]
    related = longest >= np.clip(
        np.minimum(lengths, text_lengths) // 4, 3, MIN_COMMON_SUBSTRING
    )
    return related * (
        1
        - edits[text_lengths - 1, np.arange(len(ours))]
        / np.maximum(lengths, text_lengths)
    )
