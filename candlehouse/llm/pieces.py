"""Index pieces of benchmark items in flat arrays, and search blocks of texts for approximate matches.

The prefilters compare only each character's low byte, its *symbol*, which allows false positives but no false
negatives. Eight symbols pack into one integer, so a piece is looked up by a hash of its first eight and verified
against its last eight. A piece's location can be derived from its id, so the index stores only a hash and an id for it.
"""

import re
import string
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from candlehouse.llm.edit_distance import (
    WORD_BITS,
    min_substring_distance,
    iter_edit_distances,
)
from candlehouse.llm.texts import (
    split_into_blocks,
    iter_text_slices,
    sizes_to_offsets,
    concat_ranges,
)

_PIECES_PER_GROUP = 4
_KEY_SYMBOLS = 8
_CHUNK_SIZE = 2**18
_LANES = 2**13
_HIT_BATCH_SIZE = 2**18

_MATCH_ARROW_TYPE = pa.struct({"item_id": pa.int64(), "edits": pa.int32()})
_KEY_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_KEY_SYMBOLS + 1)], np.uint64
)
_IS_WORD_BYTE = np.isin(
    np.arange(256), list((string.ascii_lowercase + string.digits).encode())
)


def normalise(text: str) -> str:
    if len(text) <= _CHUNK_SIZE:
        return " ".join(text.casefold().split())
    chunks = (
        " ".join(chunk[0].as_py().casefold().split())
        for chunk in iter_text_slices(pa.array([text]), _CHUNK_SIZE)
    )
    return " ".join(filter(None, chunks))


class ItemIndex:
    """Fuzzy-match index of (id, text) items. Items of at least ``min_chars`` characters may differ by ``error_rate``."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        error_rate: float,
        min_chars: int = 1,
    ):
        if not 0 <= error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")
        valid_items = [
            (item_id, normalised)
            for item_id, text in items
            if (normalised := normalise(text))
        ]
        texts = [text for _, text in valid_items]
        self._ids = pa.array([item_id for item_id, _ in valid_items], pa.int64())
        self._texts = pa.array(texts, pa.string())
        self._lengths = np.array(list(map(len, texts)), np.int64)
        self._short = self._lengths < min_chars
        self._pieces = 1 + np.where(self._short, 0, error_rate * self._lengths).astype(
            np.int64
        )
        self._origins, self._firsts = sizes_to_offsets(self._lengths), sizes_to_offsets(
            self._pieces
        )
        self._symbols = _encode_symbols("".join(texts))

        hashes = np.zeros(self._firsts[-1], np.uint32)
        self._key_sizes = set()
        for batch_start in range(0, len(hashes), _HIT_BATCH_SIZE):
            piece_ids = np.arange(
                batch_start, min(batch_start + _HIT_BATCH_SIZE, len(hashes))
            )
            item, _, start, stop = self._located(piece_ids)
            key_sizes = np.minimum(stop - start, _KEY_SYMBOLS)
            hashes[piece_ids] = _hash_keys(
                _keys(self._symbols)[self._origins[item] + start]
                & _KEY_MASKS[key_sizes]
            )
            self._key_sizes.update(np.unique(key_sizes).tolist())
        self._numbers = hashes.argsort().astype(np.int32)
        self._hashes = np.sort(hashes)
        self._shift = max(0, 32 - max(19, (8 * len(hashes)).bit_length()))
        self._sieve = np.zeros(2 ** (32 - self._shift), bool)
        self._sieve[hashes >> self._shift] = True

    @classmethod
    def of_arrays(cls, arrays: dict) -> "ItemIndex":
        """Rebuild an index from its ``vars`` dictionary."""
        index = cls.__new__(cls)
        vars(index).update(arrays)
        return index

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, each with its minimum edit distance."""
        normalised = [normalise(text) for text in texts.to_pylist()]
        text_offsets = sizes_to_offsets([len(text) + 1 for text in normalised])
        matches: list[dict[int, int]] = [{} for _ in normalised]
        for (row, item), windows in self._stretches(
            _encode_symbols("\n".join(normalised)), text_offsets
        ).items():
            item_id, pattern = self._ids[item].as_py(), self._texts[item].as_py()
            if self._short[item]:
                whole_word_regex = re.compile(rf"(?<!\w){re.escape(pattern)}(?!\w)")
                edits = (
                    0 if whole_word_regex.search(normalised[row], windows[0][0]) else 1
                )
            else:
                edits = min(
                    min_substring_distance(pattern, normalised[row][start:stop])
                    for start, stop in windows
                )
            if edits < self._pieces[item]:
                matches[row][item_id] = min(edits, matches[row].get(item_id, edits))
        return pa.array(
            [list(row_matches.items()) for row_matches in matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _stretches(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> dict[tuple[int, int], list[list[int]]]:
        """Return the non-overlapping candidate windows for each (text row, item) pair."""
        windows_by_pair: dict[tuple[int, int], list[list[int]]] = {}
        for row, item, item_start in sorted(
            set(self._likely_places(symbols, text_offsets))
        ):
            max_edits = int(self._pieces[item]) - 1
            start = max(item_start - max_edits, 0)
            stop = item_start + int(self._lengths[item]) + max_edits
            windows = windows_by_pair.setdefault((row, item), [])
            if windows and start <= windows[-1][1]:
                windows[-1][1] = stop
            else:
                windows.append([start, stop])
        return windows_by_pair

    def _likely_places(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text row, item, implied item start) for each exact piece hit that also passes the group filter."""
        for hits in self._exact_hits(symbols):
            for batch_start in range(0, hits.shape[1], _LANES):
                item, piece, hit_start = hits[:, batch_start : batch_start + _LANES]
                item_start = hit_start - self._cut(item, piece)
                is_candidate = self._close_group(symbols, item, piece, item_start)
                row = (
                    np.searchsorted(text_offsets, hit_start[is_candidate], "right") - 1
                )
                yield from zip(
                    row.tolist(),
                    item[is_candidate].tolist(),
                    (item_start[is_candidate] - text_offsets[row]).tolist(),
                )

    def _exact_hits(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of shape (3, n_hits): the item, the piece index within it, and the position in the texts."""
        keys = _keys(symbols)
        for positions, hashes in self._sifted(keys):
            left, right = (
                np.searchsorted(self._hashes, hashes, side)
                for side in ("left", "right")
            )
            counts = right - left
            for block in split_into_blocks(counts, _HIT_BATCH_SIZE):
                item, piece, start, stop = self._located(
                    self._numbers[concat_ranges(left[block], counts[block])]
                )
                hit_start = np.repeat(positions[block], counts[block])
                key_sizes = np.minimum(stop - start, _KEY_SYMBOLS)
                hit_stop = hit_start + stop - start
                piece_suffix = _keys(self._symbols)[
                    self._origins[item] + stop - key_sizes
                ]
                text_suffix = keys[np.minimum(hit_stop - key_sizes, len(keys) - 1)]
                is_exact = (hit_stop <= len(keys)) & (
                    (piece_suffix ^ text_suffix) & _KEY_MASKS[key_sizes] == 0
                )
                inside_word = self._short[item] & (
                    _IS_WORD_BYTE[symbols[hit_start - 1]]
                    | _IS_WORD_BYTE[symbols.take(hit_stop, mode="clip")]
                )
                yield np.stack([item, piece, hit_start])[:, is_exact & ~inside_word]

    def _sifted(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate piece starts that pass the hash prefilter, with their hashes, sorted by hash."""
        for chunk_start in range(0, len(keys), _CHUNK_SIZE):
            chunk = keys[chunk_start : chunk_start + _CHUNK_SIZE].copy()
            positions = []
            candidate_hashes = []
            for key_size in self._key_sizes:
                hashes = _hash_keys(chunk & _KEY_MASKS[key_size])
                positions.append(
                    np.flatnonzero(self._sieve.take(hashes >> self._shift))
                )
                candidate_hashes.append(hashes[positions[-1]])
            if positions:
                order = np.concatenate(candidate_hashes).argsort()
                yield chunk_start + np.concatenate(positions)[order], np.concatenate(
                    candidate_hashes
                )[order]

    def _close_group(
        self,
        symbols: np.ndarray,
        item: np.ndarray,
        piece: np.ndarray,
        item_start: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the hits whose piece group matches with fewer edits than it has pieces.

        By the pigeonhole principle, an item within its edit limit has at least one such group.
        """
        n_pieces = self._pieces[item]
        n_groups = -(-n_pieces // _PIECES_PER_GROUP)
        group = ((piece + 1) * n_groups - 1) // n_pieces
        start_piece = group * n_pieces // n_groups
        stop_piece = (group + 1) * n_pieces // n_groups
        offset = self._cut(item, start_piece)
        max_edits = stop_piece - start_piece - 1
        length = np.minimum(self._cut(item, stop_piece) - offset, WORD_BITS)
        group_starts, inverse = np.unique(
            self._origins[item] + offset, return_inverse=True
        )
        symbol_masks = np.zeros(256 * len(group_starts), np.uint64)
        table_offsets = 256 * np.arange(len(group_starts))
        for position in range(length.max()):
            symbol_masks[
                table_offsets + self._symbols.take(group_starts + position, mode="clip")
            ] |= np.uint64(1 << position)
        n_bits = length.astype(np.uint64)
        table_offset = table_offsets[inverse]
        window_start = item_start + offset - max_edits
        length_mask = ~np.uint64(0) >> (WORD_BITS - n_bits)
        steps = range((length + 2 * max_edits).max())
        match_masks = (
            symbol_masks[table_offset + symbols.take(window_start + step, mode="clip")]
            & length_mask
            for step in steps
        )
        return (
            reduce(np.minimum, iter_edit_distances(match_masks, n_bits, anywhere=True))
            <= max_edits
        )

    def _located(self, piece_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map global piece ids to the item, and to the piece index, start and stop within that item."""
        item = np.searchsorted(self._firsts, piece_ids, "right") - 1
        piece = piece_ids - self._firsts[item]
        return item, piece, self._cut(item, piece), self._cut(item, piece + 1)

    def _cut(self, item: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return piece * self._lengths[item] // self._pieces[item]


def _encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte, with the high bit set for non-ASCII, and pad the end for the last keys."""
    symbols = np.zeros(len(text) + _KEY_SYMBOLS, np.uint8)
    for chunk_start in range(0, len(text), _CHUNK_SIZE):
        code_points = np.frombuffer(
            text[chunk_start : chunk_start + _CHUNK_SIZE].encode("utf-32-le"), np.uint32
        )
        symbols[chunk_start : chunk_start + len(code_points)] = (
            code_points.astype(np.uint8) | (code_points > 127).view(np.uint8) << 7
        )
    return symbols


def _keys(symbols: np.ndarray) -> np.ndarray:
    """Return a sliding-window view whose element ``i`` packs the eight symbols starting at ``i``."""
    return np.ndarray(len(symbols) - _KEY_SYMBOLS, "<u8", symbols, strides=(1,))


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
