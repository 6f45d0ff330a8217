"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen, 2003; Kärkkäinen, 2007).

Suffixes that start on the cover, about an eighth of the total, are ranked first. For any two suffixes, some offset less
than one period puts both on the cover. Two suffixes that match for a full period are therefore ordered by a single rank
lookup, however long their common prefix is. All other sorting compares one period of one bucket of suffixes at a time.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 73
# A perfect difference set: every remainder modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)
BUCKET_SUFFIXES = 2**16

_ON_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_STEPS_TO_COVER = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte string."""

    def __init__(self, text: bytes, bucket_suffixes: int = BUCKET_SUFFIXES):
        self._size = len(text)
        self._padded = text + bytes(PERIOD)
        self._bucket_suffixes = bucket_suffixes
        self._random = np.random.default_rng(0)
        self._ranks = np.zeros(self._size + 1, np.int32)
        self._rank_cover()

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort distinct start positions by the lexicographic order of their suffixes."""
        return np.concatenate(
            [
                starts[:0],
                *(self._break_ties(*bucket) for bucket in self._buckets(starts)),
            ]
        )

    def neighbours_share(self, sorted_starts: np.ndarray, length: int) -> np.ndarray:
        """Check whether each pair of adjacent sorted suffixes shares a prefix of ``length`` bytes.

        Every suffix must be at least ``length`` bytes long.
        """
        shares_prefix = np.zeros(max(len(sorted_starts) - 1, 0), bool)
        for batch_start in range(0, len(shares_prefix), self._bucket_suffixes):
            pairs = np.arange(
                batch_start,
                min(batch_start + self._bucket_suffixes, len(shares_prefix)),
            )
            offset = 0
            while offset < length and len(pairs):
                width = min(max(offset, 16), PERIOD, length - offset)
                view = self._view(f"S{width}")
                pairs = pairs[
                    view[sorted_starts[pairs] + offset]
                    == view[sorted_starts[pairs + 1] + offset]
                ]
                offset += width
            shares_prefix[pairs] = True
        return shares_prefix

    def _view(self, dtype: str) -> np.ndarray:
        """Return a zero-copy view with one ``dtype`` value starting at each byte offset."""
        return np.ndarray(
            len(self._padded) - np.dtype(dtype).itemsize + 1,
            dtype,
            self._padded,
            strides=(1,),
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up the ranks of cover positions. Ranks past the end are negative, so shorter suffixes sort first."""
        ranks = self._ranks[np.minimum(positions, self._size)]
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _buckets(
        self, starts: np.ndarray, depth: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Partition suffixes that share their first ``depth`` bytes into ordered buckets.

        Yields each bucket's suffixes sorted by their first period, with a mask marking the start of each run of ties.
        """
        if not len(starts):
            return
        if depth >= PERIOD:
            yield starts, np.arange(len(starts)) == 0
        elif len(starts) <= self._bucket_suffixes:
            prefixes = self._view(f"S{PERIOD}")[starts]
            order = prefixes.argsort()
            yield starts[order], _find_run_starts(prefixes[order])
        else:
            keys = self._view(">u8")[starts + min(depth, PERIOD - 8)].astype(np.uint64)
            splitters = np.unique(
                self._random.choice(
                    keys, min(4 * len(starts) // self._bucket_suffixes, 2**14)
                )
            )
            # Odd buckets hold the keys that equal a splitter, so they recurse on the next eight bytes.
            splitter_indices = np.searchsorted(splitters, keys)
            bucket_ids = (
                2 * splitter_indices
                + (splitters[np.minimum(splitter_indices, len(splitters) - 1)] == keys)
            ).astype(np.uint16)
            buckets = np.split(
                starts[bucket_ids.argsort(kind="stable")],
                np.bincount(bucket_ids).cumsum(),
            )
            for bucket_id, bucket in enumerate(buckets):
                yield from self._buckets(bucket, depth + 8 * (bucket_id % 2))

    def _rank_cover(self) -> None:
        """Rank the suffixes on the cover by their first period, then break ties by prefix doubling."""
        cover_positions = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        buckets = list(self._buckets(cover_positions[cover_positions < self._size]))
        if not buckets:
            return
        sorted_starts, is_run_start = (np.concatenate(parts) for parts in zip(*buckets))
        indices = np.arange(len(sorted_starts))
        prefix_length = PERIOD
        while len(indices):
            self._ranks[sorted_starts[indices]] = np.maximum.accumulate(
                np.where(is_run_start, indices, 0)
            )
            indices = indices[_find_ties(is_run_start)]
            tied_starts = sorted_starts[indices]
            keys = (self._rank(tied_starts) << 32) + self._rank(
                tied_starts + prefix_length
            )
            order = keys.argsort()
            sorted_starts[indices], is_run_start, prefix_length = (
                tied_starts[order],
                _find_run_starts(keys[order]),
                2 * prefix_length,
            )

    def _break_ties(
        self, sorted_starts: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all ties in a bucket at once, comparing each suffix to its pivot where both are on the cover."""
        indices = np.arange(len(sorted_starts))
        while (is_tied := _find_ties(is_run_start)).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            tied_starts = sorted_starts[indices]
            run_offsets = np.flatnonzero(is_run_start)
            run_lengths = np.diff(run_offsets, append=len(tied_starts))
            pivots = np.repeat(
                tied_starts[run_offsets + self._random.integers(run_lengths)],
                run_lengths,
            )
            steps = _STEPS_TO_COVER[tied_starts % PERIOD, pivots % PERIOD]
            keys = 3 * is_run_start.cumsum() + np.sign(
                self._rank(tied_starts + steps) - self._rank(pivots + steps)
            )
            order = keys.argsort()
            sorted_starts[indices], is_run_start = tied_starts[order], _find_run_starts(
                keys[order]
            )
        return sorted_starts


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return is_run_start


def _find_ties(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking the elements of runs longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))
