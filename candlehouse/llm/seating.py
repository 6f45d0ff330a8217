"""Gibbs sampling step for the Pitman-Yor Chinese restaurant process (Teh, 2006), vectorised over dishes.

Predictions depend on a seating arrangement only through each dish's table count. With the seat assignments marginalised
out, the count's conditional distribution is proportional to a generalised Stirling number times the weight of opening
that many tables (Buntine and Hutter, 2010). Counts are sampled from that distribution by enumeration for dishes with
few customers, and by rejection sampling otherwise.
"""

import numpy as np

from candlehouse.llm import stirling

MAX_TABULATED_CUSTOMERS = 1024

_MAX_BATCH_CELLS = 2**18
_DISH_BATCH_SIZE = 256
_PROPOSALS = 4


class TableCountSampler:
    """Samples table counts for restaurants with the given discount."""

    def __init__(self, discount: float):
        self._discount = discount
        self._log_stirling: np.ndarray | None = None

    def draw(
        self,
        customers: np.ndarray,
        opening_weight: np.ndarray,
        parent: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Resample each dish's table count, conditioned on the rest of its restaurant.

        ``opening_weight`` is the strength plus the discount times the other dishes' table count, and ``parent`` is the
        dish's probability under the parent distribution. Each dish is sampled independently from its entry in ``seeds``.
        """
        # Build the lookup table lazily in the task, which is faster than sending it from the driver.
        if self._log_stirling is None:
            self._log_stirling = stirling.log_stirling_table(
                self._discount, MAX_TABULATED_CUSTOMERS
            )
        tables = np.minimum(customers, 1)
        multi_customer = np.flatnonzero(customers > 1)
        for width in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
            size_bucket = multi_customer[
                (customers[multi_customer] > width // 2)
                & (customers[multi_customer] <= width)
            ]
            for start in range(0, len(size_bucket), _MAX_BATCH_CELLS // width):
                batch = size_bucket[start : start + _MAX_BATCH_CELLS // width]
                new_table_weights = (
                    opening_weight[batch, None] + self._discount * np.arange(width)
                ) * parent[batch, None]
                log_weights = self._log_stirling[
                    customers[batch], 1 : width + 1
                ] + np.log(new_table_weights).cumsum(axis=1)
                tables[batch] = 1 + _sample_categorical(
                    log_weights, _sample_uniform(seeds[batch], 0)
                )
        large_dishes = multi_customer[
            customers[multi_customer] > MAX_TABULATED_CUSTOMERS
        ]
        large_dishes = large_dishes[customers[large_dishes].argsort()]
        for batch in (
            large_dishes[start : start + _DISH_BATCH_SIZE]
            for start in range(0, len(large_dishes), _DISH_BATCH_SIZE)
        ):
            tables[batch] = _RejectionSampler(
                self._discount, customers[batch], opening_weight[batch], parent[batch]
            ).draw(seeds[batch])
        return tables


class _RejectionSampler:
    """Rejection sampler with a piecewise-constant envelope whose bins widen away from the mode.

    The distribution is unimodal, so each bin is bounded by the weight at its edge nearest the mode.
    """

    def __init__(
        self,
        discount: float,
        customers: np.ndarray,
        opening_weight: np.ndarray,
        parent: np.ndarray,
    ):
        self.discount = discount
        self.customers = customers
        self.opening = opening_weight
        self.parent = parent

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        modes = self._peaks()
        pending = np.arange(len(seeds))
        distances = 4 ** np.arange(int(self.customers.max()).bit_length() // 2 + 1)
        bin_starts = np.concatenate([-distances[::-1], [0], distances])
        bin_widths = np.maximum(3 * np.abs(bin_starts), 1)
        log_envelope = self._log_weights(pending, modes[:, None] + bin_starts)
        tables, attempt = np.zeros_like(modes), 0
        while len(pending):
            dishes = np.repeat(pending, _PROPOSALS)
            counters = 3 * (attempt + np.tile(np.arange(_PROPOSALS), len(pending)))
            u_bin, u_offset, u_accept = (
                _sample_uniform(seeds[dishes], counters + i) for i in range(3)
            )
            bins = _sample_categorical(log_envelope[dishes] + np.log(bin_widths), u_bin)
            proposals = (
                modes[dishes]
                + bin_starts[bins]
                + np.sign(bin_starts[bins])
                * (u_offset * bin_widths[bins]).astype(np.int64)
            )
            is_accepted = (
                np.log(u_accept)
                < self._log_weights(dishes, proposals[:, None])[:, 0]
                - log_envelope[dishes, bins]
            )
            accepted_dishes, first_accepted = np.unique(
                dishes[is_accepted], return_index=True
            )
            tables[accepted_dishes] = proposals[is_accepted][first_accepted]
            pending = np.flatnonzero(tables == 0)
            attempt = attempt + _PROPOSALS
        return tables

    def _peaks(self) -> np.ndarray:
        low = np.ones_like(self.customers)
        high = self.customers.copy()
        while len(dishes := np.flatnonzero(low < high)):
            # For very large counts, adjacent weights differ by less than the rounding error, so space the probes apart.
            middle = (low + high)[dishes] // 2
            gap = (high - low)[dishes] // 64
            left, right = middle - gap, middle + gap + 1
            is_increasing = np.less(
                *self._log_weights(dishes, np.stack([left, right], axis=1)).T
            )
            low[dishes[is_increasing]], high[dishes[~is_increasing]] = (
                left[is_increasing] + 1,
                right[~is_increasing] - 1,
            )
        return low

    def _log_weights(self, dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return unnormalised log probabilities for ``tables``, which has one row of table counts per dish."""
        in_support = (tables >= 1) & (tables <= self.customers[dishes, None])
        indices = dishes[np.nonzero(in_support)[0]]
        counts = tables[in_support]
        log_weights = np.full(tables.shape, -np.inf)
        log_opening_weights = stirling.log_rising_factorial(
            self.opening[indices], self.discount, counts
        ) + counts * np.log(self.parent[indices])
        log_weights[in_support] = (
            stirling.log_scaled_stirling(self.discount, self.customers[indices], counts)
            + log_opening_weights
        )
        if np.isnan(log_weights).any():
            raise FloatingPointError(
                f"the weight of a seating is out of reach with the discount {self.discount}"
            )
        return log_weights


def mix_seeds(seeds: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Derive new seeds from ``seeds`` and ``salt`` using SplitMix64."""
    bits = (
        seeds.astype(np.uint64)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _sample_uniform(seeds: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    return ((mix_seeds(seeds, counter) >> 12) + 0.5) / 2**52


def _sample_categorical(log_weights: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Sample one column index per row, with probability proportional to ``exp(log_weights)``."""
    cumulative_weights = np.exp(
        log_weights - log_weights.max(axis=1, keepdims=True)
    ).cumsum(axis=1)
    return (cumulative_weights < uniform[:, None] * cumulative_weights[:, -1:]).sum(
        axis=1
    )
