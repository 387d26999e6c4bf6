"""Probability Jaccard similarity and ProbMinHash signatures for weighted shingle sets.

For weights x and y, the similarity is the sum over shared shingles i of
``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). If no shingle repeats, this
reduces to the standard Jaccard index. It is exactly the probability that two signatures collide at
a given position.
"""

from collections.abc import Iterable

import numpy as np

from tillwork.llm.chunks import decoded
from tillwork.llm.words import HASH_STRIDE, mix64, hash_words, expand_run_lengths

_SHINGLE_BITS = np.uint64(52)
_POSITION_BITS = np.uint64(24)
_MAX_BURST_LENGTH = 64
_PADDING_WORD = b" \xff"


class WeightedSets:
    """Non-empty sets stored in flat arrays, each sorted ascending, with weights of at least 1."""

    def __init__(self, elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        self.elements = elements
        self.weights = weights
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.totals = np.add.reduceat(weights, self.starts)

    def signatures(self, length: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``length`` elements per set (Ertl, 2020, variant 1a).

        Each element seeds a Poisson process with its weight as the rate. Each arrival is assigned
        a random signature position, which keeps the element that arrives first. An element stops
        once its arrival time exceeds the current minimum at every position of its set, so the cost
        is about ``n + length * log(length)``.
        """
        min_times = np.full(len(self.sizes) * length, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        elements = self.elements
        weights = self.weights
        set_ids = expand_run_lengths(self.sizes)[0]
        last_times, n_draws = np.zeros(len(elements)), 0
        while len(elements):
            burst_length = min(1 + n_draws // 4, _MAX_BURST_LENGTH)
            counters = np.arange(
                n_draws + 1, n_draws + burst_length + 1, dtype=np.uint64
            )
            bits = mix64(elements + HASH_STRIDE * counters[:, None])
            uniform = ((bits >> _POSITION_BITS) + 0.5) / 2.0 ** (64 - _POSITION_BITS)
            arrival_times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
            positions = (
                (bits & (2**_POSITION_BITS - 1)) * np.uint64(length)
            ) >> _POSITION_BITS
            flat_idx = set_ids * length + positions.astype(np.int64)

            np.minimum.at(min_times, flat_idx.ravel(), arrival_times.ravel())
            is_min = arrival_times == min_times[flat_idx]
            signatures[flat_idx[is_min]] = np.broadcast_to(elements, is_min.shape)[
                is_min
            ]

            is_active = (
                arrival_times[-1] < min_times.reshape(-1, length).max(axis=1)[set_ids]
            )
            elements = elements[is_active]
            weights = weights[is_active]
            set_ids = set_ids[is_active]
            last_times = arrival_times[-1][is_active]
            n_draws = n_draws + burst_length
        return signatures.reshape(-1, length)

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact probability Jaccard similarity of set ``query`` to each candidate."""
        candidate_idx, x, y = self._shared(query, candidates)
        # After sorting by x / y, the max term uses y for earlier shingles and x for the rest.
        order = np.lexsort((x / y, candidate_idx))
        x, y = x[order], y[order]
        group_starts = np.searchsorted(candidate_idx, candidate_idx)
        prefix_x = np.cumsum(x) - x
        prefix_y = np.cumsum(y) - y
        unshared_y = self.totals[candidates] - np.bincount(
            candidate_idx, y, len(candidates)
        )
        sum_x = self.totals[query] - (prefix_x - prefix_x[group_starts])
        sum_y = unshared_y[candidate_idx] + (prefix_y - prefix_y[group_starts])
        return np.bincount(candidate_idx, 1 / (sum_x / x + sum_y / y), len(candidates))

    def needs(self, threshold: float) -> np.ndarray:
        """Return each set's share of the minimum overlap required to reach ``threshold``.

        Two sets can match only if their intersection size is at least the sum of their shares.
        Signatures differ at a position whenever an unshared element arrives first. With s shared
        elements, u unshared elements and a total weight e in excess of 1 per element, the
        similarity is therefore at most ``(s + e) / (s + e + u)``.
        """
        excess = self.totals - self.sizes
        return (threshold * self.sizes - (1 - threshold) * excess) / (1 + threshold)

    def common_counts(self) -> np.ndarray:
        """Count the elements of each set that also occur in another set."""
        _, inverse, counts = np.unique(
            self.elements, return_inverse=True, return_counts=True
        )
        return np.add.reduceat(counts[inverse] > 1, self.starts)

    def _shared(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``candidates`` and the weight in both sets for each shared element."""
        query_slice = slice(self.starts[query], self.starts[query] + self.sizes[query])
        candidate_idx, offsets = expand_run_lengths(self.sizes[candidates])
        candidate_pos = self.starts[candidates][candidate_idx] + offsets
        query_pos = query_slice.start + np.searchsorted(
            self.elements[query_slice][:-1], self.elements[candidate_pos]
        )
        is_shared = self.elements[query_pos] == self.elements[candidate_pos]
        return (
            candidate_idx[is_shared],
            self.weights[query_pos[is_shared]],
            self.weights[candidate_pos[is_shared]],
        )


def weighted_shingles(chunks: Iterable[list[bytes]], width: int) -> WeightedSets:
    """Build each text's set of lowercased word shingles, weighted 1 + ln n for n occurrences.

    Log scaling prevents one heavily repeated line from dominating the similarity. A text with
    fewer than ``width`` words is padded to a single shingle.
    """
    parts = []
    for texts in chunks:
        lowercased = [decoded(text).lower().encode() for text in texts]
        padded = [
            text + _PADDING_WORD * (width - len(text.split(None, width)))
            for text in lowercased
        ]
        words = hash_words(padded)
        starts, hashes = words.windows(width)
        # Pack the text index into the high bits so a single sort counts the shingles of all texts.
        mask = 2**_SHINGLE_BITS - 1
        packed_keys = (words.owners[starts].astype(np.uint64) << _SHINGLE_BITS) | (
            hashes & mask
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        sizes = np.bincount((packed_keys >> _SHINGLE_BITS).astype(np.int64))
        parts.append((packed_keys & mask, 1 + np.log(counts), sizes))
    return WeightedSets(*map(np.concatenate, zip(*parts)))
