"""Vectorized word and n-gram hashing for text batches. Words are split on ASCII whitespace."""

from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


class HashedWords(NamedTuple):
    """The 64-bit hash and source text index of each word in a batch, in input order."""

    hashes: np.ndarray
    owners: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each ``width``-word n-gram within one text."""
        window_count = max(len(self.hashes) - width + 1, 0)
        window_hashes = np.zeros(window_count, np.uint64)
        for offset in range(width):
            window_hashes = (
                window_hashes * HASH_STRIDE
                + self.hashes[offset : offset + window_count]
            )
        starts = np.flatnonzero(self.owners[:window_count] == self.owners[width - 1 :])
        return starts, mix64(window_hashes[starts])


def hash_words(texts: list[bytes]) -> HashedWords:
    """Hash every word of the texts, eight bytes at a time."""
    buffer = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    word_indexes, block_indexes = expand_run_lengths((ends - starts + 7) // 8)
    block_offsets = starts[word_indexes] + 8 * block_indexes
    uint64_view = np.ndarray(len(data) - 7, "<u8", buffer, strides=(1,))
    excess_bits = (8 * np.maximum(block_offsets + 8 - ends[word_indexes], 0)).astype(
        np.uint64
    )
    block_hashes = mix64(
        mix64(uint64_view[block_offsets] << excess_bits)
        + block_indexes.astype(np.uint64)
    )
    hash_sums = np.add.reduceat(block_hashes, np.flatnonzero(block_indexes == 0))

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    text_indexes = np.repeat(np.arange(len(texts)), word_counts)
    return HashedWords(
        mix64(hash_sums + (ends - starts).astype(np.uint64)), text_indexes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to decorrelate unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and offset within that run."""
    run_indexes = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indexes,
        np.arange(len(run_indexes)) - (np.cumsum(lengths) - lengths)[run_indexes],
    )
