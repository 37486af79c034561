"""Tokenize batches of text and hash words and n-grams directly on the byte buffer, without allocating strings."""

import numpy as np
import pyarrow as pa

from tapewick.llm.arrays import from_binary_array, concat_ranges

# SplitMix64 constants: the increment and the two multipliers of the output function.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers."""
    return mix64(first.view(np.uint64) * _GOLDEN + second.view(np.uint64))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values in O(log(width)) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        # The combined windows can overlap, so mix in the length to distinguish "a b c" from "a b b c".
        hashes = pair_hashes(hashes[:-step], hashes[step:] + np.uint64(current_width))
    return hashes


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to one of `n_buckets` equal-width buckets."""
    return ((hashes >> 32) * np.uint64(n_buckets)) >> 32


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    `starts` and `ends` are each word's byte offsets in `data`. `bounds` holds each text's offsets into those arrays.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = from_binary_array(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            return pair_hashes(
                mix64(
                    uint64_view[starts]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                ),
                remaining_bytes,
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + 8 * concat_ranges(1, n_extra_chunks),
                self.ends[word_indices],
            ),
        )
        return hashes

    def ngrams(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams that do not cross a text boundary, and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            rolling_hashes(word_hashes, width)[concat_ranges(self.bounds[:-1], counts)],
            counts,
        )
