"""Vectorized word splitting and hashing with NumPy, for operators that process Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_BLOCK_BYTES = 2 << 20
# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class WordBlock:
    """The words of consecutive non-null texts, split on ASCII whitespace.

    Word `i` is `vocabulary[ids[i]]`, belongs to text `owners[i]` and spans `starts[i]:ends[i]` in
    `data`. Text `t` starts at `text_starts[t]` and contains the words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, data: np.ndarray, text_starts: np.ndarray):
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_starts] = False

        self.data, self.text_starts = data, text_starts
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

        offsets = lengths_to_offsets(self.ends - self.starts)
        encoded = binary_array(data[in_word[1:-1]], offsets).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def spellings(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.ids
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self.ids)) + width <= self.bounds[self.owners + 1]
        )


def iter_word_blocks(texts: pa.Array) -> Iterator[WordBlock]:
    """Yield the words of `texts` in order, in blocks of a few megabytes of whole texts."""
    data, offsets = binary_buffers(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // _BLOCK_BYTES)) + 1
    for start, end in zip([0, *split_points], [*split_points, len(texts)]):
        block_offsets = offsets[start : end + 1]
        yield WordBlock(
            data[block_offsets[0] : block_offsets[-1]], block_offsets - block_offsets[0]
        )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` hashes at each position. The last `width - 1` are incomplete."""
    ngrams = hashes.copy()
    for shift in range(1, width):
        ngrams *= GOLDEN_RATIO_64
        ngrams ^= ngrams >> np.uint64(29)
        ngrams[:-shift] += hashes[shift:]
    return ngrams


def make_range_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the polynomial hash of each range `starts:ends` in O(1).

    Suitable for ranges of up to about a hundred words; much longer periodic ranges can collide.
    """
    powers, inverse_powers = (
        np.cumprod(
            np.full(
                len(hashes), pow(int(GOLDEN_RATIO_64), exponent, 1 << 64), np.uint64
            )
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.cumsum(np.pad(hashes * powers, (1, 0)))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of `width` values by repeatedly doubling the window."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of an Arrow string or binary array as NumPy arrays."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data or b"", np.uint8), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
