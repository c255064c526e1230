"""Words and shingles of whole Arrow text columns as 64-bit hashes, in a few NumPy passes per batch.

White space and word characters are told apart byte by byte, which is exact in
UTF-8: every byte of a non-ASCII character is 0x80 or more. Equal words have
equal hashes in every task, whatever batch they come in; different words have
different hashes but for a chance of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2_000_000

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: All that is neither an ASCII letter or digit nor part of a non-ASCII character.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def weights(n: int, seed: int = 0) -> np.ndarray:
    """The first ``n`` of an endless row of odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


BYTE_VALUES = weights(256, seed=1)


@dataclass
class Words:
    """The words of some texts in order; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and ends; a null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Lower-case A-Z and hash every longest run of bytes that are not separators."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    word_bounds = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(data, starts, ends, word_bounds, np.zeros(0, dtype=np.uint64))
    lengths = ends - starts
    spelled = data[inside]
    heads = np.cumsum(lengths) - lengths
    place = np.arange(len(spelled)) - np.repeat(heads, lengths)
    values = BYTE_VALUES[spelled] * weights(int(lengths.max()))[place]
    return Words(data, starts, ends, word_bounds, mix(np.add.reduceat(values, heads)))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, weight in enumerate(weights(length, seed=2)):
        total += words[k : k + n] * weight
    return mix(total)


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a text of fewer words than ``length`` has them all as its one shingle."""
    runs = hash_runs(words.hashes, length)
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - begin >= length:
            yield distinct(runs[begin : end - length + 1])
        else:
            yield hash_runs(words.hashes[begin:end], end - begin) if end > begin else runs[:0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text each, or of one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def hashed_grams(texts: pa.Array, length: int, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``length`` bytes as sorted numbers below ``size``; shorter texts have none."""
    data, bounds = utf8(texts)
    n = max(0, len(data) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k, weight in enumerate(weights(length, seed=4)):
        total += BYTE_VALUES[data[k : k + n]] * weight
    numbers = ((mix(total) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int32)
    return [distinct(numbers[begin : max(begin, end - length + 1)]) for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])] if len(numbers) else numbers
