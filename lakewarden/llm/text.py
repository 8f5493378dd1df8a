"""Convert text columns to flat numpy arrays of code points or word hashes.

Each flat array is paired with ``bounds``, an array of offsets: text ``i`` spans ``bounds[i]`` up to
``bounds[i + 1]``. All functions expect valid UTF-8 without nulls.
"""

import re
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: the usual odd multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays use tens of bytes per character, so longer texts are processed in chunks.
PASSAGE_CHARS = 2**18
SEPARATORS = " \t\n"

Items = TypeVar("Items")


class CharMap:
    """A lazily populated lookup table for a character-to-integer function."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._table = None

    def __call__(self, points: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(sys.maxunicode + 1, -1, np.int32)
        values = self._table.take(points)
        if values.min(initial=0) < 0:
            for point in np.unique(points[values < 0]).tolist():
                self._table[point] = self._function(chr(point))
            values = self._table.take(points)
        return values


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive segments to their bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((*values.shape[:-1], len(non_empty)), dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], axis=-1, dtype=dtype
    )
    return sums


def iter_text_chunks(
    texts: list[str], separators: str = SEPARATORS
) -> Iterator[tuple[slice, list[str]]]:
    """Split long texts into chunks, yielding a slice into ``texts`` and one chunk per text in it.

    Texts are split between the end of a word and one of the ``separators``, so words stay intact.
    Each text's chunks are yielded in order.
    """
    word_end = re.compile(rf"(?<=\S)[{separators}]") if separators else None
    first_index, chunks = 0, []
    for index, text in enumerate(texts):
        start = 0
        while word_end and (boundary := word_end.search(text, start + PASSAGE_CHARS)):
            yield slice(first_index, index + 1), [
                *chunks,
                text[start : boundary.start()],
            ]
            first_index = index
            chunks = []
            start = boundary.start()
        chunks.append(text[start:])
    yield slice(first_index, len(texts)), chunks


def map_text_chunks(
    kernel: Callable[[list[str]], tuple[Items, np.ndarray]],
    texts: list[str],
    separators: str = SEPARATORS,
) -> tuple[list[Items], np.ndarray]:
    """Apply a kernel that returns a flat array and its bounds to each ``iter_text_chunks`` batch.

    Returns the consecutive parts of the flat array, and the bounds of the full texts within it.
    """
    parts, sizes = [], np.zeros(len(texts), np.int64)
    for text_slice, chunks in iter_text_chunks(texts, separators):
        items, bounds = kernel(chunks)
        parts.append(items)
        sizes[text_slice] += np.diff(bounds)
    return parts, sizes_to_bounds(sizes)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their bounds."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, sizes_to_bounds([len(text) for text in texts])


def flatten_bytes(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of all string or binary values, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """View a buffer as an Arrow binary array with the given bounds."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash of each word, and the bounds."""
    parts, bounds = map_text_chunks(_hash_words, texts.to_pylist())
    return np.concatenate(parts), bounds


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab = encoded.dictionary
    indices = encoded.indices.to_numpy()
    vocab_bytes = vocab.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
    )
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[indices]
    counts = segment_sums(
        is_word, sizes_to_bounds(pc.list_value_length(word_lists).to_numpy())
    )
    return hashes[indices[is_word]], sizes_to_bounds(counts)


def window_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the window of ``width`` words starting at each word, truncated at the end of its text.

    Also returns a mask of the full-width windows.
    """
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    hashes = words.copy()
    for offset in range(1, min(width, len(words))):
        extended_hashes = hashes[:-offset] * HASH_MULTIPLIER + words[offset:]
        np.copyto(hashes[:-offset], extended_hashes, where=remaining[:-offset] > offset)
    return hashes, remaining >= width
