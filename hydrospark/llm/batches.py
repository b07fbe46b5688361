"""Helpers for processing Arrow text batches within a task, a few megabytes at a time.

Variable-length lists are represented as flat values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of ``column`` each."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_size(batch[column], max_bytes)
        )


def slice_by_size(values: pa.Array, max_size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of a string or list array with about ``max_size`` bytes or elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def fill_null_strings(texts: pa.Array) -> pa.StringArray:
    """Cast to string and replace nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each flat value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_element_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each flat value's position within its parent list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    is_non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][is_non_empty])
    totals = np.zeros(len(is_non_empty), non_empty_sums.dtype)
    totals[is_non_empty] = non_empty_sums
    return totals


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_token_id_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return token IDs as int32 lists or, if ``packed``, as little-endian uint32 bytes."""
    if packed:
        return to_binary_array(ids.astype("<u4"), offsets)
    return to_list_array(ids.astype(np.int32), offsets)


def get_token_id_type(packed: bool) -> str:
    """Return the Spark type of the `to_token_id_array` output."""
    return "binary" if packed else "array<int>"


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split texts into words; return the vocabulary, each word's index in it and per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(fill_null_strings(texts)))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_non_empty)[offsets],
    )


def split_before_spaces(
    texts: pa.Array,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Like `split_words`, but lossless: split before each space or line feed that ends a word.

    Subword tokenizers never merge across these boundaries, so each distinct segment only needs to
    be encoded once.
    """
    data, offsets = byte_view(fill_null_strings(texts))
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    word_ends = np.flatnonzero(is_separator[1:] & (data[:-1] > ord(" "))) + 1
    may_follow_unicode_space = (data[word_ends - 1] > 0x7F) & np.isin(
        data[word_ends - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends[~may_follow_unicode_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    encoded = words.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
