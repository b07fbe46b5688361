"""Document fingerprinting using content-defined chunking.

A rolling gear hash derives chunk boundaries from the content, so an insertion or deletion changes
only nearby chunks. Chunking is normalised as in FastCDC (Xia et al., 2016): the boundary condition
is stricter before the target size and looser after it, which keeps chunks close to that size.

A fingerprint is the sorted set of a text's chunks. Each chunk is encoded as a long: a 48-bit digest
followed by a 16-bit length in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    transform,
    try_divide,
)

from hydrospark.llm import batches, tasks

CHUNK_BYTES = 32

_LENGTH_MASK = 0xFFFF
_DIGEST_MASK = 0xFFFF_FFFF_FFFF_0000
# A 16-bit gear hash depends only on the last 16 bytes. No cut point is chosen earlier in a chunk,
# so concatenated texts can be hashed together without affecting each other's chunk boundaries.
_WINDOW_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Preserves all rows and requires no shuffle."""
    return docs.withColumn("fingerprint", fingerprint(col(text_col), chunk_bytes))


def fingerprint(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Compute a text's chunk set. Equal texts give equal sets; null or empty gives an empty set.

    ``chunk_bytes`` is the target chunk size, a power of two from 32 to 4096. Chunks range from half
    to eight times that size, except that the last chunk of a text may be shorter.
    """
    if chunk_bytes not in [1 << bits for bits in range(5, 13)]:
        raise ValueError("chunk_bytes must be a power of two from 32 to 4096")
    return tasks.make_sliced_udf(
        lambda texts: _compute_chunk_sets(texts, chunk_bytes), "array<long>"
    )(text)


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of bytes in the ``query`` fingerprint whose chunks are in ``reference``.

    Returns 1 if both fingerprints are empty, and 0 if only one is.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return coalesce(ratio, (query == reference).cast("double"))


def format_fingerprint(chunks: Column) -> Column:
    """Format a fingerprint as ``cdc:`` followed by 16 hexadecimal digits per chunk."""
    hex_chunks = transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return concat(lit("cdc:"), array_join(hex_chunks, ""))


def _sum_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def _compute_chunk_sets(texts: pa.Array, chunk_bytes: int) -> pa.ListArray:
    data, offsets = batches.byte_view(batches.fill_null_strings(texts))
    hashes = _compute_gear_hashes(data)
    raw_bytes = data.tobytes()
    threshold = (1 << _WINDOW_BYTES) // chunk_bytes
    strict_matches = (hashes < threshold // 2).tobytes()
    loose_matches = (hashes < threshold * 2).tobytes()

    def iter_chunks(start: int, end: int) -> Iterator[int]:
        while start < end:
            max_end = min(end, start + 8 * chunk_bytes)
            chunk_end = (
                strict_matches.find(
                    1, start + chunk_bytes // 2 - 1, min(max_end, start + chunk_bytes)
                )
                + 1
                or loose_matches.find(1, start + chunk_bytes, max_end) + 1
                or max_end
            )
            yield xxhash.xxh3_64_intdigest(
                raw_bytes[start:chunk_end]
            ) & _DIGEST_MASK | chunk_end - start
            start = chunk_end

    chunk_sets = [
        np.sort(np.fromiter(set(iter_chunks(start, end)), np.uint64).view(np.int64))
        for start, end in pairwise(offsets.tolist())
    ]
    return batches.to_list_array(
        np.concatenate(chunk_sets),
        batches.lengths_to_offsets([len(s) for s in chunk_sets]),
    )


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
