"""Word shingling: per-document shingle sets, compact signatures and exact pairwise overlap."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.llm import batches, count_tree, tasks

_SKETCH_CELLS = 1 << 22
_STRIP_CELLS = 1 << 12
_HASH_BITS = 57
_MAX_SHINGLE_LENGTH = (1 << 63 - _HASH_BITS) - 1
# The odd integer closest to 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_signatures(df: DataFrame, ngram: int, threshold: Fraction) -> DataFrame:
    """Compute a shingle set signature for each (``key``, ``text``) row.

    Returns ``key``, ``size``, ``digest``, ``point``, ``parity`` and ``routes``.

    ``routes`` is used for prefix filtering. It holds the set's first shingles in a global order,
    enough that any two sets meeting the threshold must share one (Chaudhuri et al., 2006). Any
    order is correct, but putting rare shingles first yields fewer candidate pairs, so shingles are
    sorted by corpus frequency, then by descending length.
    """
    sketch = df.sparkSession.sparkContext.broadcast(_build_frequency_sketch(df, ngram))

    def compute_partition_signatures(partition: tasks.Batches) -> tasks.Batches:
        for batch in batches.split_batches(partition, "text"):
            shingles, offsets = _build_shingle_sets(batch["text"], ngram)
            sizes, frequencies = (
                np.diff(offsets),
                sketch.value[shingles % _SKETCH_CELLS],
            )
            max_unmatched = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            spans = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
            prefixes = [
                shingles[span][frequencies[span].argsort(kind="stable")[: limit + 1]]
                for span, limit in zip(spans, max_unmatched.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[span]) for span in spans
                    ],
                    "point": _matrix_to_binary(
                        count_tree.compute_count_vectors(shingles, offsets)
                    ),
                    "parity": _matrix_to_binary(
                        count_tree.compute_count_parities(shingles, offsets)
                    ),
                    "routes": batches.to_list_array(
                        np.concatenate(prefixes),
                        batches.lengths_to_offsets(
                            np.minimum(sizes, max_unmatched + 1)
                        ),
                    ),
                }
            )

    key_type = df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, size long, digest binary, point binary, parity binary, routes array<long>"
    return tasks.map_batches(df, compute_partition_signatures, schema)


def compute_overlap(left: Column, right: Column, ngram: int) -> Column:
    """Compute the exact ``intersection`` and ``union`` sizes of two texts' unhashed shingle sets."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(min(ngram, len(words))))))

    def compute_sizes(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sizes = []
        for text_pair in zip(left_texts, right_texts):
            left_set, right_set = (extract_shingles(text.as_py()) for text in text_pair)
            num_shared = len(left_set & right_set)
            sizes.append(
                {
                    "intersection": num_shared,
                    "union": len(left_set) + len(right_set) - num_shared,
                }
            )
        return pa.array(sizes)

    overlap_udf = tasks.make_arrow_udf(compute_sizes, "intersection long, union long")
    return overlap_udf(left.cast("binary"), right.cast("binary"))


def _matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return batches.to_binary_array(matrix, matrix.shape[1] * np.arange(len(matrix) + 1))


def _build_shingle_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text's distinct shingles as integers, sorted by descending length, then hash."""
    words, word_indices, offsets = batches.split_words(texts)
    word_counts = np.diff(offsets)
    # Pad each text so that one with fewer than ngram words yields a single shingle, distinct from
    # any full-length shingle.
    positions = np.arange(len(word_indices)) + (
        ngram - 1
    ) * batches.list_parent_indices(offsets)
    padded_size = len(word_indices) + (ngram - 1) * len(word_counts)
    word_hashes = np.zeros(padded_size, np.uint64)
    word_bytes = np.zeros(padded_size, np.int32)
    word_hashes[positions] = batches.hash_words(words)[word_indices]
    word_bytes[positions] = pc.binary_length(words).to_numpy()[word_indices]

    hashes = np.zeros(padded_size - ngram + 1, np.uint64)
    shingle_bytes = np.zeros(padded_size - ngram + 1, np.int32)
    for shift in range(ngram):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        shingle_bytes += word_bytes[shift : shift + len(hashes)]
    length_rank = np.maximum(_MAX_SHINGLE_LENGTH - shingle_bytes, 0).astype(np.int64)
    shingles = length_rank << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)

    starts = offsets[:-1] + (ngram - 1) * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - ngram + 1, word_counts > 0)
    shingles = np.concatenate(
        [
            np.sort(shingles[start : start + n])
            for start, n in zip(starts, shingle_counts)
        ]
    )
    offsets = batches.lengths_to_offsets(shingle_counts)
    is_first_occurrence = np.diff(shingles, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        batches.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _build_frequency_sketch(df: DataFrame, ngram: int) -> np.ndarray:
    """Build a fixed-size sketch of approximate document frequencies, indexed by shingle hash.

    Each document's shingles are counted in hash buckets (cells), and the per-task counts are merged
    by contiguous block of cells (strip). To correct for hash collisions, each cell stores the
    log-scaled excess of its count over the median of its strip.
    """

    def count_shingles(partition: tasks.Batches) -> tasks.Batches:
        counts = np.zeros(_SKETCH_CELLS, np.uint32)
        for batch in batches.split_batches(partition, "text"):
            np.add.at(
                counts,
                _build_shingle_sets(batch["text"], ngram)[0] % _SKETCH_CELLS,
                np.uint32(1),
            )
        is_nonzero = counts.reshape(-1, _STRIP_CELLS) > 0
        offsets = batches.lengths_to_offsets(is_nonzero.sum(axis=1))
        cell_indices = np.broadcast_to(
            np.arange(_STRIP_CELLS, dtype=np.uint16), is_nonzero.shape
        )
        yield pa.record_batch(
            {
                "strip": np.arange(len(is_nonzero)),
                "places": batches.to_binary_array(cell_indices[is_nonzero], offsets),
                "counts": batches.to_binary_array(counts[is_nonzero.ravel()], offsets),
            }
        ).filter(np.diff(offsets) > 0)

    def merge_counts(partial_counts: tasks.Batches) -> tasks.Batches:
        totals = defaultdict(lambda: np.zeros(_STRIP_CELLS, np.int64))
        for batch in partial_counts:
            for row in zip(*batch.columns):
                strip, cell_indices, counts = (field.as_py() for field in row)
                totals[strip][np.frombuffer(cell_indices, np.uint16)] += np.frombuffer(
                    counts, np.uint32
                )
        for strip, total in totals.items():
            log_counts = 4 * np.log2(np.maximum(total - np.median(total), 1))
            yield pa.record_batch(
                {"strip": [strip], "levels": [log_counts.astype(np.uint8).tobytes()]}
            )

    strips = (
        df.select("text")
        .transform(
            tasks.map_batches,
            count_shingles,
            "strip long, places binary, counts binary",
        )
        .repartition("strip")
        .transform(tasks.map_batches, merge_counts, "strip long, levels binary")
        .collect()
    )
    sketch = np.zeros(_SKETCH_CELLS, np.uint8)
    for strip, log_counts in strips:
        sketch.reshape(-1, _STRIP_CELLS)[strip] = np.frombuffer(log_counts, np.uint8)
    return sketch
