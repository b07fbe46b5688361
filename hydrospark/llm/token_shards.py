"""Binary shards of token ids with Elias-Fano encoded document boundaries.

Each shard contains a header, the encoded boundaries, the encoded document ids, and the concatenated
token ids of its documents, which can be memory-mapped. Sorting shards by file name orders them by
ascending document id. The ``_manifest`` Parquet table in the same folder is written last and
records each shard's global token offset.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, substring
from tokenizers import Tokenizer

from hydrospark.distributed.ranks import add_cumulative_counts
from hydrospark.llm import batches, elias_fano, storage, tasks
from hydrospark.llm.frames import materialize_parquet
from hydrospark.sources import files

SHARD_TOKENS = 1 << 24
MANIFEST_NAME = "_manifest"

_MAGIC = b"TOKENEF1"
# Magic bytes, first document id, then the byte sizes of one token id, the encoded boundaries and
# the encoded document ids.
_HEADER = struct.Struct("<8sqIII")
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 128
_DOCUMENTS_PER_READ = 512


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id`` and write the shards to a new folder.

    Returns the manifest, with the ``file``, ``n_docs``, ``n_tokens`` and ``start`` of each shard.
    Shards hold about ``shard_tokens`` tokens each, and documents never span shards.

    Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written,
    ordered by text, and null ids sort last. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    folder = storage.create_dir(spark, folder)

    def write_partition(sorted_batches: tasks.Batches) -> tasks.Batches:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode_slices(sorted_batches, definition.value, end_id, shard_tokens)
        for shard_index, parts in groupby(encoded, key=lambda part: part[0]):
            _, doc_ids, ids, lengths = zip(*parts)
            name = f"shard-{partition_id:07d}-{shard_index:05d}.bin"
            lengths = np.concatenate(lengths)
            with storage.create_file(folder, name) as out:
                out.write(
                    _serialize_index(
                        pa.concat_arrays(doc_ids), lengths, ids[0].itemsize
                    )
                )
                out.writelines(ids)
            row = {
                "value": partition_id << 20 | shard_index,
                "file": name,
                "n_docs": len(lengths),
            }
            yield pa.RecordBatch.from_pylist([row | {"n_tokens": lengths.sum()}])

    shards = (
        docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text"))
        .repartitionByRange(asc_nulls_last("id"), substring("text", 1, 16))
        .sortWithinPartitions(asc_nulls_last("id"), "text")
        .transform(
            tasks.map_batches,
            write_partition,
            "value long, file string, n_docs long, n_tokens long",
        )
    )
    with_offsets = add_cumulative_counts(
        materialize_parquet(shards, "shards"), [], ["n_tokens"]
    )
    manifest = with_offsets.select(
        "file", "n_docs", "n_tokens", col("n_tokens_below").alias("start")
    )
    manifest.write.parquet(files.join_path(folder, MANIFEST_NAME, "shards"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's shard manifest. Fails if the write did not complete."""
    return spark.read.parquet(files.join_path(folder, MANIFEST_NAME, "shards"))


def read_token_shards(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array of int or, if ``packed``, little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(manifest_batches: tasks.Batches) -> tasks.Batches:
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            with storage.open_file(f"{folder}/{entry['file']}") as source:
                shard = TokenShard(source)
                for start in range(0, len(shard), _DOCUMENTS_PER_READ):
                    end = min(len(shard), start + _DOCUMENTS_PER_READ)
                    ids, offsets = shard.tokens(start, end)
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids(start, end),
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": batches.to_token_id_array(
                                ids, offsets - offsets[0], packed
                            ),
                        }
                    )

    manifest = read_manifest(spark, folder)
    schema = f"doc_id long, start long, n_tokens long, ids {batches.get_token_id_type(packed)}"
    return manifest.repartition(max(1, manifest.count())).transform(
        tasks.map_batches, read_partition, schema
    )


class TokenShard:
    """Random-access reader for the documents in an open shard. Only the index is held in memory."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(_HEADER.size, 0)
        magic, self._first_id, self._width, boundary_bytes, id_bytes = _HEADER.unpack(
            header
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        encoded_index = source.read_at(boundary_bytes + id_bytes, _HEADER.size)
        self._boundaries = elias_fano.EliasFano(encoded_index[:boundary_bytes])
        self._doc_ids = elias_fano.EliasFano(encoded_index[boundary_bytes:])
        self._source = source
        self._tokens_at = _HEADER.size + len(encoded_index)
        n_tokens = self._boundaries.select([len(self)]).item()
        if source.size() != self._tokens_at + n_tokens * self._width:
            raise ValueError("the token shard is not as long as its index says")

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def tokens(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the documents at positions ``[start, end)``."""
        offsets = self._boundaries.select(np.arange(start, end + 1)).astype(np.int64)
        start_byte, end_byte = (offsets[[0, -1]] * self._width).tolist()
        data = self._source.read_at(end_byte - start_byte, self._tokens_at + start_byte)
        return np.frombuffer(data, f"<u{self._width}"), offsets

    def doc_ids(self, start: int, end: int) -> pa.Int64Array:
        """Return the document ids at positions ``[start, end)``."""
        non_null_positions = np.arange(start, min(end, len(self._doc_ids)))
        ids = self._doc_ids.select(non_null_positions).view(np.int64) + self._first_id
        return pa.concat_arrays(
            [pa.array(ids), pa.nulls(end - start - len(ids), pa.int64())]
        )


def _serialize_index(doc_ids: pa.Int64Array, lengths: np.ndarray, width: int) -> bytes:
    """Serialize a shard's header and index, padded so the token ids are 8-byte aligned."""
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    boundaries = elias_fano.encode(batches.lengths_to_offsets(lengths))
    encoded_ids = elias_fano.encode(non_null_ids - first_id)
    encoded_ids += bytes(-(_HEADER.size + len(boundaries) + len(encoded_ids)) % 8)
    return (
        _HEADER.pack(_MAGIC, first_id, width, len(boundaries), len(encoded_ids))
        + boundaries
        + encoded_ids
    )


def _encode_slices(
    sorted_batches: tasks.Batches, definition: str, end_id: int, shard_tokens: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the shard index, document ids, token ids and document lengths of each batch slice."""
    tokens_written = 0
    for batch in batches.split_batches(
        sorted_batches, "text", min(shard_tokens, 2 * batches.SLICE_BYTES)
    ):
        encoder = _get_cached_encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        width = 2 if max(encoder.highest_id, end_id) <= 0xFFFF else 4
        ids = np.insert(ids, offsets[1:], end_id).astype(f"<u{width}")
        yield tokens_written // shard_tokens, batch["id"], ids, np.diff(offsets) + 1
        tokens_written += len(ids)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python worker so its word cache is reused across tasks."""
    return _CachingEncoder(definition)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when that does not change the output."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self.highest_id = max(self._library.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return batches.flat_view(self._ask(batches.fill_null_strings(texts), 1))
        words, word_indices, offsets = batches.split_before_spaces(texts)
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        encoded_words = pa.concat_arrays(
            [self._ids, self._ask(words.take(misses), _WORDS_PER_CALL)]
        )
        if (
            len(encoded_words) <= _WORD_CACHE_SIZE
            and self._words.nbytes <= 16 * _WORD_CACHE_SIZE
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                encoded_words,
            )
        ids, word_offsets = batches.flat_view(
            encoded_words.take(cache_indices[word_indices])
        )
        return ids, word_offsets[offsets]

    def _ask(self, texts: pa.StringArray, batch_size: int) -> pa.ListArray:
        id_arrays = [self._ids[:0]]
        for start in range(0, len(texts), batch_size):
            batch = (
                texts[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            id_arrays.append(
                batches.to_list_array(np.array(encoding.ids, np.int32), offsets)
            )
        return pa.concat_arrays(id_arrays)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return True if no tokenizer step crosses the boundaries of `batches.split_before_spaces`."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )
