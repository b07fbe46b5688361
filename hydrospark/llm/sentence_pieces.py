"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Each text is first split into characters. A priority queue holds the adjacent pairs that form a
vocabulary piece, and the highest-scoring pair (leftmost on ties) is merged until none remain. The
sentencepiece library provides the vocabulary and normalization, and validates every result.
"""

from __future__ import annotations

import heapq
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from hydrospark.llm import batches, tasks
from hydrospark.llm.frames import with_struct_fields

CHECK_EVERY = 1

_SPACE_MARKER = "▁"
_SHORT_WORD_LENGTH = 32
_MERGED_SENTINEL = -1
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text_col: str = "text",
    *,
    packed: bool = False,
    decode: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Tokenize each full text, adding ``ids`` (including BOS and EOS) and their count ``n_tokens``.

    ``ids`` is an array of int or, if ``packed``, little-endian unsigned 32-bit integers. With
    ``decode``, the ids are also decoded into ``decoded`` in the same pass. Every row is validated
    against the sentencepiece library, and a mismatch fails the job. Setting ``check_every`` to
    n > 1 validates only the first row of each batch and every nth row after it.

    Requires no shuffle and preserves all rows, including duplicates. Null is encoded as an empty
    string. The output columns replace existing columns with the same names.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_file))
    fields = {"ids": batches.get_token_id_type(packed), "n_tokens": "long"}
    if decode:
        fields["decoded"] = "string"

    def encode(texts: pa.Array) -> pa.Array:
        texts = batches.fill_null_strings(texts)
        ids, offsets = model.value.encode(texts)
        decoded = model.value.decode(ids, offsets) if decode else None
        model.value.check(texts, ids, offsets, decoded, check_every)
        columns = [
            batches.to_token_id_array(ids, offsets, packed),
            pa.array(np.diff(offsets)),
            decoded,
        ]
        return pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs, tasks.make_sliced_udf(encode, return_type)(text_col), *fields
    )


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode each array of token ids to text, adding or replacing the ``decoded`` column.

    Control ids and null arrays decode to an empty string. Null or out-of-vocabulary ids are treated
    as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(SentencePieceModel(model_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.value.decode(*batches.flat_view(id_lists))

    return df.withColumn("decoded", tasks.make_sliced_udf(decode, "string")(ids_col))


class SentencePieceModel:
    """A BPE model with byte fallback, with merge rules stored as arrays for vectorized processing.

    A symbol is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, model_file: str):
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self.size = processor.get_piece_size()
        all_ids = list(range(self.size))
        self.is_control = np.array(processor.is_control(all_ids))
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_ids = {
            processor.unk_id(),
            *self.byte_ids.tolist(),
            *np.flatnonzero(self.is_control),
        }
        pieces = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in processor.id_to_piece(all_ids)
        ]
        vocab = {text: i for i, text in enumerate(pieces) if i not in special_ids}
        self._index_merges(vocab)
        self._index_surfaces(pieces, special_ids)

        validation_texts = pa.array([" ".join(vocab), "\U0010fffd"])
        try:
            self.check(validation_texts, *self.encode(validation_texts), None, 1)
        except RuntimeError as error:
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            ) from error

    def _index_merges(self, vocab: dict[str, int]) -> None:
        code_point_to_id = {ord(text): i for text, i in vocab.items() if len(text) == 1}
        self.characters = pd.Index(list(code_point_to_id))
        self.character_ids = np.array(list(code_point_to_id.values()))
        symbols = {char: self.size + ord(char) for char in "".join(vocab)} | vocab
        merges = {
            symbols[text[:split]] << 32 | symbols[text[split:]]: i
            for text, i in vocab.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        self.pairs = pd.Index(list(merges))
        self.pair_numbers = {pair: index for index, pair in enumerate(merges)}
        self.merged = np.array(list(merges.values()))
        # The trailing -inf is the score for pair index -1, which means no merge rule matched.
        self.scores = np.array(
            [*self.library.get_score(list(merges.values())), -np.inf]
        )

    def _index_surfaces(self, pieces: list[str], special_ids: set[int]) -> None:
        """Build the decoding table: mid-text forms at ``id``, text-initial forms at ``size + id``."""
        inner_forms = [
            (self.library.decode([i]) if i in special_ids else text).encode()
            for i, text in enumerate(pieces)
        ]
        initial_forms = [self.library.decode([i]).encode() for i in range(self.size)]
        for byte, i in enumerate(self.byte_ids):
            inner_forms[i] = initial_forms[i] = bytes([byte])
        self.surfaces = pa.array(inner_forms + initial_forms)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as flattened token ids and offsets, adding BOS and EOS ids to each text."""
        normalized = pa.array(
            map(self.library.normalize, texts.to_pylist()), pa.string()
        )
        with_spaces = pc.replace_substring(normalized, _SPACE_MARKER, " ")
        words, word_indices, offsets = batches.split_before_spaces(with_spaces)
        ids, word_offsets = batches.flat_view(
            self._encode_words(words).take(word_indices)
        )
        offsets = word_offsets[offsets]
        bos_eos_ids = np.tile(
            [self.library.bos_id(), self.library.eos_id()], len(texts)
        )
        ids_with_bos_eos = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return ids_with_bos_eos, offsets + 2 * np.arange(len(offsets))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        data, byte_offsets = batches.byte_view(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_indices = self.characters.get_indexer(code_points)
        symbols = np.where(
            char_indices < 0, self.size + code_points, self.character_ids[char_indices]
        )
        is_lead_byte = (data & 0xC0) != 0x80
        byte_to_char_offset = batches.lengths_to_offsets(is_lead_byte)
        offsets = byte_to_char_offset[byte_offsets]

        self._merge_short_words(symbols, offsets)
        for word_index in np.flatnonzero(np.diff(offsets) > _SHORT_WORD_LENGTH):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = self._merge_long_word(symbols[span].tolist())

        byte_symbols = symbols[byte_to_char_offset[1:] - 1]
        is_unknown = byte_symbols >= self.size
        keep_mask = is_unknown | (is_lead_byte & (byte_symbols != _MERGED_SENTINEL))
        ids = np.where(is_unknown, self.byte_ids[data], byte_symbols)[keep_mask].astype(
            np.int32
        )
        return batches.to_list_array(
            ids, batches.lengths_to_offsets(keep_mask)[byte_offsets]
        )

    def _merge_short_words(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply BPE merges to all short words in place, vectorized with one matrix row per word."""
        lengths = np.diff(offsets)
        positions = np.empty((0, _SHORT_WORD_LENGTH), np.int64)
        for length in range(_SHORT_WORD_LENGTH, 1, -1):
            columns = np.arange(length)
            positions = np.concatenate(
                [positions, offsets[:-1][lengths == length, None] + columns]
            )
            words = symbols[positions]
            pairs = words[:, :-1] << 32 | words[:, 1:]
            pair_indices = self.pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            best_cols = self.scores[pair_indices].argmax(axis=1)
            rows = np.flatnonzero(
                pair_indices[np.arange(len(best_cols)), best_cols] >= 0
            )
            best_cols = best_cols[rows]
            symbols[positions[rows, best_cols]] = self.merged[
                pair_indices[rows, best_cols]
            ]
            symbols[positions[rows, best_cols + 1]] = _MERGED_SENTINEL
            positions = positions[rows][columns != best_cols[:, None] + 1].reshape(
                -1, length - 1
            )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word of any length in O(n log n) time using a heap."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap: list[tuple[float, int, int]] = []

        def get_pair_index(left: int) -> int | None:
            if left < 0 or next_pos[left] == end:
                return None
            return self.pair_numbers.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (pair_index := get_pair_index(left)) is not None:
                heapq.heappush(heap, (-self.scores.item(pair_index), left, pair_index))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair_index = heapq.heappop(heap)
            if get_pair_index(left) == pair_index:
                right = next_pos[left]
                symbols[left], symbols[right] = (
                    self.merged.item(pair_index),
                    _MERGED_SENTINEL,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode flattened token ids and offsets into texts."""
        ids = np.where(
            (ids >= 0) & (ids < self.size), ids, self.library.unk_id()
        ).astype(np.int32)
        non_control_positions = np.append(
            np.flatnonzero(~self.is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self.size
        data, piece_offsets = batches.byte_view(self.surfaces.take(ids))
        texts = batches.to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped])

    def check(
        self,
        texts: pa.StringArray,
        ids: np.ndarray,
        offsets: np.ndarray,
        decoded: pa.StringArray | None,
        check_every: int,
    ) -> None:
        """Validate every nth text's encoding and decoding against the library; raise on mismatch."""
        for row in range(0, len(texts), check_every):
            text = texts[row].as_py()
            actual_ids = ids[offsets[row] : offsets[row + 1]].tolist()
            if actual_ids != self.library.encode(text, add_bos=True, add_eos=True):
                raise RuntimeError(f"the library encodes {text[:80]!r} differently")
            if decoded is not None and decoded[row].as_py() != self.library.decode(
                actual_ids
            ):
                raise RuntimeError(f"the library decodes {text[:80]!r} differently")
