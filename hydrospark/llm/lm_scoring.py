"""Document scoring with a recurrent language model trained on the corpus.

A word's probability is the probability of its *unit* (word class), from the network in `gru`, times
its probability within that unit. The most frequent words have dedicated units. All others share a
unit by suffix and are weighted within it by their exact corpus counts, so the vocabulary size is
unbounded. Each shared unit reserves a pseudocount of 0.5 for unseen words.

Both the counts and the network are fitted on every training document. In each averaging step, every
task trains a copy of the weights on a shard of its documents, and the copies are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    when,
    xxhash64,
)

from hydrospark.llm import batches, gru, tasks
from hydrospark.llm.frames import materialize_parquet

SMOOTHING = 0.5
AVERAGING_STEPS = 4
MAX_BROADCAST_WORDS = 500_000

_ENDINGS, _ENDING_BYTES = 509, 3
_DEDICATED_UNITS = gru.VOCAB_SIZE - _ENDINGS
_MAX_BROADCAST_WORD_BYTES = 48
_LEARNING_RATE = 0.02
_SLICE_BYTES = 2 * batches.SLICE_BYTES
_ENCODED_SCHEMA = (
    "id long, trains boolean, units binary, n_tokens long, n_known long, log_counts double,"
    " log_unit_counts double, rare array<string>"
)


@dataclass(frozen=True)
class _Lexicon:
    """The size-limited vocabulary broadcast to every task: the top words, ordered by frequency."""

    words: pa.StringArray
    counts: np.ndarray
    unit_counts: np.ndarray
    documents: int
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    averaging_steps: int = AVERAGING_STEPS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` (all rows by default) and score every row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token
    appended. The result has the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, the model's log10 probability ``score``, and ``base_score``, the
    log10 probability under the smoothed unigram counts alone.

    At most ``broadcast_words`` word counts are broadcast; the rest are looked up with a join. The
    counts are exact, while ``score`` varies slightly with the partitioning.

    A null or empty text consists of EOS alone. Duplicate rows are each counted and scored, and ids
    may be duplicated or null. With no training rows, every word is unknown. Other columns are
    ignored, and an empty input returns no rows.
    """
    train_filter = lit(True) if train_filter is None else train_filter.eqNullSafe(True)
    input_df = docs.select(col(id_col).cast("long"), train_filter, text_col).toDF(
        "id", "trains", "text"
    )
    texts = input_df.filter("trains").select("text")
    partial_counts = tasks.map_batches(texts, _count_words, "word string, n long")
    vocabulary = materialize_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )
    lexicon = _build_lexicon(vocabulary, max(broadcast_words, _DEDICATED_UNITS))
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    encoded = tasks.map_batches(
        input_df,
        lambda partition: _encode(partition, broadcast_lexicon.value),
        _ENCODED_SCHEMA,
    )
    encoded = materialize_parquet(
        encoded.withColumn("row", monotonically_increasing_id()), "encoded"
    )

    weights = gru.init_weights(lexicon.unit_counts, seed)
    for step in range(averaging_steps):
        shard = encoded.filter("trains").filter(
            pmod(xxhash64("id"), averaging_steps) == step
        )
        learning_rate = _LEARNING_RATE * (1 - step / averaging_steps)
        weights = _train(shard.select("units"), weights, learning_rate)

    scored = _with_likelihood(encoded.drop("rare"), weights)
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = math.log10(lexicon.tokens + SMOOTHING * (lexicon.distinct + 1))
    return scored.join(
        _compute_rare_word_corrections(encoded, vocabulary), "row", "left"
    ).select(
        col("id").alias(id_col),
        (~col("trains")).alias("held_out"),
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (col("log_units") + log_counts - col("log_unit_counts")).alias("score"),
    )


def _count_words(texts: tasks.Batches) -> tasks.Batches:
    """Yield word counts for each batch, representing the EOS token as the empty string."""
    for batch in texts:
        counts = [pa.record_batch({"word": [""], "n": [len(batch)]})]
        for chunk in batches.split_batches([batch], "text", _SLICE_BYTES):
            words, word_ids, _ = batches.split_words(chunk["text"])
            counts.append(pa.record_batch({"word": words, "n": np.bincount(word_ids)}))
        grouped = pa.Table.from_batches(counts).group_by("word", use_threads=False)
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _build_lexicon(vocabulary: DataFrame, max_words: int) -> _Lexicon:
    suffix_bucket = (
        conv(right(F.hex("word"), lit(2 * _ENDING_BYTES)), 16, 10).cast("int")
        % _ENDINGS
    )
    suffix_stats = vocabulary.groupBy(
        when(col("word") != "", suffix_bucket).alias("ending")
    ).agg(F.sum("n").alias("tokens"), count("*").alias("words"))
    token_counts, distinct_counts = np.zeros((2, gru.VOCAB_SIZE), np.int64)
    for row in suffix_stats.collect():
        unit = gru.EOS_ID if row.ending is None else _DEDICATED_UNITS + row.ending
        token_counts[unit], distinct_counts[unit] = row.tokens, row.words
    unit_counts = token_counts + SMOOTHING * (distinct_counts + 1)
    unit_counts[gru.EOS_ID] = token_counts[gru.EOS_ID] + SMOOTHING

    top_words = _get_most_frequent_words(vocabulary, max_words)
    words = top_words["word"].combine_chunks()
    counts = top_words["n"].to_numpy()
    dedicated_counts = counts[: _DEDICATED_UNITS - 1] + SMOOTHING
    unit_counts[1 : 1 + len(dedicated_counts)] = dedicated_counts
    np.subtract.at(
        unit_counts, _get_suffix_units(words[: len(dedicated_counts)]), dedicated_counts
    )
    totals = (
        int(total)
        for total in (
            token_counts[gru.EOS_ID],
            token_counts.sum(),
            distinct_counts.sum(),
        )
    )
    return _Lexicon(words, counts, unit_counts, *totals)


def _get_most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return the most frequent short words, using a histogram of counts to avoid a full sort."""
    short_words = vocabulary.filter(
        octet_length("word").between(1, _MAX_BROADCAST_WORD_BYTES)
    )
    count_bin = floor(16 * log2("n"))
    min_bin = total_words = 0
    for min_bin, num_words in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words >= max_words:
            break
    top_words = (
        short_words.filter(count_bin >= min_bin)
        .orderBy(desc("n"), "word")
        .limit(max_words)
        .toArrow()
    )
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _get_suffix_units(words: pa.StringArray) -> np.ndarray:
    """Map each word to a shared unit: its suffix bytes as an integer, modulo `_ENDINGS`."""
    data, offsets = batches.byte_view(words)
    suffix = np.zeros(len(words), np.int64)
    for i in range(_ENDING_BYTES):
        positions = offsets[1:] - 1 - i
        byte = np.where(positions >= offsets[:-1], data.take(positions, mode="clip"), 0)
        suffix += byte.astype(np.int64) << 8 * i
    return _DEDICATED_UNITS + suffix % _ENDINGS


def _encode(texts: tasks.Batches, lexicon: _Lexicon) -> tasks.Batches:
    """Encode each text as units and sum its log counts, treating ``rare`` words as unseen."""
    word_counts = np.append(lexicon.counts, 0)
    log_unit_counts = np.log10(lexicon.unit_counts)
    for batch in batches.split_batches(texts, "text", _SLICE_BYTES):
        words, word_ids, offsets = batches.split_words(batch["text"])
        ranks = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
        has_dedicated_unit = (ranks >= 0) & (ranks < _DEDICATED_UNITS - 1)
        units = np.where(
            has_dedicated_unit, ranks + 1, _get_suffix_units(words)
        ).astype("<u2")[word_ids]
        sequences = np.insert(units, offsets[1:], gru.EOS_ID)
        seq_offsets = offsets + np.arange(len(offsets))
        is_rare = (ranks < 0)[word_ids]
        rare_offsets = batches.lengths_to_offsets(is_rare)[offsets]
        log_counts = batches.sum_lists(
            np.log10(word_counts[ranks] + SMOOTHING)[word_ids], offsets
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "trains": batch["trains"],
                "units": batches.to_binary_array(sequences, seq_offsets),
                "n_tokens": np.diff(seq_offsets),
                "n_known": np.diff(offsets - rare_offsets) + (lexicon.documents > 0),
                "log_counts": log_counts + log_unit_counts[gru.EOS_ID],
                "log_unit_counts": batches.sum_lists(
                    log_unit_counts[sequences], seq_offsets
                ),
                "rare": batches.to_list_array(
                    words.take(word_ids[is_rare]), rare_offsets
                ),
            }
        )


def _compute_rare_word_corrections(
    encoded: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute per-row count corrections for words that were seen in training but not broadcast."""
    return (
        encoded.select("row", explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") / SMOOTHING + 1)).alias("rare_log_counts"),
        )
    )


def _train(
    sequences: DataFrame, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train a copy of the weights on each partition and return their token-weighted average."""

    def train_partition(partition: tasks.Batches) -> tasks.Batches:
        local_weights, num_tokens = weights, 0
        for batch in partition:
            units = batches.byte_view(batch["units"])[0].view("<u2")
            local_weights = gru.train(local_weights, units, learning_rate)
            num_tokens = num_tokens + len(units)
        if num_tokens:
            indices = np.arange(len(local_weights))
            num_tokens = np.full(len(local_weights), num_tokens)
            yield pa.record_batch(
                {"place": indices, "weight": local_weights, "tokens": num_tokens}
            )

    partition_weights = tasks.map_batches(
        sequences, train_partition, "place long, weight float, tokens long"
    )
    weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        partition_weights.groupBy("place").agg(weighted_mean.alias("mean")).toArrow()
    )
    return (
        averaged.sort_by("place")["mean"].to_numpy().astype(np.float32)
        if len(averaged)
        else weights
    )


def _with_likelihood(encoded: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``log_units``, the log10 probability of each row's whole sequence of units."""

    def compute_log_likelihood(sequences: pa.Array) -> pa.Array:
        data, offsets = batches.byte_view(sequences)
        return pa.array(
            gru.compute_log_likelihoods(weights, data.view("<u2"), offsets // 2)
            / math.log(10)
        )

    log_units = tasks.make_arrow_udf(compute_log_likelihood, "double")("units")
    return encoded.withColumn("log_units", log_units).drop("units")
