"""Language identification from averaged, hashed subword embeddings (Joulin et al., 2017).

The byte n-grams of every word are hashed into an embedding table. Their mean over the text is fed
to a linear softmax classifier. The model is fitted by stochastic gradient descent on a bounded
sample and calibrated on held-out texts, so that score thresholds can be read as probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from hydrospark.llm import batches, tasks
from hydrospark.llm.frames import with_struct_fields

UNDETERMINED = "und"
MAX_DOCUMENTS = 6000
MAX_LANGUAGES = 256
MIN_SCORE = 0.8
PASSAGES_PER_DOCUMENT = 3
PASSAGE_CHARS = 96

_SUBWORD_BYTES = (2, 3, 4, 5)
_TABLE_BITS = 17
_EMBEDDING_DIM = 16
_EPOCHS, _MIN_STEPS, _BATCH = 2, 300, 32
_EMBEDDING_RATE, _OUTPUT_RATE = 4.0, 0.01
_CALIBRATION_FOLDS = 5
# The odd number closest to 2^64 over the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    The output layer is linear, so embeddings are stored premultiplied by it: ``votes`` holds logits,
    with a row per language and a column per hashed subword. The mean over n subwords is scaled by
    ``sharpness * n ** growth``, since a longer text is stronger evidence.

    The last row holds each subword's log frequency in training. A text whose mean log frequency is
    below ``min_familiarity`` is treated as out of distribution.
    """

    languages: tuple[str, ...]
    votes: np.ndarray
    log_prior: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Predict each text's language, returning the fields that `identify_language` adds."""
        has_letter = pc.match_substring_regex(batches.fill_null_strings(texts), r"\pL")
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        label_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if is_scorable.any():
            means, counts = _compute_mean_logits(self.votes, texts.filter(is_scorable))
            probs = _compute_calibrated_probabilities(
                means, counts, self.log_prior, self.sharpness, self.growth
            )
            label_ids[is_scorable] = probs.argmax(axis=0)
            score[is_scorable] = probs.max(axis=0) * (means[-1] >= self.min_familiarity)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        columns = [
            predictions,
            pa.array(score),
            pa.array(~is_scorable | (score < min_score)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    *,
    max_documents: int = MAX_DOCUMENTS,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on at most ``max_documents`` distinct labelled texts, split evenly by language.

    Each text contributes `PASSAGES_PER_DOCUMENT` passages of `PASSAGE_CHARS` characters at random
    offsets, and a fifth of the texts are held out for calibration. Rows without a label or a letter
    are not trained on. If no other rows exist, the model has no languages.
    """
    labelled = docs.select(col(text_col).alias("text"), col(label_col).alias("label"))
    labelled = labelled.filter(col("label").isNotNull())
    distinct_count = approx_count_distinct(when(_has_letter(), xxhash64("text")))
    counts_df = labelled.groupBy("label").agg(count("*"), distinct_count)
    counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    row_counts = {language: num_rows for language, num_rows, _ in counts}
    distinct_estimates = {
        language: num_texts for language, _, num_texts in counts if num_texts
    }
    if not distinct_estimates:
        return LanguageModel((), np.empty((0, 0)), np.empty(0))
    sample = _sample_passages(labelled, distinct_estimates, max_documents, seed)
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    passages = sample["passage"].combine_chunks()
    text_hashes = sample["draw"].to_numpy()
    is_held_out = text_hashes % _CALIBRATION_FOLDS == 0
    is_held_out &= np.isin(labels, labels[~is_held_out])
    rng = np.random.default_rng(seed)
    logit_table = _train_sgd(
        passages.filter(~is_held_out), labels[~is_held_out], len(languages), rng
    )
    prior = np.array([row_counts[language] for language in languages]) / sum(
        row_counts.values()
    )
    calibration = _fit_calibration(
        logit_table, prior, passages.filter(is_held_out), labels[is_held_out]
    )
    return LanguageModel(tuple(languages), logit_table, np.log(prior), *calibration)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability ``score`` and ``rejected``.

    A row is rejected if its score is below ``min_score``; it still reports the most likely language,
    with ties broken by name. Out-of-distribution texts score 0. Texts that are null or have no
    letters also score 0 and are labelled ``und``. No shuffle is needed, all rows are preserved, and
    the added columns replace any with the same names.
    """
    prediction = _predict_language(docs, model, text_col, min_score)
    return with_struct_fields(docs, prediction, "lang_pred", "score", "rejected")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving all columns unchanged."""
    return docs.filter(~_predict_language(docs, model, text_col, min_score)["rejected"])


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_col: str, min_score: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.make_sliced_udf(
        lambda texts: broadcast_model.value.predict(texts, min_score),
        "lang_pred string, score double, rejected boolean",
    )(text_col)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_passages(
    labelled: DataFrame,
    distinct_estimates: dict[str, int],
    max_documents: int,
    seed: int,
) -> pa.Table:
    """Sample passages from the distinct texts with the lowest hashes in each language.

    ``distinct_estimates`` approximates each language's count of distinct texts containing a letter,
    so the scan can prefilter to about twice the quota. A language that falls short is rescanned at
    a higher sampling rate until its quota is met or its texts are exhausted, so the sample does not
    depend on the estimates.
    """
    quota = max(1, max_documents // len(distinct_estimates))
    sampling_rates = {
        language: 2 * quota / num_texts
        for language, num_texts in distinct_estimates.items()
    }
    samples = []
    while sampling_rates:
        passages = _scan_passages(labelled, sampling_rates, quota, seed).toArrow()
        retry_rates = {}
        for language, rate in sampling_rates.items():
            language_sample = passages.filter(pc.equal(passages["label"], language))
            if rate >= 1 or len(language_sample["draw"].unique()) == quota:
                samples.append(language_sample)
            else:
                retry_rates[language] = 4 * rate
        sampling_rates = retry_rates
    return pa.concat_tables(samples)


def _scan_passages(
    labelled: DataFrame, sampling_rates: dict[str, float], quota: int, seed: int
) -> DataFrame:
    """Hash-sample each language and extract passages from up to ``quota`` lowest-hash texts."""
    max_start = greatest(F.length("text") - PASSAGE_CHARS + 1, lit(1))
    starts = (
        pmod(xxhash64("draw", lit(n)), max_start) + 1
        for n in range(PASSAGES_PER_DOCUMENT)
    )
    passages = array(
        *(substring("text", start.cast("int"), PASSAGE_CHARS) for start in starts)
    )
    rate_exprs = (
        when(col("label") == language, rate)
        for language, rate in sampling_rates.items()
    )
    sampled = (
        labelled.withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 11))
        .filter(col("draw") / 2.0**53 < coalesce(*rate_exprs, lit(0.0)))
        .filter(_has_letter())
        .select("label", "draw", passages.alias("passages"))
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    selected = sampled.withColumn("place", rank).filter(col("place") <= quota)
    return selected.select(
        "label", "draw", explode(array_distinct("passages")).alias("passage")
    )


def _hash_subwords(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of space-padded words, returning subword ids and per-word offsets."""
    delimited = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    data, offsets = batches.byte_view(delimited)
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=1).copy()
    subword_ids = np.empty((len(data), len(_SUBWORD_BYTES)), np.int32)
    for i, size in enumerate(_SUBWORD_BYTES):
        subword_ids[:, i] = (
            windows & (1 << 8 * size) - 1
        ) * _HASH_MULTIPLIER >> 64 - _TABLE_BITS
    counts = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in _SUBWORD_BYTES)
    return subword_ids[
        remaining_bytes[:, None] >= _SUBWORD_BYTES
    ], batches.lengths_to_offsets(counts)


def _compute_mean_logits(
    logit_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean logit per language and its subword count."""
    words, word_ids, offsets = batches.split_words(texts)
    subwords, word_offsets = _hash_subwords(words)
    counts = np.maximum(batches.sum_lists(np.diff(word_offsets)[word_ids], offsets), 1)
    word_logits = (
        batches.sum_lists(row[subwords], word_offsets).astype(float)
        for row in logit_table
    )
    return (
        np.array([batches.sum_lists(row[word_ids], offsets) for row in word_logits])
        / counts,
        counts,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _compute_calibrated_probabilities(
    means: np.ndarray,
    counts: np.ndarray,
    log_prior: np.ndarray,
    sharpness: float,
    growth: float,
) -> np.ndarray:
    return _softmax(means[:-1] * sharpness * counts**growth + log_prior[:, None])


def _train_sgd(
    passages: pa.Array, labels: np.ndarray, num_languages: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the embeddings and output layer using mini-batch SGD with linear learning rate decay."""
    words, word_ids, offsets = batches.split_words(passages)
    subwords, word_offsets = batches.flat_view(
        batches.to_list_array(*_hash_subwords(words)).take(word_ids)
    )
    examples = batches.to_list_array(subwords, word_offsets[offsets])
    examples = examples.filter(np.diff(offsets) > 0)
    labels = labels[np.diff(offsets) > 0]

    embeddings = np.zeros((_EMBEDDING_DIM, 1 << _TABLE_BITS), np.float32)
    output_weights = rng.normal(0, 0.5, (num_languages, _EMBEDDING_DIM))
    steps = max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH) if len(labels) else 0
    for decay in np.linspace(1, 0, steps, endpoint=False):
        batch = rng.integers(len(labels), size=_BATCH)
        subwords, offsets = batches.flat_view(examples.take(batch))
        subwords = subwords.astype(np.intp)
        counts = np.diff(offsets)
        means = (
            np.add.reduceat(embeddings.take(subwords, axis=1), offsets[:-1], axis=1)
            / counts
        )
        errors = _softmax(output_weights @ means)
        errors[labels[batch], np.arange(_BATCH)] -= 1
        updates = (
            -decay * _EMBEDDING_RATE * output_weights.T @ errors / counts
        ).astype(np.float32)
        output_weights -= decay * _OUTPUT_RATE * errors @ means.T
        for dimension, update in zip(embeddings, updates):
            np.add.at(dimension, subwords, np.repeat(update, counts))
    frequencies = np.bincount(examples.flatten().to_numpy(), minlength=1 << _TABLE_BITS)
    return np.vstack([output_weights @ embeddings, np.log1p(frequencies)]).astype(
        np.float32
    )


def _fit_calibration(
    logit_table: np.ndarray, prior: np.ndarray, passages: pa.Array, labels: np.ndarray
) -> tuple[float, float, float]:
    """Grid-search sharpness and growth to minimize log loss on held-out passages of varying length.

    The third value is ``min_familiarity``: the midpoint between the mean log frequency of random
    subwords and the 5th percentile of the passages' mean log frequencies.
    """
    if not len(labels):
        return 1.0, 0.0, 0.0
    lengths = [PASSAGE_CHARS >> shift for shift in range(5)]
    texts = pa.concat_arrays(
        [pc.utf8_slice_codeunits(passages, 0, length) for length in lengths]
    )
    labels = np.tile(labels, len(lengths))
    weights = prior[labels] / np.bincount(labels)[labels]
    means, counts = _compute_mean_logits(logit_table, texts)

    def log_loss(params: tuple[float, float]) -> float:
        probs = _compute_calibrated_probabilities(
            means, counts, np.log(prior), *params
        )[labels, np.arange(len(labels))]
        # Floor the probability so a quotation in another language cannot flatten every score.
        return -weights @ np.log(probs + 0.01)

    best_params = min(
        product(np.geomspace(0.01, 4, 16).tolist(), (0.25, 0.5, 0.75, 1.0)),
        key=log_loss,
    )
    return (
        *best_params,
        float(logit_table[-1].mean() + np.quantile(means[-1], 0.05)) / 2,
    )
