"""Resample a corpus to target token proportions using iterative proportional fitting (raking).

Documents with the same value in every dimension, such as source, language and topic, form a cell.
Each iteration rescales the cell weights to match the target marginals one dimension at a time,
until the expected token counts converge. A cell's weight, capped at 1, is then the sampling
probability of its documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import MAX_BROADCAST_ROWS, join_aggregate
from hydrospark.llm import batches, tasks
from hydrospark.llm.frames import with_struct_fields

DEFAULT_DIMENSIONS = ("source", "lang", "topic")
NUM_TOPICS = 8
TEMPERATURE = 2.0
KEEP_FRACTION = 0.6
MAX_UTILIZATION = 0.9
TOLERANCE = 1e-3
MAX_ITERATIONS = 200

_KEYWORD_BYTES = 6
# Cap the weights so that they do not overflow when a target is infeasible.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities: ``cells`` has ``cell``, ``tokens`` and ``probability`` columns.

    ``gap`` is the maximum relative error against any target. It exceeds the tolerance only when the
    corpus cannot satisfy all targets at once.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    gap: float

    def sample(
        self, docs: DataFrame, id_col: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add or replace each row's sampling ``probability`` and ``kept`` flag.

        Sampling hashes the id, so it is deterministic across retries and partitionings. Rows with
        the same id, including null, get the same random value. Rows in unseen cells are never kept.
        """
        keyed_df = docs.select(
            struct("*").alias("row"), _make_cell_key(self.dimensions)
        )
        probability = coalesce("probability", lit(0.0))
        random_value = (
            shiftrightunsigned(xxhash64(lit(seed), col("row")[id_col]), 11) / 2.0**53
        )
        is_sampled = random_value < probability
        row = (
            col("row")
            .withField("probability", probability)
            .withField("kept", is_sampled)
        )
        return (
            keyed_df.join(self.cells, "cell", "left")
            .select(row.alias("row"))
            .select("row.*")
        )


def add_token_count_and_topic(
    docs: DataFrame, text_col: str = "text", topics: int = NUM_TOPICS
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``topic``, for a corpus without token counts or topic labels.

    Tokens are words split on ASCII whitespace. The topic is a proxy for a real label: the hash
    bucket of the text's keyword (its most frequent long word), or null if it has no long word.
    """

    def compute_features(texts: pa.Array) -> pa.StructArray:
        words, word_indices, offsets = batches.split_words(texts)
        is_long = (pc.binary_length(words).to_numpy() >= _KEYWORD_BYTES)[word_indices]
        pairs, counts = np.unique(
            batches.list_parent_indices(offsets)[is_long] << 32 | word_indices[is_long],
            return_counts=True,
        )
        hashes = (batches.hash_words(words) >> 32).astype(np.int64)
        keywords = np.zeros(len(texts), np.int64)
        np.maximum.at(keywords, pairs >> 32, counts << 32 | hashes[pairs & 0xFFFFFFFF])
        topic = pa.array((keywords & 0xFFFFFFFF) % topics, mask=keywords == 0)
        return pa.StructArray.from_arrays(
            [np.diff(offsets), topic], ["n_tokens", "topic"]
        )

    features = tasks.make_sliced_udf(compute_features, "n_tokens long, topic long")(
        text_col
    )
    return with_struct_fields(docs, features, "n_tokens", "topic")


def fit_mixture(
    docs: DataFrame,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    targets: Mapping[str, Mapping[object, float]] | None = None,
    tokens_col: str = "n_tokens",
    *,
    budget: float | None = None,
    temperature: float = TEMPERATURE,
    tolerance: float = TOLERANCE,
    max_local_cells: int = MAX_BROADCAST_ROWS,
) -> Mixture:
    """Fit sampling probabilities by raking token counts to each dimension's target shares.

    ``targets`` maps a dimension to its weights by value. Weights are normalized to sum to 1 over
    the values in the corpus, and unlisted values get zero weight. Other dimensions use temperature
    scaling: shares are proportional to the token count to the power ``1 / temperature``, capped at
    `MAX_UTILIZATION` of each value's tokens.

    The expected sample size is ``budget`` tokens, capped at the corpus total. The default is
    `KEEP_FRACTION` of the total, or less if an explicit target would need more than
    `MAX_UTILIZATION` of its value's tokens.

    Null is treated as a regular dimension value, null or negative token counts are treated as 0,
    and duplicate rows are counted. Up to ``max_local_cells`` cells are raked in memory; larger
    inputs use distributed joins, with the same result.
    """
    if budget is not None and budget <= 0:
        raise ValueError("the budget must be positive")
    cells = docs.groupBy(_make_cell_key(dimensions)).agg(
        F.sum(greatest(col(tokens_col), lit(0))).cast("double").alias("tokens")
    )
    dim_index = {name: d for d, name in enumerate(dimensions)}
    target_weights = {
        dim_index[name]: _get_target_weight(dim_index[name], weights)
        for name, weights in (targets or {}).items()
    }
    for weight in (col("tokens"), *target_weights.values()):
        cells = cells.filter(weight > 0)
    cells = materialize(cells)
    num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    if not num_cells:
        return Mixture(
            tuple(dimensions), cells.withColumn("probability", lit(0.0)), 0.0
        )

    marginals = [_compute_marginal(cells, d, col("tokens")) for d in dim_index.values()]
    shares = {}
    budget_limits = [KEEP_FRACTION * total_tokens]
    for d, weight in target_weights.items():
        total_weight, min_tokens_per_weight = (
            marginals[d].agg(F.sum(weight), F.min(col("tokens") / weight)).first()
        )
        shares[d] = weight / total_weight
        budget_limits.append(MAX_UTILIZATION * total_weight * min_tokens_per_weight)
    budget = min(budget_limits) if budget is None else min(budget, total_tokens)
    for d, marginal in enumerate(marginals):
        if d not in shares:
            shares[d] = _temperature_scaled_share(
                marginal,
                temperature,
                budget,
                max(MAX_UTILIZATION, budget / total_tokens),
            )
        shares_df = marginal.select(f"value{d}", shares[d].alias(f"share{d}"))
        cells = join_aggregate(_add_dimension_key(cells, d), shares_df, [f"value{d}"])

    rake = _rake_in_memory if num_cells <= max_local_cells else _rake_by_joins
    return Mixture(tuple(dimensions), *rake(cells, len(dimensions), budget, tolerance))


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Mapping[object, float]] | None = None,
    *,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to a target mix of sources, languages and topics, preserving their columns.

    Requires ``doc_id``, ``text``, ``source`` and ``lang``; see `fit_mixture` for the arguments and
    null handling. The text is scanned once to fit and once to sample, and is not shuffled as long
    as the cell table is small enough to broadcast. Duplicate rows are kept or dropped together.
    Empty input returns no rows.
    """
    input_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    features_df = add_token_count_and_topic(input_df).drop("text")
    mixture = fit_mixture(features_df, targets=targets, budget=budget)
    return mixture.sample(features_df, seed=seed).filter("kept").select("document.*")


def _temperature_scaled_share(
    marginal: DataFrame, temperature: float, budget: float, max_utilization: float
) -> Column:
    """Return each value's temperature-scaled budget share, redistributing any excess over its cap."""
    weight = col("tokens") ** (1 / temperature)
    capacity = col("tokens") * max_utilization
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= capacity
        num_capped, capped_tokens, uncapped_weight = marginal.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or uncapped_weight is None:
            return least(weight * scale, capacity) / budget
        scale = (budget - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _make_cell_key(dimensions: Sequence[str]) -> Column:
    values = (col(name).alias(f"d{d}") for d, name in enumerate(dimensions))
    return struct(*values).alias("cell")


def _get_target_weight(d: int, weights: Mapping[object, float] | None) -> Column | None:
    """Look up the target weight for a cell's value in dimension ``d``."""
    if weights is None:
        return None
    cases = (
        when(col(f"cell.d{d}").eqNullSafe(v), float(w)) for v, w in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _add_dimension_key(cells: DataFrame, d: int) -> DataFrame:
    """Add a join key for dimension ``d``, wrapped in a struct to make the join null-safe."""
    return cells.withColumn(f"value{d}", struct(f"cell.d{d}"))


def _compute_marginal(cells: DataFrame, d: int, tokens: Column) -> DataFrame:
    """Sum ``tokens`` for each value of dimension ``d``."""
    marginal = (
        _add_dimension_key(cells, d)
        .groupBy(f"value{d}")
        .agg(F.sum(tokens).alias("tokens"))
    )
    return marginal.withColumn("cell", col(f"value{d}"))


def _rake_in_memory(
    cells: DataFrame, dimensions: int, budget: float, tolerance: float
) -> tuple[DataFrame, float]:
    table = cells.toArrow().combine_chunks()
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    codes_by_dim = [
        field.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for field in table["cell"].chunk(0).flatten()
    ]
    target_tokens = [budget * table[f"share{d}"].to_numpy() for d in range(dimensions)]
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for codes, target in zip(codes_by_dim, target_tokens):
            ratio = np.bincount(codes, tokens * np.minimum(weights, 1))[codes] / target
            weights = np.clip(weights / ratio, 1 / _MAX_WEIGHT, _MAX_WEIGHT)
            max_error = max(max_error, np.abs(ratio - 1).max())
        if max_error <= tolerance:
            break
    fitted = table.select(["cell", "tokens"]).append_column(
        "probability", [np.minimum(weights, 1)]
    )
    return broadcast(cells.sparkSession.createDataFrame(fitted)), float(max_error)


def _rake_by_joins(
    cells: DataFrame, dimensions: int, budget: float, tolerance: float
) -> tuple[DataFrame, float]:
    cells = materialize(cells.withColumn("weight", lit(1.0)))
    probability = least("weight", lit(1.0))
    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumn("gap", lit(0.0))
        for d in range(dimensions):
            marginal = _compute_marginal(cells, d, col("tokens") * probability)
            expected_df = marginal.select(f"value{d}", col("tokens").alias("expected"))
            ratio = col("expected") / (budget * col(f"share{d}"))
            weight = greatest(col("weight") / ratio, lit(1 / _MAX_WEIGHT))
            scaled_df = join_aggregate(cells, expected_df, [f"value{d}"]).withColumns(
                {
                    "weight": least(weight, lit(_MAX_WEIGHT)),
                    "gap": greatest("gap", F.abs(ratio - 1)),
                }
            )
            cells = materialize(scaled_df.drop("expected"))
        if (max_error := cells.agg(F.max("gap")).first()[0]) <= tolerance:
            break
    return cells.select("cell", "tokens", probability.alias("probability")), max_error
