"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Each distinct shingle set becomes one *node*, represented by a count vector (its *point*).
2. The index is partitioned by replicating each point to its signature's routing keys, so that any
   two similar sets share at least one *bucket*. Large buckets are split into *tiles*.
3. An R-tree per tile (`count_tree`) prunes pairs whose overlap upper bound is too low.
4. The remaining candidate pairs are verified against their text.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size forms a single shingle. A null or blank text has no shingles and matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hydrospark.distributed.components import connected_components
from hydrospark.distributed.joins import join_aggregate
from hydrospark.llm import batches, count_tree, shingles, tasks
from hydrospark.llm.frames import filter_by_row_keys, row_key, materialize_parquet

NGRAM = 5
THRESHOLD = 0.8
BLOCK_POINTS = 512
MAX_BROADCAST_KEYS = 500_000

_LARGE_BUCKET_THRESHOLD = 16
_LINKING_BLOCK_POINTS = 64
_TILE_KEYS = ("route", "low_block", "high_block")


class JaccardJoinResult(NamedTuple):
    """The result of `jaccard_join`."""

    pairs: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    block_points: int = BLOCK_POINTS,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    ``members`` has each row's id, ``n_shingles`` and ``representative``, the smallest id with the
    same set. ``pairs`` has the representatives ``left_id`` and ``right_id``, and the sizes
    ``intersection`` and ``union``. It grows quadratically with the size of a near-duplicate group;
    use `find_near_duplicate_groups` if only the groups are needed.
    """
    index = _ShingleIndex.build(docs, id_col, text_col, ngram, threshold, block_points)
    edges = index.verify(
        index.all_candidates(_filter_multi_component_buckets(index.entries, None))
    )
    pair_ids = least("a_key", "b_key")["id"], greatest("a_key", "b_key")["id"]
    pairs = edges.select(
        pair_ids[0].alias("left_id"), pair_ids[1].alias("right_id"), "sizes.*"
    )
    members = index.rows.join(
        index.nodes.select("digest", "first"), "digest", "left"
    ).select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("first.id", "key.id").alias("representative"),
    )
    return JaccardJoinResult(pairs, members)


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    The result has each row's id, ``n_shingles``, ``component_id``, ``kept`` and ``key``. The
    component id is the smallest id in the group, and the row with that id is marked as kept.

    Groups are the connected components of the full similarity graph, but pairs that are already
    connected are not compared. In large buckets, each set is first compared only with its best
    candidate, until few candidates remain. A final pass checks every pair that is still unconnected.

    Duplicate input rows produce identical output rows, and null ids sort last. Other columns are
    ignored, and an empty input returns no rows.
    """
    index = _ShingleIndex.build(docs, id_col, text_col, ngram, threshold, block_points)
    edge_dfs = []
    pending = materialize_parquet(
        _filter_multi_component_buckets(index.entries, None), "buckets"
    )
    while (candidates := index.likeliest_partners(pending)) is not None:
        if (new_edges := index.verify(candidates)).isEmpty():
            break
        edge_dfs.append(new_edges)
        pending = materialize_parquet(
            _filter_multi_component_buckets(pending, _find_components(edge_dfs)),
            "buckets",
        )
    edge_dfs.append(index.verify(index.all_candidates(pending)))

    nodes = _with_component(index.nodes, _find_components(edge_dfs))
    representatives = nodes.groupBy("component").agg(F.min("first").alias("leader"))
    digest_lookup = join_aggregate(nodes, representatives, ["component"]).select(
        "digest", "leader"
    )
    representative = coalesce("leader", "key")
    return index.rows.join(digest_lookup, "digest", "left").select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        (representative == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with all columns unchanged."""
    groups = find_near_duplicate_groups(
        docs, id_col, text_col, ngram=ngram, threshold=threshold
    )
    return filter_by_row_keys(docs, groups.filter("kept"), id_col, text_col)


@dataclass(frozen=True)
class _ShingleIndex:
    """Index of a corpus's ``rows``, distinct shingle sets (``nodes``) and bucket ``entries``."""

    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame
    points: DataFrame
    entries: DataFrame
    ngram: int
    threshold: Fraction
    block_points: int

    @staticmethod
    def build(
        docs: DataFrame,
        id_col: str,
        text_col: str,
        ngram: int,
        threshold: float,
        block_points: int,
    ) -> _ShingleIndex:
        ratio = Fraction(threshold).limit_denominator()
        if ngram < 1 or not 0 < ratio <= 1:
            raise ValueError(
                "ngram must be positive, and the threshold above 0 and at most 1"
            )
        texts = docs.select(
            row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
        )
        signatures = shingles.compute_signatures(texts, ngram, ratio)
        signatures = materialize_parquet(
            signatures.withColumn("node", monotonically_increasing_id()), "signatures"
        )
        first_row = F.min(struct(col("key").alias("first"), "node")).alias("row")
        representatives = signatures.filter("size > 0").groupBy("digest").agg(first_row)
        nodes = materialize_parquet(representatives.select("digest", "row.*"), "nodes")

        routes = _semi_join(signatures, nodes, "node").select(
            "node", explode("routes").alias("route")
        )
        # Near-duplicates share many routing keys, so deduplicate buckets with the same nodes.
        buckets = (
            routes.groupBy("route")
            .agg(
                F.min("node").alias("node"), bit_xor(xxhash64("node")).alias("members")
            )
            .filter(col("members") != xxhash64("node"))
            .groupBy("node", "members")
            .agg(F.min("route").alias("route"))
        )
        entries = _semi_join(
            routes, materialize_parquet(buckets.select("route"), "routes"), "route"
        )
        return _ShingleIndex(
            texts=texts,
            rows=signatures.select("key", "size", "digest"),
            nodes=nodes,
            points=signatures.select("node", "size", "point", "parity"),
            entries=materialize_parquet(entries, "entries"),
            ngram=ngram,
            threshold=ratio,
            block_points=block_points,
        )

    def likeliest_partners(self, buckets: DataFrame) -> DataFrame | None:
        """Return each node's highest-bound candidate from another component within its blocks.

        Large buckets are split into small blocks, which are also used to estimate each node's total
        candidate count. Return None if the average count is low.
        """
        num_blocks = ceil(col("points") / _LINKING_BLOCK_POINTS)
        block = pmod(xxhash64("route", "node"), num_blocks)
        tiles = buckets.filter(col("points") > _LARGE_BUCKET_THRESHOLD).withColumns(
            {
                "blocks": num_blocks,
                "low_block": block,
                "high_block": block,
                "side": col("node"),
            }
        )
        candidates = self._search(
            tiles, _emit_best_pairs, "a long, b long, bound double, rivals long"
        )
        candidates = candidates.groupBy("a").agg(
            F.max(struct("bound", "b"))["b"].alias("b"), F.max("rivals").alias("rivals")
        )
        candidates = materialize_parquet(candidates, "offers")
        return (
            candidates
            if candidates.agg(avg("rivals") > _LARGE_BUCKET_THRESHOLD).first()[0]
            else None
        )

    def all_candidates(self, buckets: DataFrame) -> DataFrame:
        """Return all cross-component node pairs that the similarity bounds do not prune.

        Large buckets are split into blocks, and a tile is a pair of blocks. A bucket's largest
        component gets dedicated blocks, which need not be compared with each other.
        """
        needs_split = col("points") > self.block_points
        major_points = when(needs_split, col("major_points")).otherwise(0)
        major_blocks = ceil(major_points / self.block_points)
        minor_blocks = ceil((col("points") - major_points) / self.block_points)
        is_major = needs_split & col("major")
        node_hash = xxhash64("node")
        block = when(is_major, minor_blocks + pmod(node_hash, major_blocks)).otherwise(
            pmod(node_hash, minor_blocks)
        )
        num_partners = when(is_major, minor_blocks).otherwise(
            minor_blocks + major_blocks
        )
        tiles = buckets.withColumns(
            {"block": block, "partner": explode(sequence(lit(0), num_partners - 1))}
        ).withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        # Within a two-block tile, only points from different blocks are paired.
        side = when(col("block") == col("partner"), col("node")).otherwise(col("block"))
        tiles = tiles.select(*_TILE_KEYS, "node", "component", side.alias("side"))
        return self._search(tiles, _emit_all_pairs, "a long, b long")

    def _search(self, tiles: DataFrame, emit_pairs: Callable, schema: str) -> DataFrame:
        """Run the R-tree join on each tile and pass the candidate pairs to ``emit_pairs``."""
        threshold = self.threshold

        def search_partition(rows: tasks.Batches) -> tasks.Batches:
            for batch, tile_ids in _rebatch_by_tile(rows):
                points, parities = (
                    _to_byte_matrix(batch[name]) for name in ("point", "parity")
                )
                sizes = batch["size"].to_numpy()
                labels = np.column_stack([batch["component"], batch["side"]])
                candidates = count_tree.find_candidate_pairs(
                    tile_ids, points, sizes, labels, threshold
                )
                yield from emit_pairs(
                    batch,
                    count_tree.filter_by_parity_bound(
                        candidates, parities, sizes, threshold
                    ),
                )

        partitioned = (
            tiles.join(self.points, "node")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )
        return tasks.map_batches(partitioned, search_partition, schema)

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) whose exact similarity meets the threshold."""
        ordered_pair = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        pairs = materialize_parquet(
            candidates.select(*ordered_pair).distinct(), "candidates"
        )
        paired_nodes = pairs.select(explode(array("a", "b")).alias("node"))
        node_keys = _semi_join(self.nodes, paired_nodes, "node").select(
            "node", col("first").alias("key")
        )
        node_keys = materialize_parquet(node_keys, "needed")
        texts = (
            _semi_join(self.texts, node_keys, "key").distinct().join(node_keys, "key")
        )
        texts = materialize_parquet(texts.select("node", "key", "text"), "texts")
        for side in "ab":
            pairs = pairs.join(texts.toDF(side, f"{side}_key", f"{side}_text"), side)
        sizes = shingles.compute_overlap(
            col("a_text"), col("b_text"), self.ngram
        ).alias("sizes")
        overlaps = materialize_parquet(
            pairs.select("a", "b", "a_key", "b_key", sizes), "overlaps"
        )
        return overlaps.select("*", "sizes.*").filter(
            col("intersection") * self.threshold.denominator
            >= col("union") * self.threshold.numerator
        )


def _semi_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join on a compact key against a materialized table, broadcasting it if it has few rows."""
    keys = lookup_df.select(key)
    return rows.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys, key, "semi"
    )


def _find_components(edge_dfs: list[DataFrame]) -> DataFrame:
    string_edges = (
        df.select(*(col(side).cast("string") for side in "ab")) for df in edge_dfs
    )
    components = connected_components(reduce(DataFrame.union, string_edges))
    return components.select(
        *(col(name).cast("long") for name in ("node", "component"))
    )


def _with_component(nodes: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return nodes.withColumn("component", col("node"))
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_buckets(
    entries: DataFrame, components: DataFrame | None
) -> DataFrame:
    """Return the entries of buckets that contain more than one component.

    Each entry includes its bucket's size (``points``), the size of the bucket's largest component
    (``major_points``) and whether it belongs to that component (``major``).
    """
    labelled = _with_component(entries.select("route", "node"), components)
    bucket_sizes = (
        labelled.groupBy("route", "component")
        .count()
        .groupBy("route")
        .agg(
            F.sum("count").alias("points"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter(col("largest.count") < col("points"))
    )
    return join_aggregate(labelled, bucket_sizes, ["route"], "inner").select(
        *labelled.columns,
        "points",
        col("largest.count").alias("major_points"),
        (col("component") == col("largest.component")).alias("major"),
    )


def _to_byte_matrix(rows: pa.BinaryArray) -> np.ndarray:
    return batches.byte_view(rows)[0].reshape(len(rows), -1)


def _emit_all_pairs(
    batch: pa.RecordBatch, found: count_tree.PairBatches
) -> tasks.Batches:
    nodes = batch["node"].to_numpy()
    return (
        pa.record_batch({"a": nodes[a], "b": nodes[b]}) for a, b, _ in found if len(a)
    )


def _emit_best_pairs(
    batch: pa.RecordBatch, found: count_tree.PairBatches
) -> tasks.Batches:
    """Yield the highest-bound candidate for each paired row.

    ``rivals`` is the row's estimated candidate count across all blocks.
    """
    (best_indices, counts), best_bounds = np.zeros((2, len(batch)), np.int64), np.zeros(
        len(batch)
    )
    for left, right, bound in found:
        for src, dst in ((left, right), (right, left)):
            np.add.at(counts, src, 1)
            np.maximum.at(best_bounds, src, bound)
            is_best = bound == best_bounds[src]
            best_indices[src[is_best]] = dst[is_best]
    nodes = batch["node"].to_numpy()
    estimated_counts = counts * batch["blocks"].to_numpy()
    best_pairs = pa.record_batch(
        {
            "a": nodes,
            "b": nodes[best_indices],
            "bound": best_bounds,
            "rivals": estimated_counts,
        }
    )
    yield best_pairs.filter(counts > 0)


def _rebatch_by_tile(
    rows: tasks.Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to tile boundaries, yielding each batch with its per-row tile ids."""
    carryover = []
    for batch in rows:
        batch = pa.concat_batches([*carryover, batch])
        tile_keys = np.column_stack([batch[name] for name in _TILE_KEYS])
        tile_ids = batches.lengths_to_offsets(
            (tile_keys[1:] != tile_keys[:-1]).any(axis=1)
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield batch[:last_tile_start], tile_ids[:last_tile_start]
        carryover = [batch[last_tile_start:]]
    yield from ((batch, np.zeros(len(batch), np.int64)) for batch in carryover)
