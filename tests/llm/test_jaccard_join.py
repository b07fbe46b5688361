"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from hydrospark.llm import batches, count_tree, jaccard_join, queries, shingles
from hydrospark.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    scattered,
    fetch_sql_rows,
    words,
)


def generate_near_duplicates():
    """Generate texts of varying length, with variants on both sides of a similarity threshold."""
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS * 2)
    for length, num_variants in [(60, 70), (12, 25), (21, 10), (200, 10), (70_000, 2)]:
        base = words(rng, length)
        for _ in range(num_variants):
            edited = base[rng.randrange(2) :] + words(rng, rng.randrange(3))
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(len(edited))] = f"edit{rng.randrange(99)}"
            texts.append(" ".join(edited))
    chain = words(rng, 130)
    texts += [" ".join(chain[start : start + 60]).upper() for start in range(0, 70, 3)]
    rng.shuffle(texts)
    return texts


def build_shingle_set(text, n):
    tokens = tuple((text or "").encode().lower().split())
    return frozenset(
        tokens[i : i + n] for i in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def find_pairs_brute_force(sets, threshold):
    min_similarity = Fraction(str(threshold))
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap):
            yield a, b, overlap, len(set_a) + len(set_b) - overlap


@pytest.mark.parametrize(("ngram", "threshold"), [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force_connected_components(spark, ngram, threshold):
    texts = generate_near_duplicates()
    sets = {n: build_shingle_set(text, ngram) for n, text in enumerate(texts)}
    labels = list(sets)
    for a, b, *_ in find_pairs_brute_force(sets, threshold):
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]

    with scattered(spark), patch.object(jaccard_join, "MAX_BROADCAST_KEYS", 0):
        docs = documents(spark, texts)
        groups = find_near_duplicate_groups(
            docs, ngram=ngram, threshold=threshold, block_points=8
        )
        expected = [(n, len(sets[n]), labels[n], labels[n] == n) for n in sets]
        assert_same_rows(groups.drop("key"), expected)


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates()
    sets = [build_shingle_set(text, 2) for text in texts]
    canonical_ids = [sets.index(s) if s else n for n, s in enumerate(sets)]
    result = jaccard_join.jaccard_join(
        documents(spark, texts), ngram=2, block_points=16
    )
    assert_same_rows(
        result.members, zip(range(len(texts)), map(len, sets), canonical_ids)
    )
    assert_same_rows(
        result.pairs,
        find_pairs_brute_force({n: sets[n] for n in sorted(set(canonical_ids))}, 0.8),
    )


def test_count_tree_yields_exactly_the_pairs_satisfying_overlap_bound():
    rng = np.random.default_rng(0)
    threshold = Fraction(1, 2)
    sets = [rng.choice(40, rng.integers(1, 30), replace=False) * 97 for _ in range(300)]
    sizes = np.array([len(s) for s in sets])
    vectors = count_tree.compute_count_vectors(
        np.concatenate(sets), batches.lengths_to_offsets(sizes)
    )
    tiles = np.sort(rng.geometric(0.4, 300))
    labels = rng.integers(0, 3, (300, 1))

    def is_candidate(a, b):
        max_overlap = int(np.minimum(vectors[a], vectors[b]).sum())
        meets_threshold = max_overlap >= threshold * int(
            sizes[a] + sizes[b] - max_overlap
        )
        return meets_threshold and tiles[a] == tiles[b] and labels[a] != labels[b]

    candidates = count_tree.find_candidate_pairs(
        tiles, vectors, sizes, labels, threshold
    )
    pairs = sorted(
        tuple(sorted(pair))
        for left, right, _ in candidates
        for pair in zip(left, right)
    )
    assert pairs and pairs == [
        pair for pair in combinations(range(300), 2) if is_candidate(*pair)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    nine_words = " ".join("abcdefghi")
    eight_words = " ".join("abcdefgh")
    texts = [
        nine_words,
        eight_words,
        eight_words,
        nine_words,
        "other text",
        "alone",
        None,
        "",
    ]
    docs = documents(spark, texts, [None, 3, 3, 5, 3, None, 6, 7])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "text"),
        [(3, eight_words), (3, "other text"), (None, "alone"), (6, None), (7, "")],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_has_no_near_duplicates(spark, texts):
    groups = find_near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(groups, [(n, 0, n) for n in range(len(texts))])


def test_query_matches_reference_sql(spark, realistic_dir):
    expected = fetch_sql_rows(realistic_dir, "near_copies")
    assert_same_rows(queries.near_copies(spark, realistic_dir), expected)


def test_boilerplate_repeated_only_across_partitions_is_not_a_blocking_key(spark):
    boilerplate = "extraordinarily longwinded boilerplate"
    unique_text_sql = (
        "array_join(transform(sequence(1, 20), n -> concat(id, '_', n)), ' ')"
    )
    one_row_per_partition = spark.range(12, numPartitions=12)
    docs = one_row_per_partition.selectExpr(
        "id AS key", f"concat('{boilerplate} ', {unique_text_sql}) AS text"
    )
    signatures = shingles.compute_signatures(docs, 3, Fraction(9, 10)).collect()
    blocking_keys = [key for row in signatures for key in row.routes]
    assert len(set(blocking_keys)) == len(blocking_keys) == 12 * 3
