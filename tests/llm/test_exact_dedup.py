"""Test sort-based exact deduplication against a pure Python grouping reference."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import coalesce, length, lit, lower

from hydrospark.llm import queries
from hydrospark.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    scattered,
    fetch_sql_rows,
)


def build_reference_duplicate_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((sort_key, doc_id))
    for content, members in groups.items():
        ids = [doc_id for _, doc_id in sorted(members, key=lambda member: member[0])]
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(
                content.encode()
            ).hexdigest()


def test_groups_duplicates_across_batches_and_partitions(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 30)
    hot_text = generate_text(rng, 10)
    texts = EDGE_CASE_TEXTS * 3 + [f"{prefix} {rng.randrange(60)}" for _ in range(200)]
    texts += [
        hot_text.replace(" ", rng.choice(["", " ", "\n", " \t"])) for _ in range(300)
    ]
    texts += [generate_text(random.Random(1), 100_000)] * 2
    ids = [rng.choice([None, 3, *range(n, n + 30)]) for n in range(len(texts))]
    with scattered(spark):
        text_length = coalesce(length("text"), lit(0))
        groups = find_exact_duplicate_groups(
            documents(spark, texts, ids), prefer=text_length
        ).drop("key")
        assert_same_rows(groups, build_reference_duplicate_groups(zip(ids, texts)))


def test_keeps_one_row_with_smallest_id_by_default_and_preserves_columns(spark):
    docs = documents(
        spark, ["a  b", "ab", "ab", "Ab", "a b", None, " "], [4, 2, 2, 5, 6, 8, 7]
    )
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "text"), [(2, "ab"), (5, "Ab"), (6, "a b"), (7, " ")]
    )


def test_supports_custom_normalisation(spark):
    groups = find_exact_duplicate_groups(
        documents(spark, ["a b", "A B", "ab"]), content=lower("text")
    )
    assert_same_rows(groups.select("doc_id", "keep_id"), [(0, 0), (1, 0), (2, 2)])


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, realistic_dir):
    expected = fetch_sql_rows(realistic_dir, "exact_copies")
    assert_same_rows(queries.exact_copies(spark, realistic_dir), expected)
