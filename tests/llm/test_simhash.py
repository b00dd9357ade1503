import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    get_executed_plan,
    prose,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows
from treeledger.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance: int = 3) -> dict:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def brute_force_near_duplicates(docs) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = group_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in groups[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_pivot_filtering_finds_all_close_pairs():
    rng = np.random.default_rng(0)
    fingerprints = rng.permutation(4096)[:400].astype(np.uint64) << np.uint64(52)
    buckets = rng.integers(0, 3, 400)
    close_pairs = simhash.find_close_pairs(
        fingerprints, buckets, rng.integers(0, 2**63, 32).astype(np.uint64), 3
    )
    all_pairs = combinations(range(400), 2)
    expected = [
        [a, b]
        for a, b in all_pairs
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert sorted(np.sort(close_pairs.T).tolist()) == expected


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_masks_tolerate_any_three_differing_bits_at_any_corpus_size(fingerprints):
    masks = simhash._initial_masks(fingerprints, 3)
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 100


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 4096), (3, 150), (1, 300), (0, 10)]
)
def test_dense_clusters_and_chains_yield_exact_connected_components(
    spark, settings, max_distance, bucket_rows
):
    rng = random.Random(0)
    center = rng.getrandbits(64)
    noise_bits = [1 << bit for bit in rng.sample(range(64), 22)]
    dense_cluster = [
        center ^ sum(rng.sample(noise_bits, rng.randint(0, 8))) for _ in range(700)
    ]
    fingerprints = {
        *dense_cluster,
        *((1 << 3 * step) - 1 for step in range(22)),
        *(rng.getrandbits(64) for _ in range(300)),
    }
    nodes_df = make_dataframe(
        spark,
        "node string, fingerprint long",
        [(str(bits), bits - (bits >> 63 << 64)) for bits in fingerprints],
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        edges = collect_rows(
            simhash.find_spanning_edges(nodes_df, max_distance, bucket_rows=bucket_rows)
        )
    assert find_connected_components(
        fingerprints, (map(int, edge) for edge in edges)
    ) == group_by_hamming_distance(fingerprints, max_distance)
    bucket_sizes_df = (
        simhash._assign_bounded_buckets(nodes_df, max_distance, bucket_rows)
        .groupBy("mask", "bits")
        .count()
    )
    assert max(collect_rows(bucket_sizes_df, "count")) <= (bucket_rows,)


def test_handles_edge_case_rows_and_keeps_one_doc_per_group(spark):
    long_text = prose(7, words=4000)
    near_duplicates = [
        (None, long_text),
        (300, long_text.encode().upper().decode()),
        (301, f"{long_text} more"),
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *near_duplicates,
        *((400 + n, prose(8)) for n in range(300)),
    ]
    docs_df = make_dataframe(
        spark, f"{DOCS_SCHEMA}, fingerprint string, key string, copy string", docs
    )
    expected = brute_force_near_duplicates(docs)
    groups = collect_rows(simhash.near_duplicate_groups(docs_df))
    assert_rows_equal(
        [
            (doc_id, f"{fingerprint % 2**64:016x}", component)
            for doc_id, fingerprint, component in groups
        ],
        expected,
    )
    assert {component for doc_id, _, component in groups if doc_id in (300, 301)} == {
        300
    }
    deduplicated_df = simhash.dedup_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([0, *range(5, 16), 100, 100, None, 300, 400]),
    )


def test_salts_join_for_large_duplicate_group(spark, settings):
    docs = [(n, prose(n if n % 3 else 0)) for n in range(150)] + [
        (None, prose(0)),
        (None, prose(-5)),
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups_df = simhash.near_duplicate_groups(
            make_dataframe(spark, DOCS_SCHEMA, docs)
        )
        assert "_salt" in get_executed_plan(groups_df)
        assert_rows_equal(
            groups_df.drop("fingerprint"),
            [
                (doc_id, component)
                for doc_id, _, component in brute_force_near_duplicates(docs)
            ],
        )


def test_empty_table(spark):
    assert (
        simhash.near_duplicate_groups(make_dataframe(spark, DOCS_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample):
    assert_rows_equal(
        queries.near_duplicates(spark, sample),
        brute_force_near_duplicates(
            read_parquet_rows(sample, "documents", "doc_id", "text")
        ),
    )
