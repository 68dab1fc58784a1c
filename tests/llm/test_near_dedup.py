"""Test BagMinHash, connected components and near-duplicate clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import inline

from casewright.llm import bag_minhash, near_dedup
from casewright.llm.bag_minhash import (
    Bags,
    compute_parity_bitmaps,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from casewright.llm.components import connected_components
from casewright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import stage
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)


def bag(text):
    tokens = words((text or "").lower())
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def multiset_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_clusters(texts):
    bags = dict(enumerate(map(bag, texts)))
    edges = (
        pair
        for pair in combinations(bags, 2)
        if multiset_jaccard(*map(bags.get, pair)) >= 0.8
    )
    roots = expected_components(bags, edges)
    cluster_sizes = Counter(roots.values())
    return [(i, root, cluster_sizes[root], i == root) for i, root in roots.items()]


def mutate_text(rng, text, n_changes):
    tokens = text.split()
    for _ in range(n_changes):
        tokens[rng.randrange(len(tokens))] = rng.choice(WORDS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    """Generate chained near-duplicates, near-threshold pairs, shared boilerplate and edge cases."""
    rng = random.Random(1)
    variants = [generate_prose(rng, 120)]
    for _ in range(120):
        variants.append(mutate_text(rng, rng.choice(variants), rng.randint(1, 3)))
    originals = [generate_prose(rng, 200) for _ in range(40)]
    pairs = originals + [
        mutate_text(rng, text, rng.randint(3, 6)) for text in originals
    ]
    boilerplate = generate_prose(rng, 80)
    phrase = generate_prose(rng, 10) + " "
    base_words = generate_prose(rng, 12).split()
    templated = [f"{boilerplate} {generate_prose(rng, 30)}" for _ in range(60)]
    repetitive = [phrase * 3, phrase * 20, phrase * 23]
    at_threshold = [" ".join(base_words), " ".join([*base_words, "two", "more"])]
    return (
        variants
        + pairs
        + templated
        + repetitive
        + at_threshold
        + EDGE_CASE_TEXTS
        + ["ONE", "one two"]
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [4]),
        ([5, 1, 40], [6, 9, 33]),
        ([70_000], [100_001]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    n_trials, n_slots = 400, 128
    keys = np.random.default_rng(1).integers(
        2**63, size=(n_trials, len(first)), dtype=np.uint64
    )

    def build_signatures(weights):
        tiled = np.tile(weights, (n_trials, 1))
        mask = tiled > 0
        bags = Bags(mask.nonzero()[0], keys[mask], tiled[mask], tiled.sum(axis=1))
        return compute_signatures(bags, n_slots)

    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    estimates = (build_signatures(first) == build_signatures(second)).mean(axis=1)
    variance = similarity * (1 - similarity) / n_slots
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * (variance / n_trials) ** 0.5
    )
    assert estimates.var() == pytest.approx(variance, rel=0.3)


def test_signatures_are_independent_of_batching(texts):
    text_array = pa.array([text or "" for text in texts])
    batch_signatures = compute_signatures(build_shingle_bags(text_array, 5), 64)
    for i in range(0, len(texts), 7):
        assert (
            compute_signatures(build_shingle_bags(text_array[i : i + 1], 5), 64)
            == batch_signatures[i]
        ).all()


def test_weighted_jaccard_is_exact_and_parity_bitmaps_give_upper_bound(texts):
    non_null_texts = [text or "" for text in texts]
    left, right = (
        build_shingle_bags(pa.array(side), 5)
        for side in (non_null_texts[1:], non_null_texts[:-1])
    )
    expected = np.array(
        [
            multiset_jaccard(bag(a), bag(b))
            for a, b in zip(non_null_texts[1:], non_null_texts)
        ]
    )
    assert weighted_jaccard(left, right).tolist() == expected.tolist()
    hamming_distances = np.bitwise_count(
        compute_parity_bitmaps(left) ^ compute_parity_bitmaps(right)
    ).sum(axis=1)
    total_sizes = left.sizes + right.sizes
    assert (
        (total_sizes - hamming_distances) / (total_sizes + hamming_distances)
        >= expected
    ).all()


def test_jaccard_matrix_is_exact_when_computed_in_small_chunks(texts, monkeypatch):
    monkeypatch.setattr(bag_minhash, "_INCIDENCE_CELLS", 20_000)
    bags = build_shingle_bags(pa.array([text or "" for text in texts]), 5)
    reference_bags = list(map(bag, texts))
    row_indices = np.arange(0, len(texts), 2)
    col_indices = np.arange(0, len(texts), 3)
    expected = [
        [multiset_jaccard(reference_bags[a], reference_bags[b]) for b in col_indices]
        for a in row_indices
    ]
    assert (
        bag_minhash.jaccard_matrix(bags, row_indices, col_indices).tolist() == expected
    )


def test_clusters_match_all_pairs_comparison(spark, texts):
    clusters_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    )
    assert_rows(clusters_df.drop("text_key"), expected_clusters(texts))


def test_splitting_buckets_into_small_blocks_preserves_clusters(
    spark, texts, as_if_large
):
    clusters_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_size=6)
    )
    assert_rows(clusters_df.drop("text_key"), expected_clusters(texts))


def test_tiled_comparison_alone_finds_all_clusters(spark, texts, monkeypatch):
    monkeypatch.setattr(
        near_dedup, "_forests", lambda *_: create_local_df(spark, [], "a long, b long")
    )
    clusters_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_size=20)
    )
    assert_rows(clusters_df.drop("text_key"), expected_clusters(texts))


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    original_verify = near_dedup._verified
    candidate_counts = []

    def spy_verify(pairs_df, *args):
        pairs_df = stage(pairs_df)
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", spy_verify)
    template = generate_prose(random.Random(2), 100)
    docs = documents(spark, [f"{template} number {n}" for n in range(1_500)])
    assert (
        find_near_duplicates(docs, SimilarityConfig(block_size=256))
        .where("kept")
        .count()
        == 1
    )
    assert sum(candidate_counts) < 1_500 * SimilarityConfig().bands


def test_large_boilerplate_buckets_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    original_forests = near_dedup._forests
    original_shelves = near_dedup._shelves
    max_bucket_sizes = []

    def record_max_bucket_size(members_df):
        max_bucket_sizes.append(
            members_df.groupBy("name").count().groupBy().max("count").first()[0] or 0
        )

    def spy_forests(candidates_df, similarity):
        record_max_bucket_size(candidates_df.select(inline("buckets")))
        return original_forests(candidates_df, similarity)

    def spy_shelves(unresolved_df, similarity):
        record_max_bucket_size(unresolved_df)
        return original_shelves(unresolved_df, similarity)

    monkeypatch.setattr(near_dedup, "_forests", spy_forests)
    monkeypatch.setattr(near_dedup, "_shelves", spy_shelves)
    rng = random.Random(5)
    template = generate_prose(rng, 160)
    docs = documents(
        spark, [f"{template} {generate_prose(rng, 40)}" for _ in range(800)]
    )
    assert (
        find_near_duplicates(docs, SimilarityConfig(block_size=20))
        .where("kept")
        .count()
        == 800
    )
    max_before_pruning, max_after_pruning = max_bucket_sizes
    assert max_before_pruning > 200 and max_after_pruning <= 10


def test_long_texts_just_below_threshold_are_shuffled_per_block_not_per_pair(
    spark, monkeypatch
):
    original_find_edges = near_dedup._links_between_shelves
    shuffled_row_counts = []

    def spy_find_edges(candidates_df, *args):
        shuffled_row_counts.append(candidates_df.count())
        return original_find_edges(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_links_between_shelves", spy_find_edges)
    rng = random.Random(6)
    common_prefix = generate_prose(rng, 2_600)
    variants = [f"{common_prefix} {generate_prose(rng, 360)}" for _ in range(42)]
    near_duplicates = [
        f"{variant} copy {n}" for variant in variants[:2] for n in range(200)
    ]
    clusters_df = find_near_duplicates(documents(spark, near_duplicates + variants[2:]))
    expected = [
        (0, 200),
        (200, 200),
        *((singleton_id, 1) for singleton_id in range(400, 440)),
    ]
    assert_rows(clusters_df.where("kept").select("class_id", "class_size"), expected)
    assert 440 <= sum(shuffled_row_counts) < 440 * 10


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text = generate_prose(random.Random(3), 100)
    rows = [(5, text, "b"), (5, text, "a"), (None, text, "c"), (6, f"{text} more", "d")]
    rows += [(None, "alone", "e")] * 2 + [(6, "something else", "f")]
    docs = with_conflicting_columns(table(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "source"), [(5, "a"), (None, "e"), (6, "f")]
    )


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="cannot find links"):
        SimilarityConfig(threshold=0.4)
    assert SimilarityConfig(threshold=0.4, bands=96, band_slots=2).spare_bands >= 0


def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, as_if_large
):
    nodes = random.Random(4).sample(range(-500, 10_000), 400)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((max(nodes[60:300]), n) for n in nodes[60:300]),
    ]
    edges += [*zip(nodes[300::2], nodes[301::2])] * 2
    components_df = connected_components(
        stage(create_local_df(spark, edges, "a long, b long")), 80
    )
    roots = expected_components(nodes, edges)
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
