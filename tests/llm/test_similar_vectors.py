"""Tests for spherical-cap filters and vector similarity search against a brute-force baseline."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from subtally.llm import queries, sign_bits, similar_vectors
from subtally.llm.cap_filters import design_filters, list_decode
from subtally.llm.similar_vectors import find_similar_vectors
from subtally.schemas import LONG, DOUBLE, Table
from tests.llm.corpus import (
    sort_by_id,
    label_connected_components,
    with_conflicting_columns,
)
from tests.support import create_df, values

EMBEDDINGS = Table.of("embeddings", vec_id=LONG, embedding=ArrayType(DOUBLE))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_finds_all_directions_above_threshold():
    scores = np.random.default_rng(0).standard_normal((20, 3, 5))
    expected = [
        (vector_idx, direction_idx)
        for vector_idx in range(20)
        for direction_idx, codeword in enumerate(product(range(5), repeat=3))
        if scores[vector_idx, [0, 1, 2], codeword].sum() >= 2.5
    ]
    assert list(zip(*list_decode(scores, 2.5))) == expected != []


@pytest.mark.parametrize("cap_share", [1e-2, 1e-4, 1e-6])
def test_filters_have_high_recall_at_threshold_and_few_false_positives(cap_share):
    rng = np.random.default_rng(1)
    filters = design_filters(cap_share, 0.9, recall=0.999)
    vectors = normalize_vectors(rng.standard_normal((1_000, 64)))
    buckets, neighbor_buckets = (
        filters.passed(batch, filters.codebooks(64))
        for batch in (vectors, generate_vectors_at_cosine(vectors, 0.9, rng))
    )

    def collision_rate(left, right):
        return np.mean([np.intersect1d(*pair).size > 0 for pair in zip(left, right)])

    assert collision_rate(buckets, neighbor_buckets) >= 0.99
    assert collision_rate(buckets, neighbor_buckets[::-1]) <= 200 * cap_share + 0.002


@pytest.mark.parametrize("dimension", [2, 64, 768])
def test_signature_false_negative_rate_is_bounded(dimension):
    rng = np.random.default_rng(4)
    hyperplanes = [
        sign_bits.generate_hyperplanes(dimension, seed) for seed in range(100)
    ] * 20
    vectors = normalize_vectors(rng.standard_normal((2_000, dimension)))

    def candidate_rate(cosine, false_negative_rate):
        max_distance = sign_bits.compute_hamming_threshold(0.9, false_negative_rate)
        pairs = np.stack(
            [vectors, generate_vectors_at_cosine(vectors, cosine, rng)], axis=1
        )
        signatures = [
            sign_bits.build_signatures([7, -7], *trial).tobytes()
            for trial in zip(pairs, hyperplanes)
        ]
        return np.mean(
            [
                sign_bits.find_candidate_keys(pair, max_distance) == [7, -7]
                for pair in signatures
            ]
        )

    assert candidate_rate(0.9, false_negative_rate=1e-5) == 1
    assert candidate_rate(0.9, false_negative_rate=0.1) >= 0.85
    assert candidate_rate(0.1, false_negative_rate=1e-5) == 0


def test_hamming_threshold_is_zero_at_cosine_one():
    assert sign_bits.compute_hamming_threshold(1.0, 1e-5) == 0


def generate_edge_case_vectors():
    rng = np.random.default_rng(2)
    centres = normalize_vectors(rng.standard_normal((60, 32)))
    chain = [centres[0]]
    for _ in range(10):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.93, rng))
    cluster = [
        generate_vectors_at_cosine(centres[1], cosine, rng)
        for cosine in np.linspace(0.999, 0.94, 90)
    ]
    above_threshold = generate_vectors_at_cosine(centres[10:30], 0.9001, rng)
    below_threshold = generate_vectors_at_cosine(centres[30:50], 0.8999, rng)
    vectors = [
        *centres,
        *chain[1:],
        *cluster,
        *above_threshold,
        *below_threshold,
        *[cluster[0]] * 40,
        1e200 * centres[2],
    ]
    vectors = [list(vector) for vector in vectors] + [
        [1.0, 0.1],
        [2.0, 0.0],
        [0.0, 1.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors += invalid_vectors * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[5], (None, vectors[6])]


def brute_force_clusters(rows):
    def to_unit_vector(vec_id, vector):
        is_valid = (
            vec_id is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
        )
        return (
            normalize_vectors(np.array(vector) / np.abs(vector).max())
            if is_valid and any(vector)
            else None
        )

    unit_vectors = [
        (i, unit)
        for i, row in enumerate(rows)
        if (unit := to_unit_vector(*row)) is not None
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in product(unit_vectors, unit_vectors)
        if i != j and len(left) == len(right) and left @ right >= 0.9
    ]
    nodes = [node for node, _ in rows]
    component_ids = label_connected_components(
        nodes, [(nodes[i], nodes[j]) for i, j in edges]
    )
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows))
    return sort_by_id(
        (node, n, component_ids[node], node == component_ids[node])
        for node, n in zip(nodes, degrees)
    )


def create_embeddings_df(spark, rows):
    records = [dict(zip(EMBEDDINGS.columns, row)) for row in rows]
    return with_conflicting_columns(create_df(spark, EMBEDDINGS, records))


@pytest.mark.parametrize("block", [512, 16])
def test_similarity_search_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "VECTORS_PER_BLOCK", block)
    rows = generate_edge_case_vectors()
    assert values(
        find_similar_vectors(create_embeddings_df(spark, rows))
    ) == brute_force_clusters(rows)


@pytest.fixture
def vectors_sent(monkeypatch):
    """Record the number of full vectors each search sends to its tiles."""
    original_tiles = similar_vectors._tiles
    row_counts = []

    def spy_tiles(*args):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(similar_vectors, "_tiles", spy_tiles)
    return row_counts


def test_vectors_without_candidate_matches_are_not_shuffled(spark, vectors_sent):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.standard_normal((2_000, 64)))
    vectors = np.concatenate(
        [vectors, generate_vectors_at_cosine(vectors[:10], 0.92, rng)]
    )
    result_df = find_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )

    dropped = values(result_df.where("not kept"), "vec_id", "n_links", "component_id")
    assert dropped == [
        (2_000 + original_id, 1, original_id) for original_id in range(10)
    ]
    assert vectors_sent[0] < len(vectors) / 2


@pytest.mark.usefixtures("small_keys_are_hot", "nothing_is_broadcast")
def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch, vectors_sent
):
    monkeypatch.setattr(similar_vectors, "VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(3)
    near_duplicates = generate_vectors_at_cosine(
        np.tile(normalize_vectors(rng.standard_normal(32)), (1_000, 1)), 0.99, rng
    )
    result_df = find_similar_vectors(
        create_embeddings_df(spark, enumerate(near_duplicates.tolist()))
    )

    assert set(values(result_df, "n_links", "component_id")) == {(999, 0)}
    assert vectors_sent[0] < 100 * len(near_duplicates)


def test_empty_input_returns_no_rows(spark):
    assert values(find_similar_vectors(create_embeddings_df(spark, []))) == []


def test_query_returns_every_vector(spark, sample_dir):
    result_df = queries.near_duplicate_embeddings(spark, sample_dir)
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    assert values(result_df, "vec_id") == values(embeddings_df, "vec_id")
