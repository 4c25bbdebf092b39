"""Tests for SetSketch estimates, and for near-duplicate grouping against all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenfold.llm import near_duplicates, queries, setsketch, vector_duplicates
from lumenfold.llm.components import connected_components
from lumenfold.llm.scratch import ScratchSpace
from lumenfold.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_document_texts,
)


def build_sketches(*sets):
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    return setsketch.sketch(np.concatenate(sets), set_ids, len(sets))


def random_elements(*shape):
    return np.random.default_rng(1).integers(2**64, size=shape, dtype=np.uint64)


@pytest.mark.parametrize("size", [3, 300, 30_000])
def test_sketches_merge_exactly_and_estimate_cardinality(size):
    values = random_elements(size)
    left, right, union = build_sketches(
        values[: 2 * size // 3], values[size // 3 :], values
    )
    assert np.array_equal(setsketch.merge(left, right), union)
    assert setsketch.estimate_cardinality(union) == pytest.approx(size, rel=0.2)


@pytest.mark.parametrize(
    "own_a, shared, own_b", [(30, 340, 30), (0, 17, 3), (300, 100, 0)]
)
def test_jaccard_estimate_is_unbiased(own_a, shared, own_b):
    values = random_elements(400, own_a + shared + own_b)
    a = values[:, : own_a + shared]
    b = values[:, own_a:]
    pairs = (
        build_sketches(*a),
        build_sketches(*b),
        np.full(400, a.shape[1]),
        np.full(400, b.shape[1]),
    )
    estimates = setsketch.estimate_jaccard(*pairs)
    similarity = shared / values.shape[1]
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.03
    )
    assert setsketch.may_reach_similarity(*pairs, similarity).all()
    assert not setsketch.may_reach_similarity(*pairs, 0.99).any()


def test_connected_components_on_path_star_and_random_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(999, i) for i in range(100, 400)]
    edges += np.random.default_rng(0).integers(400, 700, (150, 2)).tolist()
    edges = [(a, b) for a, b in edges if a != b]
    edges_df = create_small_df(
        spark, [*edges, (5000, 5000), (None, 1)], "a long, b long"
    )
    with ScratchSpace(spark, "components") as scratch:
        actual = connected_components(edges_df, scratch).collect()
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len(expected)
    assert len({row.component for row in actual}) == len(set(expected.values()))
    assert brute_force.find_connected_components(expected, actual) == expected


@pytest.mark.parametrize(
    "n_words, similarity, block", [(3, "0.85", 8), (5, "0.8", 256)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, n_words, similarity, block
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(near_duplicates, "SPOKE_DOCUMENTS", block)
    base = generate_text(300, 0)
    chain = [generate_text(200, 1)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 4, seed))
    # Each outlier matches only its own variant, but shares LSH buckets with all the others.
    outliers = [replace_random_words(base, 12, seed) for seed in range(100, 120)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        *chain,
        *[base] * 40,
        *outliers,
    ]
    texts += [
        replace_random_words(text, 6, seed)
        for seed, text in enumerate(outliers, start=200)
    ]
    texts += [replace_random_words(base, seed % 10, seed) for seed in range(60)]
    texts += [
        generate_text(40_000, 3),
        replace_random_words(generate_text(40_000, 3), 100, 0),
    ]
    n_shared = int(100 * float(similarity))
    for seed, n in ((4, 100), (4, n_shared), (5, 100), (5, n_shared - 1)):
        texts.append(generate_text(n + n_words - 1, seed))
    docs = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    docs_df = create_documents_df(spark, docs)
    actual = near_duplicates.group_near_duplicates(docs_df, n_words, float(similarity))
    expected = brute_force.build_near_duplicate_report(docs, n_words, similarity)
    assert_rows_equal(actual, expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (4, "a b"),
        (4, "c"),
        (None, "d"),
        (5, None),
    ]
    docs = create_documents_df(spark, rows).withColumn("kept", F.lit("mine"))
    expected = [(3, "A  b"), (4, "c"), (None, "d"), (5, None)]
    assert_rows_equal(
        near_duplicates.drop_near_duplicates(docs), [(*row, "mine") for row in expected]
    )


def test_deduplication_keeps_one_row_when_ids_tie_or_are_null(spark):
    base_texts = {7: generate_text(300, 0), None: generate_text(300, 1)}
    rows = [
        (doc_id, replace_random_words(text, n, n))
        for doc_id, text in base_texts.items()
        for n in range(3)
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        create_documents_df(spark, [*rows, (8, base_texts[7])])
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [(7,), (None,)])


def test_near_duplicate_job_matches_brute_force(spark, medium_dir):
    expected = brute_force.build_near_duplicate_report(
        read_document_texts(medium_dir), 3, "0.85"
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_dir), expected)


def create_vectors_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def test_vector_groups_match_brute_force_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(200, 24))
    perturbed = base[np.r_[np.zeros(200, int), 1:100]] + rng.normal(0, 0.27, (299, 24))
    vectors = rng.permutation(
        np.vstack([base, perturbed, perturbed[[0] * 30], 3 * base[150:160]])
    )
    actual = vector_duplicates.group_similar_vectors(
        create_vectors_df(spark, enumerate(vectors.tolist()))
    )
    assert_rows_equal(actual, brute_force.build_vector_duplicate_report(vectors, 0.95))


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (None, [-1.0, 0.0]), *enumerate(invalid_vectors)]
    expected = [(20, 3, 20, True)] * 2 + [(None, 3, 20, False), (21, 3, 20, False)]
    expected += [(i, 0, i, True) for i in (22, None, *range(len(invalid_vectors)))]
    assert_rows_equal(
        vector_duplicates.group_similar_vectors(create_vectors_df(spark, rows)),
        expected,
    )


@pytest.mark.parametrize("n_vectors", [0, 10**5, 10**10])
def test_lsh_recall_at_threshold_holds_for_any_corpus_size(n_vectors):
    lsh = vector_duplicates.HyperplaneLsh.plan(n_vectors, 0.95, miss_rate=0.01, seed=0)
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(3000, 64, 2))).Q
    pair = axes[..., 0], axes @ [0.95, np.sqrt(1 - 0.95**2)]
    left_signatures, right_signatures = (
        lsh.signatures(vectors, range(lsh.n_tables)) for vectors in pair
    )
    assert (left_signatures == right_signatures).any(axis=1).mean() > 0.98
