"""Test product quantization against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lumenfold.llm import queries, vector_codes
from lumenfold.llm.hilbert_blocks import HilbertBlocks, hilbert_order
from lumenfold.llm.vector_codes import Codebooks, encode_vectors, fit_codebooks
from lumenfold.sources.tables import create_small_df
from tests.helpers import get_physical_plan
from tests.llm.samples import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>, label int"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_embedding_codes(rows):
    def is_valid(vector):
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    rows = sorted(
        (r for r in rows if is_valid(r[1])), key=lambda r: (r[0] is None, r[0], r[1])
    )
    width = 4 * math.ceil(max(len(row[1]) for row in rows) / 4)
    padded = (vector + [0] * (width - len(vector)) for _, vector, _ in rows)
    quantized = np.array([[math.floor(1024 * x) for x in vector] for vector in padded])
    codes, errors, components = [], 0, []
    for points in np.split(quantized, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(squared_distances(points, centroids).argmin(axis=1).tolist())
        errors += squared_distances(points, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors.tolist()):
        error_by_label[label] += error
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), error, *code in zip(rows, errors.tolist(), *codes)
    ]


def assert_job_equals_brute_force(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    expected = reference_embedding_codes(list(zip(*table.to_pydict().values())))
    assert_rows_equal(queries.embedding_codes(spark, str(data_dir)), expected)


@pytest.mark.parametrize(
    "n_dimensions, n_bits", [(1, 4), (2, 5), (3, 3), (6, 2), (2, 8)]
)
def test_consecutive_hilbert_cells_are_adjacent(n_dimensions, n_bits):
    cells = np.array(list(itertools.product(range(2**n_bits), repeat=n_dimensions)))
    path = cells[hilbert_order(cells.T, n_bits)]
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("largest", [1, 127, 128, 5_792, 32_767, 10**8])
@pytest.mark.parametrize(
    "n_points, n_dimensions", [(1, 3), (2_000, 1), (3_001, 2), (500, 16)]
)
def test_blocks_compute_exact_nearest_centroids_and_cluster_sums(
    n_points, n_dimensions, largest
):
    rng = np.random.default_rng(largest)
    points = rng.integers(-largest, largest + 1, (n_points, n_dimensions))
    points[: n_points // 3] = largest
    centroids = np.vstack([-points[:1], points[rng.integers(n_points, size=12)]])
    blocks = HilbertBlocks.of(points)
    expected = squared_distances(points, centroids).argmin(axis=1)
    assert list(blocks.nearest(centroids)) == list(expected)
    clusters = (points[expected == index] for index in range(len(centroids)))
    assert blocks.totals(centroids).tolist() == [
        [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
    ]


def test_bounding_boxes_prune_most_centroids_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (40, 16))
    points = centroids[rng.integers(40, size=40_000)] + rng.integers(
        -3, 4, (40_000, 16)
    )
    candidate_counts = np.array(
        list(map(len, HilbertBlocks.of(points).shortlists(centroids)))
    )
    assert (candidate_counts == 1).mean() > 0.8 and candidate_counts.mean() < 8


def test_rebatching_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(vector_codes, "SLAB_COMPONENTS", 40)
    bounds = itertools.pairwise([0, 3, 3, 28, 30, 34])
    batches = (pa.record_batch({"n": np.arange(*pair)}) for pair in bounds)
    rebatched = [
        batch["n"].to_pylist() for batch in vector_codes._rebatch_vectors(batches, 4)
    ]
    assert list(map(len, rebatched)) == [10, 10, 10, 4] and sum(rebatched, []) == list(
        range(34)
    )


def test_embedding_codes_match_brute_force(spark, sample_dir, odd_corpus):
    for data_dir in (sample_dir, odd_corpus):
        assert_job_equals_brute_force(spark, data_dir)


def test_edge_case_and_duplicate_vectors_across_multiple_files(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(900, 7)).round(2) / 50
    vectors[::3] = vectors[0]
    rows = [
        (900 - i, vector, i % 4 or None) for i, vector in enumerate(vectors.tolist())
    ]
    invalid = [None, [None] * 7, [0.0, math.nan], [math.inf], [-math.inf] * 9]
    rows += [
        (-i, vector, 1) for i, vector in enumerate([*invalid, [], [-1e-9], [40.0] * 7])
    ]
    rows += [(None, [0.5] * 7, 2), (5, [-0.25] * 7, 2), rows[-1]]
    create_small_df(spark, rows, SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_job_equals_brute_force(spark, tmp_path)


def test_saved_codebooks_encode_unseen_vectors_without_shuffle(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(-64, 64, (300, 6)) / 64
    df = create_small_df(
        spark, [(i, v, 0) for i, v in enumerate(vectors.tolist())], SCHEMA
    )
    train_df = df.where("vec_id >= 100")
    unseen_df = df.where("vec_id < 100")
    fitted = fit_codebooks(train_df, n_parts=3, n_entries=32, n_rounds=1, scale=64)
    fitted.save(spark, f"{tmp_path}/codebooks.json")
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks.json")
    encoded_df = encode_vectors(
        unseen_df.selectExpr("*", "1 AS code", "2 AS `a.b`"), codebooks
    )
    assert encoded_df.columns == ["vec_id", "label", "a.b", "code", "error"]
    assert "Exchange" not in get_physical_plan(encoded_df)
    actual = sorted(encoded_df.collect())
    decoded = codebooks.decode(np.array([list(row.code) for row in actual]))
    assert [row.error for row in actual] == list(
        ((64 * (decoded - vectors[:100])) ** 2).sum(axis=1)
    )
    assert np.var(decoded - vectors[:100]) < np.var(vectors) / 10


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(create_small_df(spark, [(1, [1e30] * 4, 0)], SCHEMA))


def test_empty_input_returns_no_codes(spark, empty_corpus):
    assert queries.embedding_codes(spark, empty_corpus).collect() == []
