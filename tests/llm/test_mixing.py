"""Tests for source mixing against iterative budget redistribution and a full per-source sort."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lumenfold.llm import mixing, queries
from lumenfold.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from lumenfold.sources.tables import create_small_df
from tests.helpers import get_physical_plan
from tests.llm.samples import assert_rows_equal

SCHEMA = "doc_id long, source string, size long, quality double"


def create_weights_df(spark, weights):
    return create_small_df(spark, weights, "source string, weight double")


def reference_mixture_targets(sizes, weights, budget, max_epochs=3):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights.get(s)}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        for source in uncapped:
            targets[source] += budget * weights[source] / total_weight
        excess = {s: targets[s] - max_epochs * sizes[s] for s in uncapped}
        if not (over_cap := {source for source in uncapped if excess[source] > 0}):
            break
        budget, uncapped = (
            sum(excess[source] for source in over_cap),
            uncapped - over_cap,
        )
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return targets


def summed(rows, column):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed data: one source has a third of the rows; small ones reach the epoch cap in turn."""
    rng = np.random.default_rng(0)
    counts = {
        "hot": 3_000,
        "b": 2_500,
        None: 2_500,
        "c": 750,
        "d": 400,
        "é": 30,
        "one": 1,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes = rng.lognormal(3, 1.2, len(sources)).astype(int).tolist()
    qualities = rng.choice([1e-6, 0.5, 1, 40], len(sources)).tolist()
    rows = [*zip(range(len(sources)), sources, sizes, qualities), (-1, "blank", 0, 1.0)]
    return create_small_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("share, max_broadcast", [(1, 2**20), (1.7, 0), (4, 2**20)])
def test_mix_matches_full_sort_per_source(
    spark, docs, share, max_broadcast, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", max_broadcast)
    weights = {
        "hot": 1.0,
        None: 3.0,
        "c": 2.5,
        "d": 2.0,
        "é": 3.0,
        "one": 1.0,
        "blank": 9.0,
    }
    sampling_key = mixing._log_sampling_key(
        *map(F.col, ("doc_id", "size", "quality")), seed=5
    )
    weights_df = create_weights_df(
        spark, [*weights.items(), ("absent", 4.0), ("b", math.nan), ("c", None)]
    )
    keyed_df = docs.withColumn("key", sampling_key).repartition(5)
    mixed_df = mix_sources(keyed_df, weights_df, share, seed=5, quality="quality")
    assert ("BroadcastHashJoin" in get_physical_plan(mixed_df)) == bool(max_broadcast)

    actual = sorted(mixed_df.collect(), key=lambda row: row.key)
    sizes = summed(actual, "size")
    targets = reference_mixture_targets(sizes, weights, share * sum(sizes.values()))
    remaining_budget = {
        source: round(target) % (sizes[source] or 1)
        for source, target in targets.items()
    }
    assert len(actual) == docs.count()
    for row in actual:
        sampled_size = min(row.size, remaining_budget[row.source])
        remaining_budget[row.source] -= sampled_size
        assert row.source_size == sizes[row.source]
        assert math.isclose(row.target, targets[row.source])
        assert row.epochs == round(row.target) // (row.source_size or 1)
        assert row.taken == row.epochs * row.size + sampled_size <= 3 * row.size


def test_first_draw_probability_is_proportional_to_quality(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "id DIV 3 AS source",
        "10 AS size",
        "array(1, 2, 7)[int(id % 3)] AS quality",
    )
    mixed_df = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), share=1 / 3, quality="quality"
    )
    sampling_rates = dict(
        mixed_df.groupBy("quality").agg(F.avg("taken") / 10).collect()
    )
    assert sampling_rates == pytest.approx({1: 0.1, 2: 0.2, 7: 0.7}, abs=0.025)


def test_mix_and_explode_epochs_handle_edge_case_rows(spark):
    rows = [(1, "same", 10, None)] * 4 + [
        (2, "poor", 10, 0.0),
        (3, "poor", 10, math.nan),
    ]
    rows += [(None, "poor", 10, math.inf), (4, "poor", None, 1.0), (5, "poor", -3, 1.0)]
    weights_df = create_weights_df(
        spark, [("same", 25.0), ("same", 25.0), ("poor", 55.0)]
    )
    docs = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS rest", "0 AS taken"
    )
    mixed_df = mix_sources(docs, weights_df, share=1.5, quality="quality")
    expected = [(1, 12)] * 4 + [(2, 15), (3, 20), (None, 20), (4, 0), (5, 0)]
    assert_rows_equal(
        mixed_df.where("rest = 'mine'").select("doc_id", "taken"), expected
    )
    expected_epochs = [
        (i, epoch, min(10, n - 10 * epoch))
        for i, n in expected
        if n
        for epoch in (0, 1)
    ]
    assert_rows_equal(
        explode_epochs(mixed_df).select("doc_id", "epoch", "length"), expected_epochs
    )


def test_cyclic_weights_follow_code_point_order_across_partitions(spark):
    names = ["", "B", "a", "a10", "a2", "é", "\uffff", "😀", None]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = create_small_df(
        session, [(name,) for name in names[::-1] * 2], "source string"
    )
    assert_rows_equal(assign_cyclic_weights(docs, [1, 2, 3]), zip(names, [1, 2, 3] * 3))


def test_source_mix_job_meets_targets_without_python_udfs(
    spark, medium_dir, odd_corpus
):
    for data_dir, max_copies in ((medium_dir, 1), (odd_corpus, 3)):
        docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        docs = [
            d | {"size": len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))}
            for d in docs
        ]
        sizes = summed(docs, "size")
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
        targets = reference_mixture_targets(sizes, weights, sum(sizes.values()))

        mixed_df = queries.source_mix(spark, data_dir)
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
        expected = [(doc["doc_id"], doc["size"], sizes[doc["source"]]) for doc in docs]
        assert_rows_equal(mixed_df.select("doc_id", "size", "source_size"), expected)
        actual = mixed_df.collect()
        assert {row.source: row.target for row in actual} == pytest.approx(targets)
        assert summed(actual, "taken") == pytest.approx(targets, abs=max_copies - 0.5)
        assert all(0 <= row.taken <= 3 * row.size for row in actual)
