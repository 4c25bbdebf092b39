"""Tests for weighted rendezvous hashing: key distribution, resharding and slot assignment."""

import math
import struct
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lumenfold.llm import queries
from lumenfold.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)
from tests.helpers import get_physical_plan, to_sorted_pandas
from tests.llm.brute_force import encode_utf8
from tests.llm.samples import assert_rows_equal, read_document_texts


def test_selects_shard_with_lowest_rendezvous_score(spark):
    weights = {0: 1, 3: 0.25, 7: 2}

    def compute_score(key, shard):
        # Spark's xxhash64 starts with seed 42, and each argument's hash is the seed for the next.
        key_hash = xxh64_intdigest(
            key.encode(), xxh64_intdigest(struct.pack("<i", 5), 42)
        )
        chained_seed = xxh64_intdigest(struct.pack("<Q", key_hash), 42)
        shard_hash = xxh64_intdigest(struct.pack("<i", shard), chained_seed)
        return -math.log(((shard_hash >> 12) + 0.5) / 2**52) / weights[shard]

    keys_df = spark.range(500).selectExpr(
        "repeat(string(id), if(id = 7, 1000000, 1)) AS key"
    )
    for key, shard in keys_df.select(
        "key", rendezvous_shard("key", weights, seed=5)
    ).collect():
        assert shard == min(
            weights, key=lambda candidate: compute_score(key, candidate)
        )


def test_distribution_follows_weights_and_resharding_moves_minimal_keys(spark):
    weights = {0: 1, 1: 2, 5: 3, 9: 4}
    actual = to_sorted_pandas(
        spark.range(40_000).select(
            rendezvous_shard("id", weights).alias("before"),
            rendezvous_shard("id", weights | {2: 2.5}).alias("grown"),
            rendezvous_shard("id", {0: 1, 1: 2, 9: 4}).alias("shrunk"),
            rendezvous_shard(F.col("id").cast("int"), weights).alias("narrowed"),
        )
    )
    distribution = actual.before.value_counts(normalize=True).to_dict()
    assert distribution == pytest.approx(
        {shard: w / 10 for shard, w in weights.items()}, abs=0.01
    )
    assert set(actual.grown[actual.grown != actual.before]) == {2}
    assert (actual.grown == 2).mean() == pytest.approx(0.2, abs=0.01)
    assert set(actual.before[actual.shrunk != actual.before]) == {5}
    assert actual.narrowed.equals(actual.before)


def test_slots_are_contiguous_and_deterministic_with_hot_key(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id AS run", "1 AS slot"
    )
    first_df, second_df = (
        assign_shards(df.repartition(n), "key", equal_weights(4), ["run"])
        for n in (1, 5)
    )
    assert first_df.columns == ["key", "run", "shard", "slot"]
    assert_rows_equal(first_df, second_df.collect())
    write_shards(first_df, f"{tmp_path}/shards")
    shards = [pd.read_parquet(f"{tmp_path}/shards/shard={shard}") for shard in range(4)]
    assert all(list(shard.slot) == list(range(len(shard))) for shard in shards)
    assert sorted(shard.key.isna().sum() for shard in shards) == [0, 0, 0, 1000]


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        rendezvous_shard("id", weights)


def test_shards_all_edge_case_documents_without_python_udfs(spark, odd_corpus):
    sharded_df = queries.document_shards(spark, odd_corpus)
    assert not any(
        name in get_physical_plan(sharded_df) for name in ("Python", "Arrow", "Pandas")
    )
    expected = [
        (i, len(encode_utf8(t)) + 1, zlib.crc32(encode_utf8(t)))
        for i, t in read_document_texts(odd_corpus)
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    actual = to_sorted_pandas(sharded_df, "shard", "slot")
    assert list(actual.slot) == list(actual.groupby("shard").cumcount())
    assert set(actual.grown_shard[actual.grown_shard != actual.shard]) == {8}
