"""Reusing cached bins across labels and folds produces the same trees as rebinning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenfold.models.base import Examples
from lumenfold.models.trees import training
from lumenfold.models.trees.binning import FeatureBins
from lumenfold.models.trees.blocks import Block
from lumenfold.models.trees.ensemble import members_to_table
from lumenfold.models.trees.growth import TreeConstraints
from lumenfold.models.trees.learners import BoostedTrees
from lumenfold.operators.feature_set import FeatureSet

BOOSTER = BoostedTrees(n_trees=1, rate=0.5, shape=TreeConstraints(max_depth=2))
INPUT_FEATURES = FeatureSet.of("x", "wave")


def add_wave_feature(rows):
    return rows.withColumn("wave", F.sin("x"))


def make_examples(spark, n_rows):
    """Build examples in two partitions, leaving every tenth row unlabelled for prediction."""
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "id % 10 > 0 AS is_train",
        "id AS row_id",
        "double(nullif(id % 97, 5)) AS x",
        "if(id % 10 > 0, int(id % 2), NULL) AS fold",
        "if(id % 10 > 0, 3 + sin(id % 97) + id % 7 / 9, NULL) AS label",
    )
    return Examples(df, INPUT_FEATURES, add_wave_feature, n_folds=2)


def assert_same_trees(actual, examples):
    expected = BOOSTER.fit(
        Examples(
            add_wave_feature(examples.rows), examples.inputs, n_folds=examples.n_folds
        )
    )
    assert members_to_table(actual.members).equals(members_to_table(expected.members))


@pytest.fixture
def binnings(monkeypatch):
    fit, calls = FeatureBins.fit, []
    monkeypatch.setattr(
        FeatureBins, "fit", lambda *args: calls.append(args) or fit(*args)
    )
    return calls


@pytest.mark.parametrize("copied_bytes", [2**27, 0], ids=["copied", "spread"])
def test_bins_are_reused_when_labels_and_folds_change(spark, binnings, copied_bytes):
    session = spark.newSession()
    session.conf.set(training.MAX_REPLICATED_BYTES_CONF, str(copied_bytes))
    original = make_examples(session, 180_000)
    updates = {
        "fold": F.expr("int((fold + row_id) % 3)"),
        "label": F.expr("label * nvl(x, 9)"),
    }
    relabelled = original.with_rows(
        original.rows.repartition(3).withColumns(updates), n_folds=3
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with original.lasting_cache:
        BOOSTER.fit(original)
        actual = BOOSTER.fit(relabelled)
    assert len(binnings) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert_same_trees(actual, relabelled)


def test_has_stored_inputs_is_false_when_feature_set_changes(spark):
    examples = make_examples(spark, 10)
    stacked = examples.with_rows(examples.rows.withColumn("base", F.col("label")))
    assert stacked.has_stored_inputs
    assert not stacked.with_inputs(
        INPUT_FEATURES + FeatureSet.of("base")
    ).has_stored_inputs
    assert not stacked.with_inputs(FeatureSet.of("x")).has_stored_inputs


def test_block_aligns_labels_by_key_and_rejects_mismatched_keys():
    def make_block(keys, labels):
        keys, labels = np.array(keys), np.array(labels)
        return Block.pack(lambda _: keys.astype(np.uint8), 1, labels, labels % 2, keys)

    relabelled = make_block([3, 1, 2], [0, 0, 0]).labelled_like(
        make_block([1, 2, 3], [11, 20, 31])
    )
    assert list(relabelled.labels) == [31, 11, 20] and list(relabelled.folds) == [
        1,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="rows that were binned"):
        relabelled.labelled_like(make_block([1, 2, 4], [0, 0, 0]))
