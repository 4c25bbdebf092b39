"""Batches that store arrays once per place and per year match fully denormalized rows."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lumenfold.models.trees.binning import FeatureBins
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.imputation import approx_medians, exact_medians
from lumenfold.operators.shared_values import forward_fill, decode_dictionaries
from lumenfold.plans.features import STANDARD_FEATURES, derive_features
from lumenfold.sources.tables import read_train_eval
from tests.helpers import assert_same_rows


def test_shared_arrays_match_denormalized_rows(spark, awkward_dir, tiny_slices):
    readings = read_train_eval(spark, awkward_dir)
    predicate = "obs_year IS NULL OR mean_light > 3"
    features = derive_features(readings).arranged_as(STANDARD_FEATURES)
    batches = features.batches(readings, predicate)
    assert_same_rows(batches.rows(), features.add_to(readings).where(predicate))
    n_rows, n_populated = batches.frame.selectExpr(
        "count(*)", "count_if(size(all_pc) > 0)"
    ).first()
    assert features.places.any_hot and n_populated < n_rows / 3
    assert not batches.frame.schema["all_pc"].nullable


def test_forward_fill_crosses_batches_but_not_keys():
    values = [[1.0], None, None, [None], None]
    batch = pa.record_batch({"key": [7, 7, 7, None, None], "x": values})
    batch = batch.append_column("first", batch["x"].is_valid())
    filled = forward_fill(
        [batch[:1], batch[1:2], batch[:0], batch[2:]], "key", "first", ["x"]
    )
    assert (
        pa.concat_batches(list(map(decode_dictionaries, filled)))["x"].to_pylist()
        == [[1.0]] * 3 + [[None]] * 2
    )
    for incomplete_batches in ([batch[1:]], [batch[:2], batch[4:]]):
        with pytest.raises(ValueError, match="do not follow"):
            list(forward_fill(incomplete_batches, "key", "first", ["x"]))


def test_bins_and_medians_do_not_materialize_shared_values_per_row():
    rng = np.random.default_rng(0)
    inputs = FeatureSet({"x": [f"x{n}" for n in range(50)]})
    values = rng.normal(size=(300, 50)).round(2)
    values[values > 1], values[:, 0], values[-1] = np.nan, np.nan, 1e9
    # The last dictionary entry is unused, and a third of all rows reference the first.
    indices = rng.integers(-150, 299, 40_000).clip(0)
    batch = pa.record_batch(
        {"x": pa.DictionaryArray.from_arrays(indices, values.tolist())}
    )

    def compute_stats(batch):
        table = pa.Table.from_batches([batch[:9_000], batch[9_000:]])
        batches = SimpleNamespace(
            gathered=lambda: batches, summarize=lambda func, *_: func(table)
        )
        batches.summary_levels = 1
        bins = FeatureBins.fit(batches, inputs, 16)
        medians = exact_medians(batches, inputs, max_fetched=1), approx_medians(
            batches, inputs
        )
        return bins.edges.tolist(), bins.of_batch(batch, inputs).tobytes(), medians

    expected = compute_stats(decode_dictionaries(batch))
    tracemalloc.start()
    actual, (_, peak_bytes) = compute_stats(batch), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == expected and peak_bytes < decode_dictionaries(batch).nbytes / 2
