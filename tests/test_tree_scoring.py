"""Tree predictions on dictionary-encoded features match those on a dense feature matrix."""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.shared_values import decode_dictionaries
from tests.test_tree_arrays import make_ensemble
from tests.test_tree_counting import measure_peak_memory


def test_prediction_does_not_materialize_shared_values_per_row():
    rng, n_rows = np.random.default_rng(0), 10_000
    values = [None, np.nan, -np.inf, np.inf, -1e300, 1e300, -1, -0.0, 0.5, 0.75, 2, 3]
    place_features = rng.choice(values, (50, 300)).tolist()
    folds = np.append(np.zeros(3_000, int), rng.integers(-1, 3, n_rows - 3_000))
    columns = {
        "own": rng.choice(values, (n_rows, 2)).tolist(),
        "shared": pa.DictionaryArray.from_arrays(
            rng.integers(5, 50, n_rows), place_features
        ),
        "fold": pa.array(folds, mask=folds < 0),
    }
    inputs = FeatureSet({"own": ["a", "b"], "shared": [f"x{n}" for n in range(300)]})
    batch, models = pa.record_batch(columns), make_ensemble([4, 0, 3, 5])
    members = [replace(member, fold=member.seed % 2) for member in models.members]
    models = replace(models, inputs=inputs, members=members)

    fold0_preds, fold1_preds = (
        models.predict_fold(fold, inputs.matrix(batch)) for fold in (0, 1)
    )
    expected = np.choose(
        folds + 1, [(fold0_preds + fold1_preds) / 2, fold0_preds, fold1_preds, np.nan]
    )
    for row_slice in (slice(None), slice(100, 2_000), slice(5_000, 5_001)):
        actual = models._predict_batch(batch[row_slice]).to_numpy(zero_copy_only=False)
        assert np.array_equal(actual, expected[row_slice], equal_nan=True)
    assert (
        measure_peak_memory(lambda: models._predict_batch(batch))
        < decode_dictionaries(batch).nbytes / 3
    )
