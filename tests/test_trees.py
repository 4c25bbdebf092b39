"""Test boosted trees and random forests against a reference implementation and held-out data."""

from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumenfold.models import presets
from lumenfold.models.base import MAX_MODEL_BYTES_KEY, Examples
from lumenfold.models.runner import (
    cross_predict,
    fit_and_save,
    journal_folder,
    run_model,
)
from lumenfold.models.trees import by_members, by_rows, training
from lumenfold.models.trees.ensemble import members_to_table
from lumenfold.models.trees.growth import TreeConstraints
from lumenfold.models.trees.learners import BoostedTrees, RandomForest
from lumenfold.models.trees.stopping import EarlyStopping
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.plans.stack import STANDARD_MODELS
from lumenfold.queries import ensembles
from lumenfold.sources.journal import CheckpointLog
from tests import brute_force
from tests.helpers import (
    assert_close,
    assert_same_rows,
    to_pandas_in_file_order,
    to_sorted_pandas,
)

N_ROWS = 3_000
SHAPE = TreeConstraints(max_depth=4, max_leaves=7, l2=5.0, min_leaf_weight=15)
BOOSTER = BoostedTrees(n_trees=3, rate=0.5, shape=SHAPE)


@pytest.fixture(scope="module")
def data():
    """Generate low-cardinality data so binning is lossless; two features change every 20 rows."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 6, (N_ROWS, 5)).astype(float)
    x[rng.random(x.shape) < 0.15] = np.nan
    x[:, 3:] = x[::20, 3:].repeat(20, axis=0)
    imputed = np.nan_to_num(x, nan=7)
    labels = imputed[:, 0] * (imputed[:, 3] > 2) + 3 * (x[:, 1] > 2) + imputed[:, 4] / 3
    return x, labels + rng.random(N_ROWS), np.arange(N_ROWS) // 20 % 3


@pytest.fixture(scope="module")
def examples(spark, data):
    x, labels, folds = data
    table = {
        "is_train": np.ones(N_ROWS, bool),
        "row_id": np.arange(N_ROWS),
        "fold": folds.astype("int32"),
        "label": labels,
        **{f"x{i}": pa.array(column, from_pandas=True) for i, column in enumerate(x.T)},
    }
    features = FeatureSet.of(*(f"x{i}" for i in range(5)))
    return Examples(spark.createDataFrame(pa.table(table)), features, n_folds=3)


@pytest.fixture
def spread_rows(spark):
    """Force row-partitioned training by setting the replication size limit to zero."""
    spark.conf.set(training.MAX_REPLICATED_BYTES_CONF, "0")
    yield
    spark.conf.unset(training.MAX_REPLICATED_BYTES_CONF)


@pytest.fixture(params=["copied", "spread"])
def either_plan(request):
    if request.param == "spread":
        request.getfixturevalue("spread_rows")


def reference_tree(x, gradients, hessians, constraints):
    """Return each row's Newton step from a tree grown best-first by exhaustive split search."""

    def leaf_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + constraints.l2)

    splits = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column in x.T
        for threshold in range(6)
        for missing_left in (False, True)
    ]
    leaves = [(0, np.ones(len(x), bool))]
    while len(leaves) < (constraints.max_leaves or np.inf):
        candidates = [
            (
                leaf_score(mask & left) + leaf_score(mask & ~left) - leaf_score(mask),
                leaf,
                split,
            )
            for leaf, (depth, mask) in enumerate(leaves)
            for split, left in enumerate(splits)
            if depth < constraints.max_depth
            and min(hessians[mask & s].sum() for s in (left, ~left))
            >= constraints.min_leaf_weight
        ]
        if not candidates or max(candidates)[0] <= 0:
            break
        _, leaf, split = max(candidates)
        depth, mask = leaves.pop(leaf)
        leaves += [
            (depth + 1, mask & splits[split]),
            (depth + 1, mask & ~splits[split]),
        ]
    steps = (
        -gradients[mask].sum() / (hessians[mask].sum() + constraints.l2)
        for _, mask in leaves
    )
    return sum(mask * step for (_, mask), step in zip(leaves, steps))


def reference_staged_predictions(x, labels, is_train, learner):
    """Yield predictions for all rows at each boosting iteration, starting with zero trees."""
    is_poisson = learner.loss == "poisson"
    link, inv_link = (np.log, np.exp) if is_poisson else (np.asarray, np.asarray)
    scores = np.full(N_ROWS, link(labels[is_train].mean()))
    yield inv_link(scores)
    for _ in range(learner.n_trees):
        hessians = (inv_link(scores) if is_poisson else 1.0) * is_train
        step = reference_tree(
            x, (inv_link(scores) - labels) * is_train, hessians, learner.shape
        )
        scores = scores + learner.rate * (step.clip(-1, 1) if is_poisson else step)
        yield inv_link(scores)


def reference_booster(data, learner, tree_counts=None):
    x, labels, folds = data
    predictions = np.empty(N_ROWS)
    for fold in range(3):
        stages = reference_staged_predictions(x, labels, folds != fold, learner)
        *_, final_stage = islice(stages, tree_counts[fold] + 1 if tree_counts else None)
        predictions[folds == fold] = final_stage[folds == fold]
    return predictions


def reference_search(data, learner, fold):
    x, labels, folds = data
    val_mask, errors = folds == (fold + 1) % 3, []
    for predicted in reference_staged_predictions(
        x, labels, (folds != fold) & ~val_mask, learner
    ):
        errors.append(np.sqrt(np.mean((predicted - labels)[val_mask] ** 2)))
        if len(errors) > np.argmin(errors) + learner.stopping.patience:
            break
    return errors


def relabelled(examples, labels, folds):
    table = examples.rows.orderBy("row_id").toArrow().drop_columns(["label", "fold"])
    table = table.append_column("label", [labels]).append_column(
        "fold", [folds.astype("int32")]
    )
    return examples.with_rows(examples.rows.sparkSession.createDataFrame(table))


@pytest.mark.parametrize(
    "learner",
    [
        BOOSTER,
        replace(BOOSTER, loss="poisson"),
        replace(BOOSTER, shape=TreeConstraints(max_depth=3)),
        replace(BOOSTER, shape=TreeConstraints(max_depth=1)),
    ],
    ids=["best_leaf_first", "poisson", "depth_only", "stumps"],
)
def test_booster_matches_reference_implementation(data, examples, learner, either_plan):
    actual = to_pandas_in_file_order(cross_predict(learner, examples))
    assert_close(actual.prediction, reference_booster(data, learner), rtol=1e-5)


def test_checkpointing_batching_and_tree_aggregation_do_not_change_model(
    data, examples, monkeypatch, spread_rows
):
    monkeypatch.setattr(training, "CHECKPOINT_INTERVAL", 1)
    monkeypatch.setattr(by_rows, "HISTOGRAM_FAN_IN", 3)
    monkeypatch.setattr(by_rows, "MAX_HISTOGRAM_CELLS", 3_000)
    examples = examples.with_rows(examples.rows.repartition(4, "row_id"))
    learner = replace(BOOSTER, n_trees=4, shape=replace(SHAPE, max_depth=4))
    actual = to_pandas_in_file_order(cross_predict(learner, examples))
    assert_close(actual.prediction, reference_booster(data, learner), rtol=1e-5)


def test_training_recovers_from_loss_of_all_cached_blocks(
    spark, data, examples, monkeypatch, either_plan
):
    with_standings = training.Trainer._with_standings
    jsc = spark.sparkContext._jsc

    def evict_cache_and_call(trainer):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return with_standings(trainer)

    monkeypatch.setattr(training.Trainer, "_with_standings", evict_cache_and_call)
    monkeypatch.setattr(training, "CHECKPOINT_INTERVAL", 2)
    learner = replace(
        BOOSTER, n_trees=6, shape=TreeConstraints(max_depth=2), save_every=1
    )
    actual = to_pandas_in_file_order(cross_predict(learner, examples))
    assert_close(actual.prediction, reference_booster(data, learner), rtol=1e-5)
    assert jsc.getPersistentRDDs().isEmpty()


LEARNERS = [
    replace(BOOSTER, n_trees=2, feature_share=0.6, n_seeds=2),
    RandomForest(n_trees=3, shape=TreeConstraints(max_depth=3)),
]


@pytest.mark.parametrize("learner", LEARNERS, ids=["booster", "forest"])
def test_reloaded_models_predict_identically_and_held_out_labels_do_not_leak(
    spark, examples, learner, tmp_path
):
    original_df = fit_and_save(learner, examples, str(tmp_path)).predict(examples)
    assert_same_rows(learner.load(spark, str(tmp_path)).predict(examples), original_df)

    corrupted_df = examples.rows.withColumn(
        "label", F.expr("if(fold = 1, 100 - label, label)")
    )
    refitted = to_pandas_in_file_order(
        cross_predict(learner, examples.with_rows(corrupted_df))
    )
    changed = ~np.isclose(
        refitted.prediction, to_pandas_in_file_order(original_df).prediction
    )
    assert list(changed) == list(refitted.fold != 1)


@pytest.mark.parametrize("learner", LEARNERS, ids=["booster", "forest"])
def test_ensemble_members_are_distinct(examples, learner):
    members = learner.fit(examples).members
    values = {tuple(np.concatenate([tree.value for tree in m.trees])) for m in members}
    assert len(values) == len(members)


@pytest.mark.parametrize("learner", [*LEARNERS, replace(LEARNERS[0], loss="poisson")])
def test_trees_are_bitwise_identical_across_plans_and_partitioning(
    examples, learner, request
):
    jittered = {
        f"x{i}": F.expr(f"x{i} * exp(hash(row_id, {i}) / 1e9)") for i in range(3)
    }
    df = examples.rows.withColumns(jittered)
    replicated = learner.fit(examples.with_rows(df))
    request.getfixturevalue("spread_rows")
    partitioned = learner.fit(examples.with_rows(df.repartition(3, "label")))
    assert members_to_table(partitioned.members).equals(
        members_to_table(replicated.members)
    )


def test_job_count_is_constant_when_replicated_and_one_per_level_when_partitioned(
    spark, examples, request
):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_jobs(n_trees):
        before = scheduler.numTotalJobs()
        replace(BOOSTER, n_trees=n_trees, shape=TreeConstraints(max_depth=2)).fit(
            examples
        )
        return scheduler.numTotalJobs() - before

    assert count_jobs(50) == count_jobs(1)
    request.getfixturevalue("spread_rows")
    assert count_jobs(2) - count_jobs(1) == 2


def test_boosting_stops_when_no_splits_remain(examples):
    constant = examples.with_rows(examples.rows.withColumn("label", F.lit(2.5)))
    fitted = replace(BOOSTER, n_trees=20_000).fit(constant)
    assert {len(member.trees) for member in fitted.members} == {5}
    assert_close(to_sorted_pandas(fitted.predict(constant)).prediction.unique(), [2.5])


def test_early_stopping_ignores_held_out_fold_and_truncates_to_best_iteration(examples):
    shape = TreeConstraints(4, min_leaf_weight=2)
    stopping = EarlyStopping(patience=4, n_trials=2)
    learner = BoostedTrees(n_trees=500, rate=0.5, shape=shape, stopping=stopping)
    noisy_df = examples.rows.withColumn("label", F.expr("label + hash(row_id) / 2e8"))
    corrupted_df = noisy_df.withColumn(
        "label", F.expr("if(fold = 1, 100 * label, label)")
    )

    def fit_tree_values(df, **overrides):
        fitted = replace(learner, **overrides).fit(examples.with_rows(df))
        return [tree.value for tree in fitted.members[1].trees]

    baseline = fit_tree_values(noisy_df)
    assert 2 <= len(baseline) <= 20
    assert_close(
        np.concatenate(fit_tree_values(corrupted_df)), np.concatenate(baseline)
    )
    assert len(fit_tree_values(noisy_df, n_trees=len(baseline) + 2)) == len(baseline)


@pytest.mark.parametrize("loss", ["squared", "poisson"])
def test_early_stopping_matches_reference_and_refits_on_labelled_and_pseudo_labelled_rows(
    spark, data, examples, loss, either_plan, tmp_path
):
    x, labels, folds = data
    is_pseudo_labelled = np.arange(N_ROWS) % 7 == 0
    labels = labels + 60 * np.random.default_rng(1).random(N_ROWS)
    data = x, labels, np.where(is_pseudo_labelled, -1, folds)
    shape = TreeConstraints(max_depth=2)
    stopping = EarlyStopping(patience=2)
    learner = BoostedTrees(
        n_trees=5, rate=0.7, shape=shape, loss=loss, stopping=stopping
    )
    examples = relabelled(examples, *data[1:])
    fit_and_save(learner, examples, str(tmp_path))
    fitted = learner.load(spark, str(tmp_path))
    predictions = fitted.predict(examples)
    report = to_sorted_pandas(fitted.search_report(predictions, 3), "fold")

    curves = [reference_search(data, learner, fold) for fold in range(3)]
    assert min(map(len, curves)) <= learner.n_trees
    assert list(report.n_trees) == [np.argmin(curve) for curve in curves]
    expected = reference_booster(data, learner, list(report.n_trees))
    actual = to_pandas_in_file_order(predictions).prediction
    assert_close(actual[~is_pseudo_labelled], expected[~is_pseudo_labelled], rtol=1e-5)
    for row, curve in zip(report.itertuples(), curves):
        in_fold = data[2] == row.fold
        assert_close(row.watch_rmse, curve, rtol=1e-6)
        assert (row.n_train, row.n_scored) == (sum(~in_fold), sum(in_fold))
        assert_close(
            row.validation_rmse,
            np.sqrt(np.mean((expected - labels)[in_fold] ** 2)),
            1e-6,
        )


def test_early_stopping_selects_zero_trees_without_improvement_or_validation_rows(
    examples,
):
    learner = presets.with_early_stopping(replace(BOOSTER, n_trees=20_000, n_seeds=2))
    constant = examples.with_rows(
        examples.rows.withColumn("label", F.lit(2.5)), n_folds=4
    )
    fitted = learner.fit(constant)
    report = to_sorted_pandas(fitted.search_report(fitted.predict(constant), 4), "fold")
    assert [list(curve) for curve in report.watch_rmse] == [
        [0] * 51,
        [0] * 51,
        [],
        [0] * 51,
    ]
    assert list(report.n_trees) == [0] * 4 and list(report.n_scored) == [1000] * 3 + [0]
    assert_close(report.validation_rmse, [0, 0, 0, np.nan])
    with pytest.raises(ValueError, match="three folds"):
        learner.fit(examples.with_rows(examples.rows.where("fold < 2"), n_folds=2))


class FailingCheckpointLog(CheckpointLog):
    """Simulate an interrupted write that leaves a truncated file after ``n_saves`` saves."""

    n_saves = 3

    def _write(self, path, content):
        self.n_saves -= 1
        super()._write(path, content if self.n_saves >= 0 else content[:100])
        if self.n_saves < 0:
            raise InterruptedError


def run_until_save_fails(learner, examples, model_dir, n_saves=3):
    checkpoint_log = FailingCheckpointLog(
        examples.rows.sparkSession, journal_folder(model_dir)
    )
    checkpoint_log.n_saves = n_saves
    with pytest.raises(InterruptedError):
        run_model(learner, examples, model_dir, journal=checkpoint_log)


def test_interrupted_fit_resumes_from_checkpoint_and_produces_same_model(
    spark, examples, tmp_path, monkeypatch
):
    learner = replace(LEARNERS[0], n_trees=50, rate=0.1, save_every=10)
    model_dir = str(tmp_path)
    run_until_save_fails(learner, examples, model_dir)
    checkpointed = learner.saved_so_far(
        examples, CheckpointLog(spark, journal_folder(model_dir))
    )
    expected = replace(learner, n_trees=30).fit(examples)
    assert members_to_table(checkpointed.members).equals(
        members_to_table(expected.members)
    )

    grow = by_members.MemberParallelTrainer.grow
    tree_indices = set()

    def spy_grow(trainer, pending_trees):
        tree_indices.update(*pending_trees.values())
        return grow(trainer, pending_trees)

    monkeypatch.setattr(by_members.MemberParallelTrainer, "grow", spy_grow)
    resumed = run_model(replace(learner, save_every=7), examples, model_dir).models
    assert tree_indices == set(range(30, 50)) and (
        resumed.n_reused,
        resumed.n_trees,
    ) == (180, 300)
    forced = run_model(
        replace(learner, save_every=50), examples, model_dir, force=True
    ).models
    assert tree_indices == set(range(50)) and forced.n_reused == 0
    assert members_to_table(resumed.members).equals(members_to_table(forced.members))
    assert (
        len(list(CheckpointLog(spark, journal_folder(model_dir)).entries("trees"))) == 1
    )


def test_early_stopping_resumes_from_checkpoint_under_different_plan(
    examples, tmp_path, request
):
    stumps = replace(
        BOOSTER, n_trees=4, shape=TreeConstraints(max_depth=1), save_every=2
    )
    learner = presets.with_early_stopping(stumps)
    model_dir = str(tmp_path)
    uninterrupted = learner.fit(examples)
    run_until_save_fails(learner, examples, model_dir, n_saves=1)
    request.getfixturevalue("spread_rows")
    run_until_save_fails(learner, examples, model_dir, n_saves=2)
    resumed = run_model(learner, examples, model_dir).models
    assert (
        resumed.n_reused == 3 * (4 + 2)
        and resumed.watch_rmse == uninterrupted.watch_rmse
    )
    assert members_to_table(resumed.members).equals(
        members_to_table(uninterrupted.members)
    )


def test_checkpoint_is_not_reused_when_labels_or_settings_change(examples, tmp_path):
    learner = replace(BOOSTER, save_every=1)
    model_dir = str(tmp_path)
    shifted = examples.with_rows(examples.rows.withColumn("label", F.expr("label + 1")))
    for changed_args in ((learner, shifted), (replace(learner, rate=0.4), examples)):
        run_until_save_fails(learner, examples, model_dir, n_saves=1)
        assert run_model(*changed_args, model_dir).models.n_reused == 0


@pytest.mark.parametrize("n_trees", [5, 25, 26])
def test_tree_limit_changes_only_tree_count_and_learning_rate(n_trees):
    for spec in STANDARD_MODELS:
        full, limited = (
            spec.learner.settings(),
            presets.with_tree_limit(spec.learner, n_trees).settings(),
        )
        assert {name for name in full if full[name] != limited[name]} <= {
            "n_trees",
            "rate",
        }
        assert full.get("stopping") is None


def test_caches_bins_once_and_only_scores_after_each_tree(
    examples, monkeypatch, spread_rows
):
    original_cached = training._cached
    cached_types = []

    def spy_cached(rdd, checkpoint):
        cached_types.append(type(rdd.first()).__name__)
        return original_cached(rdd, checkpoint)

    monkeypatch.setattr(training, "_cached", spy_cached)
    replace(BOOSTER, shape=TreeConstraints(max_depth=1)).fit(examples)
    assert cached_types == ["Block", "dict", "dict", "dict"]


def test_model_broadcast_enforces_size_limit_and_is_reused(spark, examples):
    fitted = replace(BOOSTER, n_trees=1).fit(examples)
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_MODEL_BYTES_KEY, "500")
    with pytest.raises(ValueError, match="maxModelBytes"):
        fitted.shared(limited_session)
    assert fitted.shared(spark) is fitted.shared(spark)


def test_poisson_training_ignores_negative_labels(examples):
    learner = replace(BOOSTER, n_trees=1, loss="poisson")
    datasets = (
        examples.with_rows(
            examples.rows.withColumn("label", F.expr(f"if(x2 = 1, {label}, label)"))
        )
        for label in (-0.1, -50)
    )
    first, second = (
        to_pandas_in_file_order(cross_predict(learner, ds)).prediction
        for ds in datasets
    )
    assert_close(first, second)
    assert first.min() > 0


@pytest.mark.parametrize(
    "job",
    [
        ensembles.stacked_trees,
        ensembles.stacked_trees_early_stopping,
        ensembles.stacked_trees_with_features,
    ],
)
def test_stacked_predictions_are_valid_and_meet_rmse_threshold(spark, awkward_dir, job):
    actual = to_sorted_pandas(job(spark, awkward_dir))
    assert actual.row_id.is_unique and np.isfinite(actual.prediction).all()
    assert (
        list(actual.fold.between(0, 4))
        == list(actual.label.notna())
        == list(actual.is_train)
    )
    assert brute_force.rmse(actual.prediction, actual.label) < 0.7 * actual.label.std()


def test_early_stopping_stacker_outperforms_quick_preset(spark, medium_dir):
    quick = to_sorted_pandas(
        ensembles.stacked_trees(spark, medium_dir, n_trees=presets.QUICK_TREES)
    )
    tuned = to_sorted_pandas(
        ensembles.stacked_trees_early_stopping(spark, medium_dir, n_trees=60)
    )
    assert tuned.n_trees[tuned.is_train].between(3, 50).all()
    assert tuned.n_trees[~tuned.is_train].isna().all()
    errors = [brute_force.rmse(df.prediction, df.label) for df in (tuned, quick)]
    assert errors[0] <= errors[1] < 0.7 * quick.label.std()

    report = to_sorted_pandas(ensembles.stacked_trees_search(spark, medium_dir))
    assert list(report.watch_rmse.map(len)) == list(report.n_trees + 51)
    assert (
        np.sqrt(np.average(report.validation_rmse**2, weights=report.n_scored))
        < errors[1]
    )


def test_learning_curve_ends_at_full_model_rmse(data, examples):
    _, labels, folds = data
    curve = to_sorted_pandas(BOOSTER.fit(examples).learning_curve(examples), "fold")
    errors = reference_booster(data, BOOSTER) - labels
    final_rmse = [np.sqrt(np.mean(errors[folds == fold] ** 2)) for fold in range(3)]
    assert_close(
        curve.validation_rmse[curve.n_trees == BOOSTER.n_trees], final_rmse, rtol=1e-5
    )
    assert_close(
        curve.train_rmse[curve.n_trees == 0],
        [labels[folds != f].std() for f in range(3)],
    )
