"""Naive pandas and NumPy reference implementations of the features and ridge regression."""

import numpy as np
import pandas as pd

from tests.helpers import read_pandas

LIGHT_COLS = ["mean_light", "sum_light"]
MEASURE_COLS = [*LIGHT_COLS, "area"]
RAW_FEATURE_COLS = ["obs_year", *LIGHT_COLS]
COMPONENTS_PER_BLOCK = {"all": 64, "area": 16, "mean_light": 16, "sum_light": 16}


def load_raw_rows(data_dir):
    """Load both datasets in file order, adding labels and ``place_id % 5`` folds."""
    datasets = [(True, "light_train"), (False, "light_eval")]
    df = pd.concat(
        [
            read_pandas(data_dir, name).sort_values("row_id").assign(is_train=is_train)
            for is_train, name in datasets
        ],
        ignore_index=True,
    )
    is_valid = df.place_id.notna() & np.isfinite(df.land_price) & (df.land_price > -1)
    return df.assign(
        label=np.log1p(df.land_price.where(is_valid)),
        fold=(df.place_id % 5).where(is_valid).astype(float),
    )


def add_area(df):
    df = df.replace([np.inf, -np.inf], np.nan)
    return df.assign(area=df.sum_light / (df.mean_light + 0.001).replace(0, np.nan))


def build_history_matrix(df):
    """Pivot to one row per place and one column per (measure, year), with NaN for missing values."""
    pivoted_df = (
        df.groupby(["place_id", "obs_year"])[sorted(MEASURE_COLS)].mean().unstack()
    )
    return pivoted_df.dropna(how="all").dropna(how="all", axis=1).sort_index(axis=1)


def standardize(matrix, fitted_on=None):
    fit_df = (matrix if fitted_on is None else fitted_on).fillna(0)
    std = fit_df.std(ddof=0).where(fit_df.nunique() > 1)
    return (
        (matrix.reindex(columns=fit_df.columns).fillna(0) - fit_df.mean()) / std
    ).fillna(0)


def select_block(z, block):
    return z if block == "all" else z[[block]]


def compute_principal_axes(z, n_components):
    """Return the top principal axes as rows, and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(z.to_numpy(), full_matrices=False)
    n_components = min(n_components, z.shape[1], len(z) - 1)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[:n_components], (
        singular_values**2 / (singular_values**2).sum()
    )[:n_components]


def _compute_group_statistics(df, group_col, suffix):
    for measure in MEASURE_COLS:
        groups = df.groupby(group_col)[measure]
        stats = groups.agg(["min", "max", "median", "mean", "std", "var"])
        stats = stats.assign(
            **{f"q{p}": groups.quantile(p / 100) for p in (25, 50, 75)}
        )
        stats = stats.assign(
            range=stats["max"] - stats["min"], iqr=stats.q75 - stats.q25
        )
        for stat_name in stats:
            yield f"{measure}_{stat_name}_by_{suffix}", _lookup_by_key(
                stats[stat_name], df[group_col]
            )


def _lookup_by_key(values_by_key, keys):
    lookup = values_by_key.to_dict()
    return np.array([lookup.get(key, np.nan) for key in keys], dtype=float)


def _compute_history_features(df):
    for measure in LIGHT_COLS:
        history_by_place, lags, prior_means = {}, [], []
        for place_id, value in zip(df.place_id, df[measure]):
            history = (
                [] if pd.isna(place_id) else history_by_place.setdefault(place_id, [])
            )
            lags.append((history[::-1] + [np.nan] * 21)[:21])
            prior_means.append(
                np.nan if np.isnan(lags[-1][0]) else np.nansum(history) / len(history)
            )
            history.append(value)
        yield f"{measure}_prior_mean", prior_means
        for k, lag in enumerate(np.transpose(lags), start=1):
            yield f"{measure}_lag_{k}", lag
            yield f"{measure}_diff_{k}", df[measure].to_numpy() - lag


def _compute_place_features(df):
    matrix = build_history_matrix(df)
    for measure, year in matrix:
        yield f"{measure}_at_{int(year)}", matrix[measure, year]
    for block, n_components in COMPONENTS_PER_BLOCK.items():
        z = select_block(standardize(matrix), block)
        for i, axis in enumerate(compute_principal_axes(z, n_components)[0]):
            yield f"{block}_pc_{i:03}", z @ axis
    for measure in MEASURE_COLS:
        correlations = {
            place_id: np.corrcoef(group.obs_year, group[measure])[0, 1]
            for place_id, group in df.dropna(subset=["obs_year", measure]).groupby(
                "place_id"
            )
            if group.obs_year.nunique() > 1 and group[measure].nunique() > 1
        }
        yield f"{measure}_corr_year", pd.Series(correlations)


def build_feature_table(df):
    """Build a table with one column per available feature. ``df`` must be in file order."""
    df = add_area(df)
    saturated_counts = _lookup_by_key(
        df[df.mean_light == 63].groupby("place_id").size(), df.place_id
    )
    return pd.DataFrame(
        {
            **{name: df[name].to_numpy(float) for name in [*RAW_FEATURE_COLS, "area"]},
            **dict(_compute_group_statistics(df, "place_id", "place")),
            **dict(_compute_group_statistics(df, "obs_year", "year")),
            **dict(_compute_history_features(df)),
            **{
                name: _lookup_by_key(values, df.place_id)
                for name, values in _compute_place_features(df)
            },
            "saturated_count": np.nan_to_num(saturated_counts),
        }
    )


def compute_medians(df):
    medians = df.apply(
        lambda column: np.median(column.dropna()) if column.count() else 0.0
    )
    return medians.where(np.isfinite(medians), 0.0)


def filled(df, fit_mask):
    return (
        df.where(np.isfinite(df)).fillna(compute_medians(df[fit_mask])).to_numpy(float)
    )


def fit_ridge(inputs, labels, alpha):
    """Return the ridge intercept and weights, solved as least squares on penalty-augmented data."""
    std = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0), np.inf)
    z = (inputs - inputs.mean(axis=0)) / std
    n_features = inputs.shape[1]
    design_matrix = np.vstack([z, np.sqrt(alpha) * np.eye(n_features)])
    target = np.concatenate([labels - labels.mean(), np.zeros(n_features)])
    weights = np.linalg.lstsq(design_matrix, target)[0] / std
    return labels.mean() - weights @ inputs.mean(axis=0), weights


def predict_ridge_oof(inputs, labels, folds, alpha):
    """Return out-of-fold predictions for folds 0-4, and the mean across folds for all other rows."""
    labels, folds = np.asarray(labels, float), np.asarray(folds, float)
    fold_predictions = []
    for fold in range(5):
        train_mask = np.isfinite(labels) & (folds != fold)
        intercept, weights = fit_ridge(inputs[train_mask], labels[train_mask], alpha)
        fold_predictions.append(intercept + inputs @ weights)
    return np.select(
        [folds == fold for fold in range(5)],
        fold_predictions,
        np.mean(fold_predictions, axis=0),
    )


def rmse(predictions, labels):
    return float(
        np.sqrt(np.nanmean((np.asarray(predictions) - np.asarray(labels)) ** 2))
    )
