"""Run the experiment: CSV files in; feature tables, a leaderboard and price files out."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lumenfold.operators.folds import FOLD_SEED
from lumenfold.plans.experiment import run_experiment
from lumenfold.schema import N_FOLDS, TRAIN_FOLDER
from lumenfold.sources.reports import rank_models


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lumenfold", description=__doc__)
    add = parser.add_argument
    add(
        "--input",
        required=True,
        help="folder of CSV data sets, or a Parquet table of their lines",
    )
    add(
        "--output",
        required=True,
        help="folder for the models, and for each run's reports",
    )
    add("--force", action="store_true", help="refit models that are finished already")
    add("--simple", action="store_true", help="fit only the seed-averaged main booster")
    add(
        "--trees",
        dest="n_trees",
        type=int,
        help="boost with fewer trees, at a higher rate",
    )
    add(
        "--stop-early",
        action="store_true",
        help="let each booster find its number of trees",
    )
    add(
        "--folds",
        dest="n_folds",
        type=int,
        default=N_FOLDS,
        help="folds of places (%(default)s)",
    )
    add(
        "--fold-seed",
        type=int,
        default=FOLD_SEED,
        help="shuffles the places (%(default)s)",
    )
    add(
        "--no-shuffle",
        dest="fold_seed",
        action="store_const",
        const=None,
        help="folds in order",
    )
    add(
        "--iterations",
        type=int,
        default=1,
        help="fits in all; later ones add pseudo-labels",
    )
    add(
        "--train-folder",
        default=TRAIN_FOLDER,
        help="the data set with prices (%(default)s)",
    )
    add("--evaluation-folder", help="the data set to be priced (all others)")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the experiment and print each iteration's leaderboard."""
    args = _parse_args(argv)
    spark = (
        SparkSession.builder.appName("lumenfold")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    for iteration in run_experiment(spark, **vars(args)):
        scores = iteration.stack.scores
        print(f"Iteration {iteration.number}: out-of-fold RMSE of ln(1 + price)")
        for rank, name in enumerate(rank_models(scores), start=1):
            score = "none" if scores[name] is None else f"{scores[name]:.5f}"
            print(f"{rank:3}  {name:30} {score}")
        print(f"Its score.csv and prices are in {iteration.reports}")


if __name__ == "__main__":
    main()
