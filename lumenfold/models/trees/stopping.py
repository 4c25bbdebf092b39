"""Early stopping: choosing the number of trees from the validation error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def best_tree_count(errors: Sequence[float]) -> int:
    """Return the smallest tree count minimizing ``errors`` (indexed from 0 trees); 0 if empty."""
    return int(np.argmin(errors)) if len(errors) else 0


@dataclass(frozen=True)
class EarlyStopping:
    """Choose each fold's number of trees with a search that excludes that fold.

    The search uses one seed, validates on the next fold and trains on the others. It measures the
    validation error after every tree, and stops after ``patience`` consecutive trees without
    improvement. With few locations, a single validation fold is noisy; raise ``n_trials`` to
    validate each trial on a different fold and pool their errors. Pseudo-labels are always used
    for training and never for validation.
    """

    patience: int = 50
    n_trials: int = 1

    def __post_init__(self):
        if min(self.patience, self.n_trials) < 1:
            raise ValueError(
                "A search needs at least one trial and the patience for one tree."
            )

    def watched(self, fold: int, n_folds: int) -> list[int]:
        """Return the validation fold of each trial for ``fold``."""
        if n_folds < max(3, self.n_trials + 1):
            raise ValueError(
                "A search needs at least three folds, and more folds than trials."
            )
        return [(fold + offset) % n_folds for offset in range(1, self.n_trials + 1)]
