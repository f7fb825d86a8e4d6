"""Benchmark definitions: selection method keys, algorithm codes, defaults and hyperparameter grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

Params = Mapping[str, Any]
Grid = Mapping[str, Sequence[Any]]

# Feature selection method keys.
METHODS = (
    "lasso",
    "elasticnet",
    "randomforest",
    "lgbm",
    "informationgain",
    "relieff",
    "rfe_svm",
    "rfe_rf",
    "mrmr",
    "kbest_f",
    "boruta",
)

# Regression algorithm codes, and the keyword that selects all of them.
ALGORITHMS = ("DTR", "RFR", "LR", "LAS", "RID", "ENR", "SVR", "MLP", "AD", "GBR", "XGB")
ALL_ALGORITHMS_KEYWORD = "ALL"

# Default run settings.
DEFAULT_SIZES = (100, 200, 400, 600, 800)
DEFAULT_LABEL_COUNT = 6
DEFAULT_FOLDS = 5
DEFAULT_SEED = 42
DEFAULT_BINS = 64
DEFAULT_LIST = "list"
DEFAULT_SET_NAME = "New"

# Hyperparameters used when an algorithm is not tuned. A max_depth of 0 means no limit.
DEFAULT_PARAMS: dict[str, Params] = {
    "DTR": {
        "n_estimators": 1,
        "bootstrap": False,
        "max_depth": 0,
        "max_features": "all",
        "max_bins": DEFAULT_BINS,
    },
    "RFR": {
        "n_estimators": 100,
        "bootstrap": True,
        "max_depth": 0,
        "max_features": "all",
        "max_bins": DEFAULT_BINS,
    },
    "LR": {},
    "LAS": {"alpha": 1.0},
    "RID": {"alpha": 1.0},
    "ENR": {"alpha": 1.0, "l1_ratio": 0.5},
    "SVR": {
        "c": 1.0,
        "epsilon": 0.1,
        "gamma": "scale",
        "kernel": "rbf",
        "centres": 1024,
    },
    "MLP": {
        "activation": "relu",
        "alpha": 0.0001,
        "hidden_layers": "100",
        "max_iter": 200,
    },
    "AD": {
        "learning_rate": 1.0,
        "n_estimators": 50,
        "max_depth": 3,
        "max_bins": DEFAULT_BINS,
    },
    "GBR": {
        "learning_rate": 0.1,
        "n_estimators": 100,
        "max_depth": 3,
        "leaf_penalty": 0.0,
        "max_bins": DEFAULT_BINS,
    },
    "XGB": {
        "learning_rate": 0.3,
        "n_estimators": 100,
        "max_depth": 6,
        "leaf_penalty": 1.0,
        "max_bins": DEFAULT_BINS,
    },
}

# Hyperparameter grids searched during tuning. LR and XGB have no grid and use their defaults.
GRIDS: dict[str, Grid] = {
    "DTR": {
        "criterion": ("squared_error", "absolute_error"),
        "max_depth": (2, 6, 8),
        "max_leaf_nodes": (5, 20, 100),
        "min_samples_leaf": (20, 40, 100),
        "min_samples_split": (10, 20, 40),
    },
    "RFR": {
        "max_depth": (10, 20, 0),
        "max_features": ("sqrt", "log2", "all"),
        "min_samples_leaf": (1, 2),
        "min_samples_split": (2, 5),
        "n_estimators": (50, 100),
    },
    "LAS": {"alpha": (0.01, 0.1, 1.0, 10.0), "max_iter": (5000, 7000, 9000)},
    "RID": {"alpha": (0.01, 0.1, 1.0, 10.0)},
    "ENR": {
        "alpha": (0.001, 0.01, 0.1, 1.0, 10.0),
        "l1_ratio": (0.1, 0.3, 0.5, 0.7, 0.9),
        "max_iter": (5000, 20000),
    },
    "SVR": {
        "c": (1.0, 5.0, 10.0),
        "epsilon": (0.1, 0.2, 0.3),
        "gamma": ("scale", "auto"),
        "kernel": ("rbf", "linear"),
    },
    "MLP": {
        "activation": ("relu", "tanh"),
        "alpha": (0.0001, 0.001),
        "hidden_layers": ("50", "100", "50,50"),
        "max_iter": (5000,),
    },
    "AD": {"learning_rate": (0.01, 0.1, 1.0), "n_estimators": (50, 100, 200)},
    "GBR": {"learning_rate": (0.01, 0.1, 0.2), "n_estimators": (50, 100)},
}


def grid_points(grid: Grid) -> list[Params]:
    """Return all parameter combinations, with the last parameter varying fastest, or ``[]`` for an empty grid."""
    return (
        [dict(zip(grid, values)) for values in product(*grid.values())] if grid else []
    )
