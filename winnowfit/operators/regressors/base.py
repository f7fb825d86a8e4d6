"""Base classes and helpers for fitting and applying multiple regression models at once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from winnowfit.catalog import Params
from winnowfit.errors import InvalidInput
from winnowfit.operators.blocks import HOLDOUT, Block
from winnowfit.operators.partials import MAX_SHARED_BYTES, validate_shared_size
from winnowfit.operators.rows import Rows, SparkRows
from winnowfit.sources.storage import Location

PREDICTIONS_SCHEMA = "trial int, fold int, row_id bigint, y_true double, y_pred double"

# Maps a block to out-of-fold predictions of shape (trials, rows).
Predictor = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class Trial:
    """An algorithm, its parameters and a feature subset. ``facts`` holds any metadata from the latest fit."""

    algo: str
    columns: tuple[int, ...]
    params: Params
    facts: dict[str, Any] = field(default_factory=dict, compare=False)

    @property
    def record(self) -> Params:
        return {**self.params, **self.facts}


@dataclass(frozen=True)
class FittedPredictor:
    """A predictor with fit metadata for each variant, such as the number of training passes."""

    predict: Predictor
    facts: Sequence[Params]

    def __call__(self, block: Block) -> np.ndarray:
        return self.predict(block)


def get_folds_with_holdout(rows: Rows) -> list[int]:
    """Return the fold IDs for out-of-fold models, plus ``HOLDOUT`` for the refit that scores holdout rows."""
    return [*range(rows.folds), HOLDOUT]


def group_trial_indices(
    trials: Sequence[Trial], key: Callable[[Trial], Hashable]
) -> list[list[int]]:
    """Group trial indices by ``key``, which identifies the trials that can share a fit."""
    groups = defaultdict(list)
    for index, trial in enumerate(trials):
        groups[key(trial)].append(index)
    return list(groups.values())


def build_prediction_batch(
    trial_index: int, block: Block, predictions: np.ndarray
) -> pa.RecordBatch:
    trial_indices = np.full(len(block), trial_index, np.int32)
    folds = block.fold.astype(np.int32)
    return pa.record_batch(
        [trial_indices, folds, block.row_id, block.y, predictions],
        names=["trial", "fold", "row_id", "y_true", "y_pred"],
    )


class Learner(ABC):
    @abstractmethod
    def fit(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> Predictor:
        """Fit every trial once per entry of ``folds``, excluding that fold from training."""

    def squared_errors(self, rows: Rows, trials: Sequence[Trial]) -> np.ndarray:
        """Return the sum of squared out-of-fold errors for each trial and fold."""
        folds = range(rows.folds)
        predictor = self.fit(rows, trials, folds)
        if isinstance(rows, SparkRows):
            _validate_predictor_size(predictor)

        def sum_squared_errors(block: Block) -> np.ndarray:
            errors = (predictor(block) - block.y) ** 2
            return np.column_stack(
                [errors[:, block.fold == fold].sum(axis=1) for fold in folds]
            )

        return rows.total(sum_squared_errors, 8 * len(trials) * rows.folds)

    def predictions(
        self, train_rows: SparkRows, scoring_rows: SparkRows, trials: Sequence[Trial]
    ) -> DataFrame:
        """Return predictions for all trials in one scan of ``scoring_rows`` (training and holdout rows)."""
        return apply_predictor(
            scoring_rows,
            self.fit(train_rows, trials, get_folds_with_holdout(train_rows)),
        )

    def store(self, rows: SparkRows, trial: Trial, model_dir: Location) -> None:
        """Fit a trial on all rows and save the model to ``model_dir``, which must be empty."""
        write_pickle(self.fit(rows, [trial], [HOLDOUT]), model_dir / "predictor.pickle")

    def stored_predictions(
        self, model_dir: Location, scoring_rows: SparkRows
    ) -> DataFrame:
        """Load the model saved by ``store`` and return its predictions for holdout rows."""
        return apply_predictor(
            scoring_rows, read_pickle(model_dir / "predictor.pickle")
        )


def write_pickle(obj: object, path: Location) -> None:
    pickled = cloudpickle.dumps(obj)
    validate_shared_size(len(pickled), "the fitted model")
    path.write_bytes(pickled)


def read_pickle(path: Location) -> Any:
    """Load a pickled object. Unpickling can execute arbitrary code, so only read trusted files."""
    return cloudpickle.loads(path.read_bytes(MAX_SHARED_BYTES))


def apply_predictor(rows: SparkRows, predictor: Predictor) -> DataFrame:
    """Apply fitted models on the executors and return a DataFrame with ``PREDICTIONS_SCHEMA``."""
    _validate_predictor_size(predictor)

    def predict_block(block: Block) -> Iterator[pa.RecordBatch]:
        for trial_index, predictions in enumerate(predictor(block)):
            yield build_prediction_batch(trial_index, block, predictions)

    return rows.flat_map(predict_block, PREDICTIONS_SCHEMA)


def _validate_predictor_size(predictor: Predictor) -> None:
    validate_shared_size(len(cloudpickle.dumps(predictor)), "the fitted models")


class TableLearner(Learner):
    """A learner that keeps its models in Spark and exposes only a DataFrame of predictions."""

    @abstractmethod
    def predict_folds(
        self,
        train_rows: SparkRows,
        scoring_rows: SparkRows,
        trials: Sequence[Trial],
        folds: Sequence[int],
    ) -> DataFrame:
        """Predict each fold of ``scoring_rows`` with models trained without it, using ``PREDICTIONS_SCHEMA``."""

    def fit(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> Predictor:
        raise InvalidInput(
            f"the models of {trials[0].algo} cannot be gathered; ask for their predictions"
        )

    def squared_errors(self, rows: Rows, trials: Sequence[Trial]) -> np.ndarray:
        if not isinstance(rows, SparkRows):
            return super().squared_errors(rows, trials)
        grouped_predictions = self.predict_folds(
            rows, rows, trials, range(rows.folds)
        ).groupBy("trial", "fold")
        errors = np.zeros((len(trials), rows.folds))
        for trial_index, fold, error in grouped_predictions.agg(
            F.sum((col("y_pred") - col("y_true")) ** 2)
        ).collect():
            errors[trial_index, fold] = error
        return errors

    def predictions(
        self, train_rows: SparkRows, scoring_rows: SparkRows, trials: Sequence[Trial]
    ) -> DataFrame:
        return self.predict_folds(
            train_rows, scoring_rows, trials, get_folds_with_holdout(train_rows)
        )


class IterativeLearner(Learner):
    """A multi-pass learner. Trials with equal values for the ``separate_by`` parameters share their passes."""

    separate_by: tuple[str, ...] = ()

    def fit_key(self, params: Params) -> Hashable:
        return tuple(map(params.get, self.separate_by))

    @abstractmethod
    def fit_variants(
        self, rows: Rows, variants: Sequence[Params], folds: Sequence[int]
    ) -> Predictor:
        """Fit compatible parameter sets in shared passes, using all features of ``rows``."""

    def fit(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> Predictor:
        """Group the trials that can share passes and run ``fit_variants`` on the groups concurrently."""
        groups = group_trial_indices(
            trials, lambda trial: (trial.columns, self.fit_key(trial.params))
        )

        def fit_group(indices: list[int]) -> Predictor:
            variants = [trials[index].params for index in indices]
            return self.fit_variants(
                rows.select(trials[indices[0]].columns), variants, folds
            )

        predictors = rows.fit_each(fit_group, groups)
        for indices, predictor in zip(groups, predictors):
            for index, metadata in (
                zip(indices, predictor.facts)
                if isinstance(predictor, FittedPredictor)
                else ()
            ):
                trials[index].facts.update(metadata)

        def predict(block: Block) -> np.ndarray:
            predictions = np.empty((len(trials), len(block)))
            for indices, predictor in zip(groups, predictors):
                predictions[indices] = predictor(
                    block.select(trials[indices[0]].columns)
                )
            return predictions

        return predict
