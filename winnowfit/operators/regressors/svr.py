"""Support vector regression: minimise ``sum(w^2)/2 + C * sum(max(0, |error| - epsilon))``.

The solver is ADMM (Boyd et al. 2011). Per-row dual variables are stored on the executors; each pass
updates them and aggregates them into one vector per model. In the eigenbasis of the feature scatter
matrix the weight update is an elementwise division, so all folds, costs and margins share every pass.
The RBF kernel is linearised with the Nystroem approximation (Williams and Seeger 2001): all rows are
used for training, represented by their similarities to the k-means centres of the full dataset
(Zhang, Tsang and Kwok 2008). The ``centres`` parameter sets the dimension of that feature map.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np

from winnowfit.catalog import Params
from winnowfit.errors import InvalidInput
from winnowfit.operators.blocks import HOLDOUT, Block
from winnowfit.operators.centres import compute_cluster_centres
from winnowfit.operators.moments import Moments
from winnowfit.operators.partials import add
from winnowfit.operators.regressors.base import IterativeLearner, Predictor
from winnowfit.operators.rows import Rows
from winnowfit.operators.state import KEPT_ROWS, RowState

log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 20
_MAX_PASSES = 5000
# With at least this many coefficients across all models, caching the duals each pass is cheaper than recomputing them.
_KEPT_COEFFICIENTS = 2**10
# Rows are mapped in tiles of about this many values so that they fit in the CPU cache.
_TILE_CELLS = 2**17
# Wide matrix products need larger tiles for full throughput: rows per model, and rows for the scatter matrix.
_ROWS_PER_MODEL, _SCATTER_ROWS = 8, 2**11
# Rebalance the step size at this interval, but only during the early passes, to guarantee convergence.
_BALANCE_EVERY, _BALANCE_UNTIL = 5, 200
# Relative duality gap tolerances: one for predictions, and a tighter one when the weights are the output.
_PREDICTION_GAP_TOLERANCE = 1e-3
_WEIGHT_GAP_TOLERANCE = 1e-5

FeatureMap = Callable[[np.ndarray], np.ndarray]


def _centre_features(centre: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x - centre


def _rbf_exponent_terms(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the coefficients of ``[x, |x|^2, 1]`` in the RBF exponent for each centred landmark."""
    return gamma * np.vstack(
        [
            2 * landmarks.T,
            -np.ones(len(landmarks)),
            -np.einsum("ij,ij->i", landmarks, landmarks),
        ]
    )


def _rbf_features(centre: np.ndarray, terms: np.ndarray, x: np.ndarray) -> np.ndarray:
    x = x - centre
    exponent = (
        np.column_stack([x, np.einsum("ij,ij->i", x, x), np.ones(len(x))]) @ terms
    )
    return np.exp(exponent, out=exponent)


def _mapped_moments(feature_map: FeatureMap, block: Block) -> Moments:
    return reduce(
        add, (Moments.of(feature_map(tile.x)) for tile in block.tiles(_SCATTER_ROWS))
    )


@dataclass(frozen=True)
class _FeatureSpace:
    """Mapped features with their ``mean``, and a ``basis`` in which the penalty is a plain sum of
    squares and the scatter matrix is diagonal, with entries ``curvature``."""

    feature_map: FeatureMap
    mean: np.ndarray
    basis: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, rows: Rows, params: Params) -> _FeatureSpace:
        feature_map, basis = _kernel(rows, params)
        moments = rows.total(
            partial(_mapped_moments, feature_map), Moments.size(len(basis))
        )
        curvature, rotation = np.linalg.eigh(basis.T @ moments.scatter @ basis)
        # Pad the curvature to absorb rounding error; overestimating it only shortens the steps.
        curvature = curvature.clip(0) + 1e-15 * curvature.max(initial=0)
        return cls(
            feature_map, moments.summary.mean, basis @ rotation, curvature[:, None]
        )


def _kernel(rows: Rows, params: Params) -> tuple[FeatureMap, np.ndarray]:
    mean = rows.summary().mean[:-1]
    std = rows.summary().std[:-1]
    if params["kernel"] == "linear":
        return partial(_centre_features, mean), np.eye(rows.width)[:, std > 0]
    if params["kernel"] != "rbf":
        raise InvalidInput(
            f"the kernel must be 'rbf' or 'linear', not {params['kernel']!r}"
        )
    overall_variance = (np.mean(std**2) + np.var(mean)) or 1.0
    gamma_presets = {
        "scale": 1 / (rows.width * overall_variance),
        "auto": 1 / rows.width,
    }
    gamma = gamma_presets.get(params["gamma"], params["gamma"])
    landmarks = compute_cluster_centres(rows, params["centres"])
    kernel = partial(_rbf_features, mean, _rbf_exponent_terms(landmarks - mean, gamma))
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks))
    nonzero = eigenvalues > 1e-10 * eigenvalues.max()
    return kernel, eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])


@dataclass(frozen=True)
class _Iterate:
    """The models of one ADMM iteration (one per column) and their step sizes for the dual update."""

    coefficients: np.ndarray
    intercept: np.ndarray
    step: np.ndarray

    @property
    def tile_rows(self) -> int:
        num_features, num_models = self.coefficients.shape
        return max(
            _TILE_CELLS // (num_features + 8 * num_models),
            min(_ROWS_PER_MODEL * num_models, _SCATTER_ROWS),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features @ self.coefficients + self.intercept


@dataclass(frozen=True)
class _Losses:
    """The per-row loss terms of the objective. Each model has a held-out ``fold``, a cost and a margin."""

    feature_map: FeatureMap
    fold: np.ndarray
    cost: np.ndarray
    margin: np.ndarray

    def after(
        self, iterates: Sequence[_Iterate], block: Block
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the updated duals, plus their feature-weighted and plain sums, the loss and its dual lower bound."""
        duals, totals = zip(
            *(
                self._tile_after(iterates, tile)
                for tile in block.tiles(iterates[0].tile_rows)
            )
        )
        return np.concatenate(duals), reduce(add, totals)

    def _tile_after(
        self, iterates: Sequence[_Iterate], block: Block
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        features = self.feature_map(block.x)
        train_mask = block.fitted_by(self.fold).T
        duals = block.state
        for iterate in iterates:
            errors = (block.y[:, None] - iterate.predict(features)) * train_mask
            raw_duals = duals + iterate.step * errors
            threshold = iterate.step * self.margin
            duals = (raw_duals - raw_duals.clip(-threshold, threshold)).clip(
                -self.cost, self.cost
            )
        loss = self.cost * np.maximum(np.abs(errors) - self.margin, 0).sum(axis=0)
        lower_bound = (duals * errors - self.margin * np.abs(duals)).sum(axis=0)
        return duals, ((duals.T @ features).T, duals.sum(axis=0), loss, lower_bound)

    def duals_after(self, iterates: Sequence[_Iterate], block: Block) -> np.ndarray:
        return self.after(iterates, block)[0]

    def totals_after(
        self, iterates: Sequence[_Iterate], block: Block
    ) -> tuple[np.ndarray, ...]:
        return self.after(iterates, block)[1]


def _solve(
    rows: Rows, space: _FeatureSpace, losses: _Losses, gap_tolerance: float
) -> tuple[_Iterate, np.ndarray]:
    """Run ADMM and return the models and their objectives. ``bias`` is a model's prediction at the feature mean."""
    target_stats = rows.summary().take([-1])
    num_models = len(losses.cost)
    weights = np.zeros((len(space.curvature), num_models))
    bias = target_stats.mean.repeat(num_models)
    step = losses.cost / target_stats.scale
    abs_tolerance = 1e-9 * losses.cost * target_stats.scale
    pending_iterates = ()
    prev_dual_weights = 0.0
    prev_dual_sum = 0.0
    cache_duals = (
        rows.count >= KEPT_ROWS and len(space.mean) * num_models >= _KEPT_COEFFICIENTS
    )
    with RowState(
        rows,
        lambda block: np.zeros((len(block), num_models)),
        _CHECKPOINT_INTERVAL if cache_duals else 1,
    ) as duals:
        for iteration in range(1, _MAX_PASSES + 1):
            coefficients = space.basis @ weights
            iterate = _Iterate(coefficients, bias - space.mean @ coefficients, step)
            if cache_duals:
                totals = duals.update_and_total(
                    partial(losses.after, [iterate]), coefficients.nbytes
                )
            else:
                pending_iterates += (iterate,)
                totals = duals.rows.total(
                    partial(losses.totals_after, pending_iterates), coefficients.nbytes
                )
            sums, dual_sum, loss, lower_bound = totals
            dual_weights, damping = (
                space.basis.T @ (sums - np.outer(space.mean, dual_sum)),
                step * space.curvature,
            )
            objective, loss_gap = (weights**2).sum(axis=0) / 2 + loss, (
                loss - lower_bound
            ).clip(0)
            model_gap = ((dual_weights - weights) ** 2 / (1 + damping)).sum(
                axis=0
            ) + dual_sum**2 / (step * rows.count)
            if np.all(
                loss_gap + model_gap <= gap_tolerance * objective + abs_tolerance
            ):
                break
            weights = (damping * weights + 2 * dual_weights - prev_dual_weights) / (
                1 + damping
            )
            bias = bias + (2 * dual_sum - prev_dual_sum) / (step * rows.count)
            prev_dual_weights, prev_dual_sum = dual_weights, dual_sum
            if iteration % _BALANCE_EVERY == 0 and iteration <= _BALANCE_UNTIL:
                step = step * np.sqrt(
                    (loss_gap + abs_tolerance) / (model_gap + abs_tolerance)
                ).clip(0.5, 2)
            if len(pending_iterates) == _CHECKPOINT_INTERVAL:
                duals.update(partial(losses.duals_after, pending_iterates))
                pending_iterates = ()
        else:
            log.warning(
                "support vector regression stopped unconverged after %d passes",
                _MAX_PASSES,
            )
    return iterate, objective


def _fit_svr(
    rows: Rows, variants: Sequence[Params], folds: Sequence[int], gap_tolerance: float
) -> tuple[FeatureMap, _Iterate, np.ndarray]:
    """Fit one model per variant and fold, and return the feature map, the models and their objectives."""
    space = _FeatureSpace.of(rows, variants[0])
    cost, margin = (
        np.repeat([params[name] for params in variants], len(folds))
        for name in ("c", "epsilon")
    )
    losses = _Losses(space.feature_map, np.tile(folds, len(variants)), cost, margin)
    return space.feature_map, *_solve(rows, space, losses, gap_tolerance)


@dataclass(frozen=True)
class LinearSvr:
    weights: np.ndarray
    intercept: float
    objective: float


def fit_linear_svr(rows: Rows, c: float = 1.0, epsilon: float = 0.1) -> LinearSvr:
    """Fit a linear SVR on all rows, with a tolerance tight enough to compare its weights."""
    _, model, (objective,) = _fit_svr(
        rows,
        [{"kernel": "linear", "c": c, "epsilon": epsilon}],
        [HOLDOUT],
        _WEIGHT_GAP_TOLERANCE,
    )
    weights = model.coefficients[:, 0] + 0.0
    return LinearSvr(
        weights, model.intercept[0] - rows.summary().mean[:-1] @ weights, objective
    )


class SvrLearner(IterativeLearner):
    def fit_key(self, params: Params) -> Hashable:
        return (
            "linear"
            if params["kernel"] == "linear"
            else (params["kernel"], params["gamma"], params["centres"])
        )

    def fit_variants(
        self, rows: Rows, variants: Sequence[Params], folds: Sequence[int]
    ) -> Predictor:
        feature_map, models, _ = _fit_svr(
            rows, variants, folds, _PREDICTION_GAP_TOLERANCE
        )

        def predict(block: Block) -> np.ndarray:
            tile_predictions = [
                models.predict(feature_map(tile.x))
                for tile in block.tiles(models.tile_rows)
            ]
            predictions = np.concatenate(tile_predictions).reshape(
                len(block), -1, len(folds)
            )
            return predictions[np.arange(len(block)), :, block.predicted_by(folds)].T

        return predict
