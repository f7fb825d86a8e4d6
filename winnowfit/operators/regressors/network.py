"""A feed-forward network with a linear output, trained with squared error loss.

Training uses iterative parameter mixing (McDonald et al. 2010): the executors run minibatch Adam on
each block, starting from the shared parameters, and the results are averaged after every round.
Rows are assigned to blocks by row id, so the model does not depend on the input partitioning.
This takes a few dozen Spark jobs, whereas one job per gradient step would take many thousands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np

from winnowfit.catalog import DEFAULT_SEED, Params
from winnowfit.operators.blocks import MAX_BLOCK_CELLS, Block, make_rng, uniform
from winnowfit.operators.passes import MaterializedBlocks
from winnowfit.operators.regressors.base import (
    FittedPredictor,
    IterativeLearner,
    Predictor,
)
from winnowfit.operators.rows import Rows

# Adam's learning rate, beta1, beta2 and epsilon (Kingma and Ba 2015), and the minibatch size.
_LEARNING_RATE = 0.001
_MOMENTUM = 0.9
_SMOOTHING = 0.999
_STABILISER = 1e-8
_BATCH_ROWS = 200
# Target rows per block, and gradient steps per block before averaging (rounded up to whole epochs).
_BLOCK_ROWS, _STEPS_PER_MERGE = 2048, 150
# At this block count, blocks grow in size instead, until the steps between merges no longer repeat any row.
_SMALL_BLOCKS = 16
# Stop early after this many consecutive merges in which no model improves by this fraction of the target variance.
_PATIENCE, _TOLERANCE = 2, 2e-3
# Maximum networks per block scan. Additional networks train in concurrent jobs to keep all cores busy.
_NETWORKS_PER_PASS = 4

_get_network_params = itemgetter("hidden_layers", "activation", "alpha", "max_iter")


def _relu(signal: np.ndarray) -> np.ndarray:
    """Apply ReLU in place. NumPy compares against an array of zeros faster than against a scalar."""
    return np.maximum(signal, np.zeros_like(signal[0]), out=signal)


def _tanh_derivative(output: np.ndarray) -> np.ndarray:
    return np.subtract(1, np.square(output, out=output), out=output)


# Each activation and its derivative in terms of its output. Both may modify their argument in place.
_ACTIVATIONS = {
    "relu": (_relu, lambda output: output > 0),
    "tanh": (lambda signal: np.tanh(signal, out=signal), _tanh_derivative),
}


@dataclass(frozen=True)
class _Architecture:
    """Layer sizes, activation and L2 penalty. Parameters are a matrix with one flattened network (row) per fold."""

    sizes: tuple[int, ...]
    activation: str
    alpha: float

    def initial(self, num_models: int, target_std: float) -> np.ndarray:
        """Initialise weights (Glorot and Bengio 2010), scaling down the output layer for a low-variance target."""
        rng = np.random.default_rng(DEFAULT_SEED)
        layers = [
            rng.uniform(-1, 1, (a + 1) * b) * math.sqrt(6 / (a + b))
            for a, b in pairwise(self.sizes)
        ]
        layers[-1] *= min(target_std, 1)
        return np.tile(np.concatenate(layers), (num_models, 1))

    def layers(self, parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights and biases as views into ``parameters``."""
        layers, start = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            stop = start + (fan_in + 1) * fan_out
            layer = parameters[:, start:stop].reshape(
                len(parameters), fan_in + 1, fan_out
            )
            layers.append((layer[:, :-1], layer[:, -1:]))
            start = stop
        return layers

    def forward(self, layers: list, x: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input, the hidden layer activations and the prediction."""
        activate = _ACTIVATIONS[self.activation][0]
        outputs = [x]
        for depth, (weights, biases) in enumerate(layers, start=1):
            signal = outputs[-1] @ weights
            signal += biases
            outputs.append(activate(signal) if depth < len(layers) else signal)
        return outputs

    def backward(
        self,
        layers: list,
        gradients: list,
        x: np.ndarray,
        y: np.ndarray,
        train_mask: np.ndarray,
    ) -> np.ndarray:
        """Fill ``gradients`` for one minibatch and return each model's sum of squared errors."""
        *inputs, predictions = self.forward(layers, x)
        error = (predictions - y[:, None]) * train_mask[:, :, None]
        row_weight = (
            1 / np.maximum(train_mask.sum(axis=1, dtype=np.float32), 1)[:, None, None]
        )
        delta = error * row_weight
        for depth in reversed(range(len(layers))):
            (weights, _), (weight_grad, bias_grad) = layers[depth], gradients[depth]
            np.add(
                inputs[depth].mT @ delta,
                self.alpha * row_weight * weights,
                out=weight_grad,
            )
            delta.sum(axis=1, keepdims=True, out=bias_grad)
            if depth:
                delta = (
                    delta * weights.mT if delta.shape[2] == 1 else delta @ weights.mT
                )
                delta *= _ACTIVATIONS[self.activation][1](inputs[depth])
        return (error * error).sum(axis=(1, 2))


def _train_block(
    network: _Architecture,
    shared_state: np.ndarray,
    epochs: range,
    block: Block,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Adam from the shared parameters and moments. All results are sums over the training rows."""
    state = shared_state.astype(np.float32)
    parameters, first_moment, second_moment = state
    gradient = np.empty_like(parameters)
    layers = network.layers(parameters)
    gradients = network.layers(gradient)
    rng = make_rng(epochs.start, block.row_id[0])
    num_batches = math.ceil(len(block) / _BATCH_ROWS)
    for epoch in epochs:
        loss = np.zeros(len(parameters))
        for batch_number, batch in enumerate(
            np.array_split(rng.permutation(len(block)), num_batches), start=1
        ):
            loss += network.backward(
                layers,
                gradients,
                block.x.take(batch, axis=0),
                block.y[batch],
                train_mask[:, batch],
            )
            # The offset keeps the moments of zero-gradient weights from decaying into slow subnormal floats.
            gradient += 1e-15
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            steps = epoch * num_batches + batch_number
            step_size = (
                _LEARNING_RATE
                * math.sqrt(1 - _SMOOTHING**steps)
                / (1 - _MOMENTUM**steps)
            )
            parameters -= (
                step_size * first_moment / (np.sqrt(second_moment) + _STABILISER)
            )
    count = train_mask.sum(axis=1, dtype=np.float32)
    return state * count[:, None], loss, count


def _block_count(rows: Rows) -> int:
    max_block_rows = max(
        min(_STEPS_PER_MERGE * _BATCH_ROWS, MAX_BLOCK_CELLS // rows.width), _BLOCK_ROWS
    )
    return min(
        math.ceil(rows.count / _BLOCK_ROWS),
        max(_SMALL_BLOCKS, rows.count // max_block_rows),
    )


def _dealt(rows: Rows) -> MaterializedBlocks:
    num_blocks = _block_count(rows)
    return rows.regrouped(
        lambda block: (uniform(block.row_id, DEFAULT_SEED) * num_blocks).astype(int),
        num_blocks,
    )


def _centre_block(mean: np.ndarray, precision: type, block: Block) -> Block:
    """Centre and cast a block. Centring only shifts the initial biases and makes float32 sufficient for training."""
    return replace(
        block,
        x=(block.x - mean[:-1]).astype(precision),
        y=(block.y - mean[-1]).astype(precision),
    )


class _TrainingState:
    """Shared parameters, Adam moments and training progress of one network across all folds."""

    def __init__(
        self,
        rows: Rows,
        folds: int,
        hidden_layers: str,
        activation: str,
        alpha: float,
        max_passes: int,
    ):
        summary = rows.summary()
        hidden_sizes = map(int, hidden_layers.split(","))
        self.network = _Architecture((rows.width, *hidden_sizes, 1), activation, alpha)
        self.passes = 0
        parameters = self.network.initial(folds, summary.std[-1])
        self.shared = np.stack(
            [parameters, 0 * parameters, 0 * parameters], dtype=np.float32
        )
        self._stride = math.ceil(
            _STEPS_PER_MERGE / math.ceil(rows.count / _block_count(rows) / _BATCH_ROWS)
        )
        self._max_passes = max_passes
        self._least_gain = _TOLERANCE * summary.scale[-1] ** 2
        self._least_loss, self._idle_merges = np.inf, 0

    @property
    def next_epochs(self) -> range:
        """The epochs to run before the next merge; empty once training has finished."""
        stride = self._stride if self._idle_merges < _PATIENCE else 0
        return range(self.passes, min(self.passes + stride, self._max_passes))

    def merge(self, state_sum: np.ndarray, loss: np.ndarray, count: np.ndarray) -> None:
        self.shared, loss, self.passes = (
            state_sum / count[:, None],
            loss / count,
            self.next_epochs.stop,
        )
        self._idle_merges = (
            0
            if np.any(self._least_loss - loss >= self._least_gain)
            else self._idle_merges + 1
        )
        self._least_loss = np.minimum(self._least_loss, loss)


def _train_networks(
    blocks: MaterializedBlocks,
    folds: Sequence[int],
    trainings: Sequence[_TrainingState],
) -> None:
    """Train the networks, sharing each pass over the blocks among those that have not finished."""

    def train(
        train_args: Sequence[tuple], block: Block
    ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        return enumerate(
            _train_block(*args, block, block.fitted_by(folds)) for args in train_args
        )

    while trainings := [state for state in trainings if state.next_epochs]:
        train_args = [
            (state.network, state.shared, state.next_epochs) for state in trainings
        ]
        for i, totals in blocks.totals(
            partial(train, train_args), sum(s.shared.nbytes for s in trainings)
        ).items():
            trainings[i].merge(*totals)


class NetworkLearner(IterativeLearner):
    def fit_variants(
        self, rows: Rows, variants: Sequence[Params], folds: Sequence[int]
    ) -> Predictor:
        """Train all networks for the same feature set on a single cached copy of the blocks."""
        by_config = {
            key: _TrainingState(rows, len(folds), *key)
            for key in dict.fromkeys(map(_get_network_params, variants))
        }
        states = list(by_config.values())
        mean = rows.summary().mean
        num_jobs = math.ceil(len(states) / _NETWORKS_PER_PASS)
        with _dealt(rows).viewed(
            partial(_centre_block, mean, np.float32)
        ).held() as blocks:
            if num_jobs > 1:
                # Materialise the cache first so that concurrent jobs do not race to populate it.
                blocks.total(len, 8)
            rows.fit_each(
                partial(_train_networks, blocks, folds),
                [states[job::num_jobs] for job in range(num_jobs)],
            )
        variant_states = [by_config[_get_network_params(params)] for params in variants]
        models = [
            (state.network, state.shared[0].astype(float)) for state in variant_states
        ]

        def predict(block: Block) -> np.ndarray:
            x = _centre_block(mean, float, block).x
            fold_indices = block.predicted_by(folds)
            predictions = np.empty((len(models), len(block)))
            for i in np.unique(fold_indices):
                fold_x = x[fold_indices == i]
                for output, (network, parameters) in zip(predictions, models):
                    output[fold_indices == i] = network.forward(
                        network.layers(parameters[[i]]), fold_x
                    )[-1].ravel()
            return predictions + mean[-1]

        return FittedPredictor(
            predict, [{"passes": state.passes} for state in variant_states]
        )
