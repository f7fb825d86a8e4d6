"""In-memory reference implementations of the textbook algorithms. They share no code with the library."""

import hashlib
import heapq
import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pandas as pd

METRICS = ["mae", "rmse", "pcc", "r2"]
SPLIT_METRICS = [name + suffix for suffix in ("_tr", "_te") for name in METRICS]


@dataclass(frozen=True)
class Samples:
    """Rows of a sample table with finite feature and target values, sorted by ``row_id``."""

    frame: pd.DataFrame
    features: list
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def read(cls, data_dir, table_name, features=None, target="hl_10"):
        df = pd.read_parquet(data_dir / f"{table_name}.parquet").sort_values("row_id")
        features = features or [column for column in df if column.startswith("feat_")]
        df = df[np.isfinite(df[[*features, target]].to_numpy(float)).all(axis=1)]
        return cls(
            df, features, df[features].to_numpy(float), df[target].to_numpy(float)
        )

    @classmethod
    def read_pair(
        cls, data_dir, train_table, test_table, features=None, target="hl_10"
    ):
        test_columns = set(pd.read_parquet(data_dir / f"{test_table}.parquet"))
        common_features = [
            name
            for name in features or cls.read(data_dir, train_table).features
            if name in test_columns
        ]
        return cls.read(data_dir, train_table, common_features, target), cls.read(
            data_dir, test_table, common_features, target
        )

    @property
    def folds(self):
        return np.array(
            [
                int(hashlib.md5(f"{row_id}:42".encode()).hexdigest()[:7], 16) % 5
                for row_id in self.frame.row_id
            ]
        )

    @property
    def blocks(self):
        return np.repeat(range(5), [len(block) for block in np.array_split(self.y, 5)])

    def keeping(self, features):
        return replace(
            self,
            features=list(features),
            x=self.x[:, [self.features.index(name) for name in features]],
        )


def parse_uploads(data_dir):
    """Parse the valid numeric rows per (dataset, role), skipping files with no header or duplicate column names."""
    files = {}
    lines_df = pd.read_parquet(data_dir / "csv_lines.parquet").sort_values("line_no")
    for key, file_lines in lines_df.groupby(["dataset_id", "role"]).line:
        rows = [
            [field.strip(' \t\r"') for field in line.split(",")]
            for line in file_lines
            if line.strip(" \t\r")
        ]
        if rows and len({name.lower() for name in rows[0]}) == len(rows[0]):
            raw_df = pd.DataFrame(
                [row for row in rows[1:] if len(row) == len(rows[0])], columns=rows[0]
            )
            numeric_df = raw_df.apply(pd.to_numeric, errors="coerce").astype(float)
            files[key] = numeric_df[np.isfinite(numeric_df).all(axis=1)]
    return files


def scaler(x):
    has_variance = np.ptp(x, axis=0) > 0
    mean = np.where(has_variance, x.mean(axis=0), x[0])
    std = np.where(has_variance, x.std(axis=0), 1)
    return lambda x_new: (x_new - mean) / std


def standardized(train, *others):
    return [
        replace(samples, x=scaler(train.x)(samples.x)) for samples in (train, *others)
    ]


def correlations(x, y):
    r = scaler(x)(x).T @ scaler(y)(y) / len(y)
    return np.where((np.ptp(x, axis=0) > 0) & (np.ptp(y) > 0), r, np.nan)


def rank_by_correlation(x, y):
    return np.argsort(
        -np.nan_to_num(np.abs(correlations(x, y)), nan=-1).round(11), kind="stable"
    )


def compute_metrics(y, y_pred):
    error = y_pred - y
    pcc = (
        np.corrcoef(y, y_pred)[0, 1] if np.ptp(y) and np.ptp(y_pred) > 1e-12 else np.nan
    )
    r2 = 1 - np.mean(error**2) / y.var() if np.ptp(y) else np.nan
    return [np.abs(error).mean(), math.sqrt(np.mean(error**2)), pcc, r2]


def predict_out_of_fold(fit, samples, folds):
    """Return out-of-fold predictions. ``fit(x, y)`` must return a prediction function."""
    y_pred = np.empty(len(folds))
    for fold in np.unique(folds):
        y_pred[folds == fold] = fit(samples.x[folds != fold], samples.y[folds != fold])(
            samples.x[folds == fold]
        )
    return y_pred


def compute_split_metrics(fit, train, test):
    return compute_metrics(
        train.y, predict_out_of_fold(fit, train, train.folds)
    ) + compute_metrics(test.y, fit(train.x, train.y)(test.x))


def mean_block_r2(fit, samples):
    blocks = samples.blocks
    y_pred = predict_out_of_fold(fit, samples, blocks)
    return np.mean(
        [
            compute_metrics(samples.y[blocks == block], y_pred[blocks == block])[-1]
            for block in range(5)
        ]
    )


def elastic_net_weights(x, y, alphas, l1_ratio):
    """Fit an elastic net by accelerated proximal gradient descent, returning one column of weights per alpha."""
    active_columns = np.flatnonzero(np.ptp(x, axis=0))
    if l1_ratio == 1:
        active_columns = np.intersect1d(
            active_columns, np.unique(x, axis=1, return_index=True)[1]
        )
    std = x[:, active_columns].std(axis=0)[:, None]
    x_scaled = scaler(x[:, active_columns])(x[:, active_columns]) / math.sqrt(len(y))
    r_factor = np.linalg.qr(x_scaled, mode="r")
    xty = x_scaled.T @ (y - y.mean())[:, None] / math.sqrt(len(y))
    step = 1 / np.linalg.norm(r_factor, 2) ** 2
    l1 = step * np.multiply(alphas, l1_ratio) / std
    l2 = step * np.multiply(alphas, 1 - l1_ratio) / std**2
    coef = lookahead = np.zeros(l1.shape)
    steps_since_restart = np.zeros(len(alphas))
    for _ in range(50_000):
        unpenalized = lookahead + step * (xty - r_factor.T @ (r_factor @ lookahead))
        next_coef = (unpenalized - unpenalized.clip(-l1, l1)) / (1 + l2)
        if np.abs(next_coef - lookahead).max() < 1e-12:
            break
        steps_since_restart = np.where(
            ((lookahead - next_coef) * (next_coef - coef)).sum(axis=0) > 0,
            0,
            steps_since_restart + 1,
        )
        coef, lookahead = next_coef, next_coef + steps_since_restart / (
            steps_since_restart + 3
        ) * (next_coef - coef)
    weights = np.zeros((x.shape[1], len(alphas)))
    weights[active_columns] = next_coef / std
    return weights


def linear_weights(algo, x, y, alpha=1.0, l1_ratio=0.5):
    """Fit a linear model and return its weights and intercept."""
    x_centred = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)
    if algo == "LR":
        weights = np.linalg.lstsq(x_centred, y - y.mean(), rcond=1e-11)[0]
    elif algo == "RID":
        weights = np.linalg.solve(
            x_centred.T @ x_centred + alpha * np.eye(x.shape[1]),
            x_centred.T @ (y - y.mean()),
        )
    else:
        weights = elastic_net_weights(x, y, [alpha], 1 if algo == "LAS" else l1_ratio)[
            :, 0
        ]
    return weights, y.mean() - x.mean(axis=0) @ weights


def linear(algo, **params):
    def fit(x, y):
        weights, intercept = linear_weights(algo, x, y, **params)
        return lambda x_new: x_new @ weights + intercept

    return fit


def subset_r2_ratio(samples, features):
    """Return the least-squares training R2 on a feature subset divided by the R2 on all features."""
    r2 = [
        compute_metrics(data.y, linear("LR")(data.x, data.y)(data.x))[-1]
        for data in (samples.keeping(features), samples)
    ]
    return r2[0] / r2[1]


def mrmr(x, y, num_features):
    r, x_scaled = correlations(x, y), scaler(x)(x)
    relevance = r**2 / (1 - r**2) * (len(y) - 2)
    abs_corr = np.maximum(np.abs(x_scaled.T @ x_scaled / len(y)), 0.001)
    selected, steps = [], []
    while len(selected) < min(num_features, np.sum(relevance > 0)):
        redundancy = abs_corr[selected].mean(axis=0) if selected else np.ones(len(r))
        score = np.nan_to_num(relevance / redundancy)
        score[selected] = 0
        selected.append(np.flatnonzero(score >= score.max() * (1 - 1e-9))[0])
        steps.append(
            [metric[selected[-1]] for metric in (relevance, redundancy, score)]
        )
    return selected, steps


def _running_absolute_error(values):
    """Return the sum of absolute deviations from the median for each prefix of ``values``."""
    lower_heap = []
    upper_heap = []
    sum_diff = 0.0
    errors = []
    for value in values.tolist():
        if len(lower_heap) == len(upper_heap):
            popped = heapq.heappushpop(upper_heap, value)
            heapq.heappush(lower_heap, -popped)
            sum_diff += value - 2 * popped
        else:
            popped = -heapq.heappushpop(lower_heap, -value)
            heapq.heappush(upper_heap, popped)
            sum_diff += 2 * popped - value
        errors.append(sum_diff - lower_heap[0] * (len(lower_heap) - len(upper_heap)))
    return np.array(errors)


def _find_best_split(x, y, min_leaf, penalty, by_median):
    order = x.argsort(axis=0)
    x_sorted = np.take_along_axis(x, order, axis=0)
    y_sorted = y[order]
    left_counts = np.arange(1, len(y))[:, None]
    if by_median:
        prefix_errors, suffix_errors = (
            np.apply_along_axis(_running_absolute_error, 0, targets)
            for targets in (y_sorted, y_sorted[::-1])
        )
        gain = prefix_errors[-1] - prefix_errors[:-1] - suffix_errors[-2::-1]
    else:
        left_sums = y_sorted.cumsum(axis=0)[:-1]
        total = y.sum()
        gain = left_sums**2 / (left_counts + penalty) + (total - left_sums) ** 2 / (
            len(y) - left_counts + penalty
        )
        gain -= total**2 / (len(y) + penalty)
    gain[
        (x_sorted[1:] == x_sorted[:-1])
        | (np.minimum(left_counts, len(y) - left_counts) < min_leaf)
    ] = -np.inf
    split_index, column = np.unravel_index(gain.argmax(), gain.shape)
    return (
        gain[split_index, column],
        column,
        x_sorted[split_index : split_index + 2, column].mean(),
    )


class Tree:
    """A regression tree grown best-first with an exhaustive split search."""

    def __init__(
        self,
        x,
        y,
        max_depth=np.inf,
        max_leaves=np.inf,
        min_leaf=1,
        min_split=2,
        penalty=0,
        by_median=False,
        draw=None,
    ):
        self.gains = np.zeros(x.shape[1])
        self.values = {}
        self.splits = {}
        node_ids, split_queue = count(), []

        def add_leaf(rows, depth):
            node = next(node_ids)
            self.values[node] = (
                np.median(y[rows])
                if by_median
                else y[rows].sum() / (len(rows) + penalty)
            )
            if depth < max_depth and len(rows) >= min_split and np.ptp(y[rows]):
                columns = draw() if draw else np.arange(x.shape[1])
                gain, column, threshold = _find_best_split(
                    x[rows][:, columns], y[rows], min_leaf, penalty, by_median
                )
                if gain > -1e-9:
                    heapq.heappush(
                        split_queue,
                        (-gain, node, columns[column], threshold, rows, depth),
                    )
            return node

        add_leaf(np.arange(len(y)), 0)
        while split_queue and len(self.splits) + 1 < max_leaves:
            neg_gain, node, column, threshold, rows, depth = heapq.heappop(split_queue)
            left_mask = x[rows, column] <= threshold
            self.splits[node] = (
                column,
                threshold,
                add_leaf(rows[left_mask], depth + 1),
                add_leaf(rows[~left_mask], depth + 1),
            )
            self.gains[column] -= neg_gain

    def __call__(self, x):
        y_pred = np.empty(len(x))
        node_queue = [(0, np.arange(len(x)))]
        for node, rows in node_queue:
            y_pred[rows] = self.values[node]
            if node in self.splits and len(rows):
                column, threshold, left, right = self.splits[node]
                node_queue += [
                    (left, rows[x[rows, column] <= threshold]),
                    (right, rows[x[rows, column] > threshold]),
                ]
        return y_pred


class Forest:
    def __init__(self, x, y, trees=50, features_per_split=None, **limits):
        rng = np.random.default_rng(0)

        def sample_features():
            return rng.permutation(x.shape[1])[:features_per_split]

        self.trees = [
            Tree(x[rows], y[rows], draw=sample_features, **limits)
            for rows in rng.integers(0, len(y), (trees, len(y)))
        ]

    def __call__(self, x):
        return np.mean([tree(x) for tree in self.trees], axis=0)

    def importance(self):
        return np.mean([tree.gains / tree.gains.sum() for tree in self.trees], axis=0)


class Boosting:
    def __init__(self, x, y, stages=100, rate=0.1, **limits):
        self.mean = y.mean()
        self.rate = rate
        self.trees = []
        residuals = y - self.mean
        for _ in range(stages):
            self.trees.append(Tree(x, residuals, **limits))
            residuals = residuals - rate * self.trees[-1](x)

    def __call__(self, x):
        return self.mean + self.rate * sum(tree(x) for tree in self.trees)


class AdaBoost:
    def __init__(self, x, y, stages=50, rate=1.0):
        rng = np.random.default_rng(0)
        weights = np.full(len(y), 1 / len(y))
        self.trees = []
        self.votes = []
        for _ in range(stages):
            sample_indices = rng.choice(len(y), len(y), p=weights)
            tree = Tree(x[sample_indices], y[sample_indices], max_depth=3)
            losses = np.abs(tree(x) - y) / np.abs(tree(x) - y).max()
            if weights @ losses >= 0.5:
                break
            beta = weights @ losses / (1 - weights @ losses)
            self.trees.append(tree)
            self.votes.append(-rate * math.log(beta))
            weights = weights * beta ** (rate * (1 - losses))
            weights /= weights.sum()

    def __call__(self, x):
        tree_predictions = [tree(x) for tree in self.trees]
        return np.quantile(
            tree_predictions, 0.5, axis=0, weights=self.votes, method="inverted_cdf"
        )


class Svr:
    """Support vector regression that solves the dual by sequential minimal optimization on the full kernel matrix."""

    def __init__(self, x, y, c=1.0, epsilon=0.1, gamma=None, tolerance=1e-2):
        self.x = x
        self.gamma = gamma
        self.duals = np.zeros(len(y))
        kernel = self._kernel(x)
        errors = y.copy()
        duals = self.duals
        diagonal = kernel.diagonal().copy()
        while True:
            grad_up = np.where(
                duals < c, errors - np.where(duals >= 0, epsilon, -epsilon), -np.inf
            )
            grad_down = np.where(
                duals > -c, errors - np.where(duals > 0, epsilon, -epsilon), np.inf
            )
            if grad_up.max() - grad_down.min() < tolerance:
                break
            i = grad_up.argmax()
            slope = (grad_up[i] - grad_down).clip(0)
            curvature = (diagonal[i] + diagonal - 2 * kernel[i]).clip(1e-12)
            j = (slope**2 / curvature).argmax()
            step_bounds = (c if duals[i] >= 0 else 0) - duals[i], duals[j] - (
                0 if duals[j] > 0 else -c
            )
            step = min(slope[j] / curvature[j], *step_bounds)
            duals[[i, j]] += step, -step
            errors -= step * (kernel[i] - kernel[j])
        self.intercept = (grad_up.max() + grad_down.min()) / 2
        self.lower_bound = (
            duals @ y - epsilon * np.abs(duals).sum() - duals @ kernel @ duals / 2
        )

    def _kernel(self, x):
        dot_products = x @ self.x.T
        if self.gamma is None:
            return dot_products
        return np.exp(
            self.gamma
            * (2 * dot_products - (x**2).sum(axis=1)[:, None] - (self.x**2).sum(axis=1))
        )

    def __call__(self, x):
        return self._kernel(x) @ self.duals + self.intercept


def knn_mutual_information(x, y, neighbours=3):
    if not np.ptp(x):
        return 0.0
    rng = np.random.default_rng(0)
    jittered = (
        scaler(values)(values) + 1e-10 * rng.standard_normal(len(y))
        for values in (x, y)
    )
    distances = [np.abs(values[:, None] - values) for values in jittered]
    radius = np.partition(np.maximum(*distances), neighbours)[:, [neighbours]]
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(y)))])
        - np.euler_gamma
    )
    marginals = sum(
        digamma[(distance < radius).sum(axis=1)].mean() for distance in distances
    )
    return max(digamma[len(y)] + digamma[neighbours] - marginals, 0)


def relief(x, y, neighbours=100):
    x_scaled = x / np.where(np.ptp(x, axis=0), np.ptp(x, axis=0), 1)
    weights = np.zeros(x.shape[1])
    for row in range(len(y)):
        distances = np.abs(x_scaled - x_scaled[row])
        nearest = np.argsort(distances.sum(axis=1), kind="stable")
        nearest = nearest[nearest != row]
        is_hit = np.abs(y[nearest] - y[row]) < y.std(ddof=1)
        for sign, indices in ((-1, nearest[is_hit]), (1, nearest[~is_hit])):
            weights += (
                sign * distances[indices[:neighbours]].mean(axis=0)
                if len(indices)
                else 0
            )
    return weights / len(y)
