"""Distributed building blocks: statistics, folds, feature selectors and regressors."""
