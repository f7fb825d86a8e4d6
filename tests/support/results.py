"""Helpers for running queries and comparing their results."""

import inspect
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa


def discover_queries(*modules):
    """Return the query functions in ``modules``, identified by their ``result_schema`` attribute."""
    functions = (
        func
        for module in modules
        for _, func in inspect.getmembers(module, inspect.isfunction)
    )
    return [func for func in functions if hasattr(func, "result_schema")]


class QueryResults:
    """Runs queries concurrently and caches their results per data directory."""

    _by_folder = defaultdict(dict)

    def __init__(self, spark, data_dir, queries=()):
        self.spark = spark
        self.data_dir = data_dir
        self._pool = ThreadPoolExecutor(6)
        self._futures = self._by_folder[data_dir]
        for query in queries:
            self._start(query)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        self._pool.shutdown(cancel_futures=True)

    def _start(self, query):
        if query not in self._futures or self._futures[query].cancelled():
            self._futures[query] = self._pool.submit(
                lambda: query(self.spark, str(self.data_dir)).toArrow()
            )
        return self._futures[query]

    def table(self, query) -> pa.Table:
        return self._start(query).result()

    def __call__(self, query, *key):
        """Return the result as a pandas DataFrame, indexed and sorted by the unique ``key`` if given."""
        df = self.table(query).to_pandas()
        return (
            df.set_index(list(key), verify_integrity=True).sort_index() if key else df
        )


def _values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    sorted_rows = (
        table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        if not _values_match(list(actual_row.values()), list(expected_row.values())):
            assert actual_row == expected_row


def assert_close(actual, expected, absolute=1e-7, relative=1e-6):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), relative, absolute
    )


def assert_ranked_by(ranks, scores):
    """Assert that ranks run consecutively from 1 by descending score, with ties broken by input order."""
    assert list(np.argsort(np.asarray(ranks))) == list(
        np.argsort(-np.asarray(scores), kind="stable")
    )
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
