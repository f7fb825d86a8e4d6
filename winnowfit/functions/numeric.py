"""Expressions over numeric feature and label columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    covar_pop,
    expr,
    signum,
    stddev_pop,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import FractionalType

# A squared correlation this close to 1 is a perfect fit, up to rounding.
PERFECT_FIT_GAP = 1e-14
# Possessive quantifiers prevent backtracking, so matching stays linear on very long fields.
DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_double(name: str) -> Column:
    return col(quoted(name)).cast("double")


def decimal_sql(text_expr: str) -> str:
    """Build SQL that parses an optionally padded or quoted decimal, returning null if invalid or infinite."""
    number_expr = rf"""try_cast(nullif(regexp_extract({text_expr}, r'\A[\s"]*+({DECIMAL})[\s"]*+\z'), '') AS double)"""
    return f"nullif(nullif({number_expr}, double('inf')), double('-inf'))"


def double_array(columns: Sequence[str]) -> Column:
    """Combine any number of columns into an ``array<double>`` with a single ``expr`` call."""
    return expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null and finite."""
    column_types = {field.name: field.dataType for field in df.schema}
    abs_exprs = [
        f"abs({quoted(name)})"
        for name in columns
        if isinstance(column_types[name], FractionalType)
    ]
    max_abs = expr("array_max(array(" + ", ".join(["0D", *abs_exprs]) + "))")
    return df.dropna(subset=[quoted(name) for name in columns]).filter(
        max_abs < math.inf
    )


def double_literals(values: Iterable[float | None]) -> Column:
    """Build an ``array<double>`` from any number of constants with a single ``expr`` call."""
    literals = ("NULL" if value is None else f"'{float(value)!r}'" for value in values)
    return expr(
        "array(" + ", ".join(f"double({literal})" for literal in literals) + ")"
    )


def weighted_sum(
    values: Column | str, weights: Column | str, intercept: Column
) -> Column:
    """Compute a linear model's prediction for an array of feature values."""
    terms = zip_with(values, weights, lambda value, weight: value * weight)
    return aggregate(terms, intercept, lambda total, term: total + term)


def varies(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.max(value) > F.min(value)


def population_std(value: Column | str) -> Column:
    """Compute a group's population standard deviation, which is exactly 0 if all values are equal."""
    return when(~varies(value), 0.0).otherwise(stddev_pop(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation, returning null where ``corr`` would divide by zero."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), when(F.abs(r) > 1, signum(r)).otherwise(r))


def f_score(r: Column, n: Column) -> Column:
    """Compute the F statistic of a univariate regression with correlation ``r`` over ``n`` rows."""
    unexplained = 1 - r * r
    return when(unexplained < PERFECT_FIT_GAP, math.inf).otherwise(
        r * r / unexplained * (n - 2)
    )
