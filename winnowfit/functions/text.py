"""Expressions for parsing user-uploaded text: CSV lines, algorithm lists and settings."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    upper,
    when,
)

from winnowfit.catalog import ALGORITHMS, ALL_ALGORITHMS_KEYWORD
from winnowfit.functions.numeric import DECIMAL, finite_or_null

_PADDING = " \t\r"
_DECIMAL = rf"\A{DECIMAL}\z"


def is_blank_line(line: Column | str) -> Column:
    return btrim(line, lit(_PADDING)) == ""


def split_csv_fields(line: Column | str) -> Column:
    """Split a line on every comma and trim padding and quotes from each field."""
    return transform(split(line, ","), lambda field: btrim(field, lit(_PADDING + '"')))


def split_quoted_fields(line: Column) -> Column:
    """Split a line according to RFC 4180 and unquote each field without trimming it."""

    def unquote(field: Column) -> Column:
        inner = replace(substr(field, lit(2), F.length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit('("(?:[^"]++|"")*+"|[^,]*+),')
    )
    return transform(fields, unquote)


def parse_decimals(fields: Column | str) -> Column:
    """Parse fields as doubles. Anything other than a finite decimal number becomes null."""
    parsed = transform(
        fields, lambda text: when(text.rlike(_DECIMAL), text.try_cast("double"))
    )
    return transform(parsed, finite_or_null)


def has_duplicate_names(names: Column | str) -> Column:
    """Return whether the array contains duplicate names, ignoring case."""
    return size(array_distinct(transform(names, lambda name: lower(name)))) < size(
        names
    )


def drop_last(items: Column | str, trailing_count: Column | int) -> Column:
    """Drop the last ``trailing_count`` items, e.g. to get the features of a header or line."""
    return F.slice(items, 1, size(items) - _clamp_to_size(trailing_count, items))


def take_last(items: Column | str, count: Column | int) -> Column:
    """Return up to ``count`` trailing items, e.g. to get the labels of a header or line."""
    length = _clamp_to_size(count, items)
    return F.slice(items, size(items) - length + 1, length)


def _clamp_to_size(count: Column | int, items: Column | str) -> Column:
    return greatest(least(lit(count), size(items)), lit(0))


def parse_list_entries(content: Column | str) -> Column:
    """Return the distinct trimmed lines of an algorithm list, skipping blanks and ``#`` comments."""
    lines = transform(split(content, "\n"), lambda line: btrim(line, lit(_PADDING)))
    return array_distinct(
        F.filter(lines, lambda line: (line != "") & ~line.startswith("#"))
    )


def algorithm_codes(entries: Column | str) -> Column:
    """Normalize list entries to distinct uppercase codes, expanding ``ALL`` to every algorithm."""

    def expand_entry(entry: Column) -> Column:
        code = upper(entry)
        return when(code == ALL_ALGORITHMS_KEYWORD, lit(list(ALGORITHMS))).otherwise(
            array(code)
        )

    return array_distinct(flatten(transform(entries, expand_entry)))


def name_at(names: Sequence[str | None], index: Column | str) -> Column:
    """Look up a name by index in a fixed list, which is passed to Spark as a single literal."""
    return get(from_json(lit(json.dumps(list(names))), "array<string>"), index)


def first_matching_check(
    checks: dict[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first check that is true, or ``default`` if none is."""
    return coalesce(
        *(when(check, name) for name, check in checks.items()), lit(default)
    )
