"""Parse large CSV inputs, given as files or a table of lines, once and stage them in the shared directory.

Quoting follows RFC 4180, but multiline fields are not supported. The schema is derived from the header
alone. Values that are not finite decimal numbers become null, although trailing label columns can be
kept as strings. Lines with the wrong number of fields are quarantined but still consume a row ID.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    isnull,
    regexp_replace,
    row_number,
)
from pyspark.sql.types import StringType, StructField, StructType

from winnowfit.errors import InvalidInput
from winnowfit.functions.numeric import decimal_sql, quoted
from winnowfit.functions.text import is_blank_line, split_quoted_fields
from winnowfit.session import write_scratch_table
from winnowfit.sources.numbering import scan_with_row_ids, with_offsets
from winnowfit.sources.storage import Location

log = logging.getLogger(__name__)

# Types of the sample metadata columns, which are neither features nor labels.
METADATA_COLUMN_TYPES = {
    "row_id": "bigint",
    "batch_id": "bigint",
    "measured_at": "timestamp",
}
# Spark CSV reader and writer options that preserve field values exactly.
RFC_4180_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Size of the byte ranges that a file is partitioned into for line numbering.
CHUNK_BYTES = 2**25

_CORRUPT_RECORD_COLUMN = "_malformed_line"
_READ_OPTIONS = RFC_4180_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}


@dataclass(frozen=True)
class InputTable:
    """The rows of a sample table and, for CSV input, its ``malformed`` lines as ``row_id, line``."""

    rows: DataFrame
    malformed: DataFrame | None = None
    malformed_count: int = 0


def read_csv_files(spark: SparkSession, path: str, text_columns: int = 0) -> InputTable:
    """Read a CSV file or a directory of files with the same header, keeping the last ``text_columns`` columns as strings."""
    header = (
        spark.read.options(**RFC_4180_OPTIONS)
        .csv(path, recursiveFileLookup=True)
        .first()
    )
    if header is None:
        raise InvalidInput(f"no header line in {path}")
    names = _validate_header([(name or "").strip(' \t"') for name in header], path)
    reader = spark.read.schema(
        _build_string_schema([name or "" for name in header])
    ).options(**_READ_OPTIONS)
    raw_df = reader.csv(
        path, header=True, enforceSchema=False, recursiveFileLookup=True
    )
    typed_columns = _cast_fields(raw_df.columns, names, text_columns)
    try:
        staged_df = (
            write_scratch_table(raw_df.select(*typed_columns), "csv")
            if "row_id" in names
            else scan_with_row_ids(raw_df, typed_columns)
        )
    except Exception as error:
        if "CSV header" in str(error):
            raise InvalidInput(
                f"the files in {path} do not all have the same header"
            ) from error
        raise
    return _split_malformed_rows(staged_df, path)


def parse_csv_lines(lines_df: DataFrame, text_columns: int = 0) -> InputTable:
    """Parse one CSV file from unordered ``byte_offset, line`` rows, skipping blank lines."""
    non_blank_df = lines_df.filter(~is_blank_line("line")).withColumn(
        "line", regexp_replace("line", r"\r\z", "")
    )
    header_row = (
        non_blank_df.orderBy("byte_offset")
        .limit(1)
        .select(split_quoted_fields(col("line")))
        .first()
    )
    if header_row is None:
        raise InvalidInput("the file has no header line")
    names = _validate_header(header_row[0], "the header")

    chunked_df = non_blank_df.withColumn(
        "chunk", expr(f"byte_offset div {CHUNK_BYTES}")
    )
    chunk_row_number = row_number().over(
        Window.partitionBy("chunk").orderBy("byte_offset")
    )
    numbered_df = (
        with_offsets(chunked_df, "chunk")
        .withColumn("row_id", col("_offset") + chunk_row_number - 2)
        .filter("row_id >= 0")
    )
    schema = _build_string_schema([f"field_{index}" for index in range(len(names))])
    parsed_df = numbered_df.select(
        "row_id", inline(array(from_csv("line", schema.simpleString(), _READ_OPTIONS)))
    )
    id_columns = [] if "row_id" in names else ["row_id"]
    return _split_malformed_rows(
        write_scratch_table(
            parsed_df.select(
                *id_columns, *_cast_fields(schema.names, names, text_columns)
            ),
            "csv",
        )
    )


def write_quarantine(inputs: Mapping[str, InputTable], output_dir: Location) -> None:
    """Write the malformed lines of CSV inputs by role, along with a report of their counts."""
    csv_inputs = {
        role: table for role, table in inputs.items() if table.malformed is not None
    }
    for role, table in csv_inputs.items():
        if table.malformed_count:
            (output_dir / "quarantine" / role).write_table(table.malformed)
    if csv_inputs:
        counts = [(role, table.malformed_count) for role, table in csv_inputs.items()]
        (output_dir / "quarantine.csv").write_csv(("file", "malformed_lines"), counts)


def _validate_header(header: Sequence[str], source: str) -> list[str]:
    names = [name or f"unnamed_{index}" for index, name in enumerate(header)]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise InvalidInput(
            f"column names occur twice in {source}, ignoring case: {duplicates}"
        )
    return names


def _build_string_schema(names: Sequence[str]) -> StructType:
    """Build an all-string schema so that Spark marks a record as corrupt exactly when its field count is wrong."""
    return StructType(
        [StructField(name, StringType()) for name in (*names, _CORRUPT_RECORD_COLUMN)]
    )


def _cast_fields(
    fields: Sequence[str], names: Sequence[str], text_columns: int
) -> list[Column]:
    data_columns = [name for name in names if name not in METADATA_COLUMN_TYPES]
    string_columns = set(data_columns[max(len(data_columns) - text_columns, 0) :])

    def build_cast_sql(field: str, name: str) -> str:
        if name in METADATA_COLUMN_TYPES:
            return f"try_cast({field} AS {METADATA_COLUMN_TYPES[name]})"
        return f"nullif({field}, '')" if name in string_columns else decimal_sql(field)

    cast_exprs = [
        f"{build_cast_sql(quoted(field), name)} AS {quoted(name)}"
        for field, name in zip(fields, names)
    ]
    return list(map(expr, [*cast_exprs, _CORRUPT_RECORD_COLUMN]))


def _split_malformed_rows(df: DataFrame, source: str = "a file") -> InputTable:
    malformed_df = df.select(
        "row_id", col(_CORRUPT_RECORD_COLUMN).alias("line")
    ).dropna(subset="line")
    if count := malformed_df.count():
        log.warning(
            "%d lines of %s have too few or too many fields and are set aside",
            count,
            source,
        )
    return InputTable(
        df.filter(isnull(_CORRUPT_RECORD_COLUMN)).drop(_CORRUPT_RECORD_COLUMN),
        malformed_df,
        count,
    )
