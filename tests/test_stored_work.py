"""Test jobs that read persisted data: selection output, saved models and lines from large CSV files."""

import csv
import json
import math
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tests.support.brute_force import SPLIT_METRICS, Samples
from tests.support.results import assert_close
from winnowfit.errors import InvalidInput
from winnowfit.plans.csv_reduction import reduce_csv_pair
from winnowfit.sources import csv_files


def number(cell):
    value = (
        float(cell)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell)
        else math.nan
    )
    return value if math.isfinite(value) else math.nan


def read_valid_rows(path):
    header, *rows = csv.reader(
        line
        for line in pd.read_parquet(path).sort_values("byte_offset").line
        if line.strip()
    )
    valid_rows = {
        row_no: row for row_no, row in enumerate(rows) if len(row) == len(header)
    }
    return pd.DataFrame.from_dict(valid_rows, "index", columns=header)


def test_csv_round_trip_preserves_row_order(spark, made_up_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", 50_000)
    tables = (
        spark.read.parquet(str(made_up_dir / f"{role}_csv.parquet"))
        for role in ("train", "test")
    )
    inputs = [csv_files.parse_csv_lines(lines_df, 6) for lines_df in tables]
    with pytest.raises(InvalidInput, match="the 12 features"):
        reduce_csv_pair(*inputs, str(tmp_path), size=13)
    result_rows = (
        reduce_csv_pair(*inputs, str(tmp_path), size=12)
        .where("split = 'test'")
        .orderBy("row_no")
        .collect()
    )
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(tmp_path.rglob("*_test.csv/*.csv"))
    ]
    lines = [line for _, *data_lines in parts for line in data_lines]
    assert parts[0][0][9:13] == ["pH 7.4", "mass, dry", "Länge", "site"]
    assert [row.row_no for row in result_rows] == list(
        read_valid_rows(made_up_dir / "test_csv.parquet").index
    )
    assert_close(
        [list(map(number, line[:12])) for line in lines],
        [row.features for row in result_rows],
        0,
        0,
    )
    assert [[cell or None for cell in line[12:]] for line in lines] == [
        row.labels for row in result_rows
    ]
    assert list(pd.read_csv(tmp_path / "v000001/quarantine.csv").malformed_lines) == [
        3,
        3,
    ]
