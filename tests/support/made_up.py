"""Small synthetic tables matching the queries' input schemas. Much of the data is intentionally malformed."""

from datetime import UTC, datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LABELS = ["lab_a", "lab_b", "lab_c", "lab_d", "lab_e", "hl_10"]
# Narrow-table features: linear and nonlinear predictors of the target, a constant column and a duplicate pair.
LINEAR_SIGNALS = {"feat_1", "feat_4", "feat_7"}
CURVED_SIGNAL = "feat_9"
CONSTANT, TWINS = "feat_6", ("feat_10", "feat_13")

BIG_ID = 2**40
_CSV_FEATURES = [
    *(f"g{number}" for number in range(1, 10)),
    "pH 7.4",
    '"mass, dry"',
    "Länge",
]
_START = datetime(2025, 1, 1, tzinfo=UTC)
_TIMESTAMP = pa.timestamp("us", "UTC")


def _timestamp_at_minute(count):
    return _START + timedelta(minutes=int(count))


def _make_narrow_features(rng, rows):
    x = {
        f"feat_{number}": rng.normal(number, 1, rows).round(3)
        for number in range(1, 26)
    }
    x |= {
        "feat_1": rng.poisson(9, rows),
        "feat_2": rng.integers(0, 2, rows),
        "feat_3": np.where(rng.random(rows) < 0.9, 0, rng.exponential(3, rows)),
        "feat_4": x["feat_4"] + 1e6,
        "feat_5": x["feat_5"] / 100,
        CONSTANT: np.full(rows, 0.1),
        TWINS[1]: x[TWINS[0]],
        "feat_14": x["feat_11"] + rng.normal(0, 0.05, rows),
    }
    linear_signal = (
        0.9 * x["feat_1"]
        + 2.5 * (x["feat_4"] - 1e6)
        - 2 * x["feat_7"]
        + 1.2 * x[TWINS[0]]
    )
    return x, linear_signal + 3.5 * np.abs(x[CURVED_SIGNAL] - 9)


def _make_wide_features(rng, rows):
    group_rates = rng.gamma(2, 1, (rows, 41))
    x = {
        f"feat_{number}": rng.poisson(group_rates[:, number % 41])
        for number in range(1, 821)
    }
    x |= {f"feat_{number}": rng.random(rows).round(4) for number in range(1, 21)}
    x |= {"feat_100": np.zeros(rows, int), "feat_300": x["feat_50"]}
    return x, 9 * x["feat_3"] + 1.5 * x["feat_50"] - 1.2 * x["feat_444"] + x["feat_810"]


def _make_samples(rng, rows, make_features):
    """Build a sample table with duplicates, null and non-finite values, and about a third of its rows in one batch."""
    features, signal = make_features(rng, rows)
    labels = {
        name: (signal + rng.normal(0, 6 - index, rows)).round(2)
        for index, name in enumerate(LABELS)
    }
    source_indices = np.where(
        rng.random(rows) < 0.02, rng.integers(0, rows, rows), np.arange(rows)
    )
    columns = {
        name: values[source_indices].tolist()
        for name, values in (features | labels).items()
    }
    edge_cases = [
        ("feat_2", None),
        ("feat_7", np.nan),
        ("feat_8", np.inf),
        ("feat_8", -np.inf),
        ("feat_20", None),
    ]
    edge_cases += [
        ("hl_10", None),
        ("hl_10", np.nan),
        ("lab_a", None),
        ("lab_b", None),
        ("feat_3", -0.0),
    ]
    for (name, value), row in zip(2 * edge_cases, rng.permutation(rows)):
        columns[name][row] = value
    row_ids = (
        np.cumsum(rng.integers(1, 50, rows))
        - 100
        + BIG_ID * (np.arange(rows) > 0.7 * rows)
    )
    batch_ids = np.where(rng.random(rows) < 1 / 3, BIG_ID, rng.integers(0, 40, rows))
    timestamps = [
        None if rng.random() < 0.02 else _timestamp_at_minute(rng.integers(0, 20_000))
        for _ in range(rows)
    ]
    metadata_columns = {
        "row_id": row_ids,
        "batch_id": pa.array(batch_ids, mask=rng.random(rows) < 0.03),
        "measured_at": pa.array(timestamps, _TIMESTAMP),
    }
    column_types = {
        name: pa.int32() if values.dtype.kind == "i" else pa.float64()
        for name, values in (features | labels).items()
    }
    table = pa.table(
        metadata_columns
        | {
            name: pa.array(values, column_types[name])
            for name, values in columns.items()
        }
    )
    return table.take(rng.permutation(rows))


def make_clean_csv_lines(rng, features, rows, labels=LABELS):
    """Generate the lines of a well-formed CSV file whose labels depend on ``g1`` and ``g3``."""
    values = {name: rng.normal(0, 1, rows) for name in ("g1", "g3", *features)}
    values |= {
        name: 3 * values["g1"] - 2 * values["g3"] + rng.normal(0, 0.3, rows)
        for name in labels
    }
    column_names = [*features, *labels]
    return [
        ",".join(column_names),
        *(
            ",".join(f"{values[name][row]:.3f}" for name in column_names)
            for row in range(rows)
        ),
    ]


def _make_csv_lines_table(rng):
    features = [f"g{number}" for number in range(1, 9)]
    clean_lines = make_clean_csv_lines(rng, features, 80)
    line_suffix = clean_lines[1].partition(",")[2]
    edge_case_cells = [
        "NA",
        "",
        "inf",
        "NaN",
        "7d",
        "1e999",
        "0x1F",
        "x" * 30_000,
        '" 1.5e-2 "',
        "+.5",
        "\t2.",
    ]
    dirty_lines = [
        " \t\r",
        clean_lines[0].replace("g2", ' "g2" ') + "\r",
        *clean_lines[1:],
        "",
        clean_lines[0],
        clean_lines[5],
        line_suffix,
        f"1,2,{line_suffix}",
    ]
    files = {
        BIG_ID: (
            dirty_lines + [f"{cell},{line_suffix}\r" for cell in edge_case_cells],
            make_clean_csv_lines(rng, features, 30),
        ),
        2: (
            make_clean_csv_lines(rng, features, 40),
            make_clean_csv_lines(rng, ["größe", *features[:0:-1], "g1", "G4x"], 12),
        ),
        3: (
            make_clean_csv_lines(rng, [*features, "G1"], 20),
            make_clean_csv_lines(rng, features, 8),
        ),
        4: (make_clean_csv_lines(rng, features, 20), None),
        5: (
            make_clean_csv_lines(rng, features[:3], 20),
            make_clean_csv_lines(rng, features[:3], 8),
        ),
        6: (
            make_clean_csv_lines(rng, features, 0),
            make_clean_csv_lines(rng, features, 5),
        ),
        7: (
            make_clean_csv_lines(rng, features[:4], 15, LABELS[-2:]),
            make_clean_csv_lines(rng, features[:4], 5, LABELS[-2:]),
        ),
        8: (
            [
                clean_lines[0],
                *(line.rpartition(",")[0] + ",0.1" for line in clean_lines[1:20]),
            ],
            clean_lines[:2],
        ),
        9: (
            make_clean_csv_lines(rng, features, 4),
            make_clean_csv_lines(rng, features[1:], 6),
        ),
        10: (
            make_clean_csv_lines(rng, features, 12),
            make_clean_csv_lines(rng, features, 0),
        ),
    }
    rows = [
        {"dataset_id": dataset_id, "role": role, "line_no": line_no, "line": line}
        for dataset_id, file_pair in files.items()
        for role, lines in zip(("train", "test"), file_pair)
        for line_no, line in enumerate(lines or [], start=1)
    ]
    return pa.Table.from_pylist(rows).take(rng.permutation(len(rows)))


def _make_large_csv(rng, features, rows, max_lines=None):
    """Build a shuffled table of CSV lines with text labels and malformed rows; ``max_lines`` caps non-header lines."""
    text_values = [
        "007",
        "NA",
        "null",
        " padded ",
        "back\\slash\\",
        '"a, b"',
        '"say ""hi"""',
        '""',
        "",
        "größe",
        "#",
    ]
    text_values.append("x" * 30_000)
    _, *numeric_lines = make_clean_csv_lines(rng, features, rows, LABELS[-2:])
    lines = [",".join([*features, "site", "lot", "remark", "note", *LABELS[-2:]])]
    for line in numeric_lines:
        feature_cells, label, target = line.rsplit(",", 2)
        lines.append(
            ",".join(
                [
                    feature_cells,
                    *(
                        text_values[index]
                        for index in rng.integers(0, len(text_values), 4)
                    ),
                    label,
                    target,
                ]
            )
        )
    line_suffix = lines[1].partition(",")[2]
    edge_case_lines = [
        f"{cell},{line_suffix}"
        for cell in ("", "NA", "inf", "7d", "1e999", '"1.5e-1"', " 2. ")
    ]
    lines[20:20] = [
        "",
        "   ",
        lines[0],
        lines[3],
        line_suffix,
        f"1,2,{line_suffix}",
        lines[4] + ",",
        lines[5] + "x",
        *edge_case_lines,
    ]
    lines = lines[: None if max_lines is None else max_lines + 1]
    offsets = np.cumsum([0, *(len(line) + 1 for line in lines[:-1])]) + BIG_ID * (
        np.arange(len(lines)) > 25
    )
    return pa.table({"byte_offset": offsets, "line": lines}).take(
        rng.permutation(len(lines))
    )


def _make_run_requests():
    defaults = {
        "dataset_id": BIG_ID,
        "target_col": "hl_10",
        "methods": ["kbest_f"],
        "sizes": [2, 4],
    }
    overrides = [
        {},
        {"list_name": "", "label_col": "", "methods": ["kbest_f", "mrmr", "mrmr"]},
        {
            "dataset_id": 2,
            "list_name": "everything",
            "sizes": [3],
            "scale": "Y",
            "kfold": 3,
        },
        {
            "dataset_id": 2,
            "methods": None,
            "sizes": [2, 2],
            "skip_training": True,
            "target_col": None,
        },
        {
            "label_col": "lab_a",
            "target_col": "",
            "param_opt": "Y",
            "list_name": "windows",
            "methods": ["lasso"],
        },
        {"dataset_id": 7, "n_label_cols": 2, "list_name": "windows", "param_opt": "y"},
        {"dataset_id": 9},
        *({"dataset_id": dataset_id} for dataset_id in (None, 3, 4, 5, 6, 404)),
        *({"methods": methods} for methods in ([], ["Lasso"], ["mrmr", None])),
        *({"sizes": sizes} for sizes in (None, [], [0], [2, None])),
        *({"n_label_cols": count} for count in (0, 14, 2000, -(2**31))),
        {"target_col": "g1"},
        {"target_col": None},
        {"label_col": "HL_10"},
        {"list_name": "lost"},
        {"list_name": "empty"},
        {"kfold": 1},
    ]
    schema = pa.schema(
        dict.fromkeys(["run_id", "dataset_id"], pa.int64())
        | {
            "submitted_at": _TIMESTAMP,
            "methods": pa.list_(pa.string()),
            "sizes": pa.list_(pa.int32()),
        }
        | dict.fromkeys(["n_label_cols", "kfold"], pa.int32())
        | dict.fromkeys(
            ["target_col", "label_col", "param_opt", "scale", "list_name"], pa.string()
        )
        | dict.fromkeys(["skip_scaling", "skip_training"], pa.bool_())
    )
    rows = [
        {"run_id": run_id, "submitted_at": _timestamp_at_minute(run_id)}
        | defaults
        | override
        for run_id, override in enumerate(overrides, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def _make_algorithm_lists():
    contents = {
        "list": "# made up\nLR\n\n  rid \nKNN\nRID\n\tDTR",
        "everything": "all\nLR\n",
        "windows": "RID\r\n\r\n #XGB\r\nLAS\r\n",
        "empty": "",
    }
    return pa.table({"list_name": list(contents), "content": list(contents.values())})


def _make_output_files():
    top2_prefix = "kbest_f/kbest_f_top_2"
    top4_prefix = "kbest_f/kbest_f_top_4"
    listings = [
        (1, f"{top2_prefix}_train.csv", 10, 5),
        (1, f"{top2_prefix}_train.csv", 10, 5),
        (1, f"{top2_prefix}_train.csv", 12, 1),
        (1, f"{top2_prefix}_test.csv", 0, 2),
        (1, f"{top2_prefix}_test.csv", 9, 3),
        (1, f"{top2_prefix}_result/result.LR", 4, 6),
        (1, f"{top2_prefix}_result/param_LR.csv", 0, 6),
        (1, f"{top2_prefix}_result/param_LR.csv", 4, 6),
        (1, f"{top2_prefix}_result/result.DTR", 4, 6),
        (1, f"{top2_prefix}_result/param_DTR.csv", 4, 6),
        (1, f"{top2_prefix}_result/param_DTR.csv", 0, 7),
        (1, f"{top4_prefix}_train.csv", 10, 1),
        (1, f"{top4_prefix}_TEST.csv", 10, 1),
        (2, f"{top4_prefix}_test.csv", 10, 1),
        (2, "mrmr/mrmr_top_9_train.csv", 3, 90_000),
        (2, "mrmr/mrmr_top_9_test.csv", 3, 1),
        (2, "mrmr/mrmr_train.csv", 3, 1),
        (2, "mrmr/mrmr_old/mrmr_top_2_train.csv", 3, 1),
        (2, "mrmr/mrmr_größe_train.csv_train.csv", 3, 1),
        (2, "mrmr/mrmr_größe_train.csv_test.csv", 3, 2),
        (2, "mrmr/mrmr_top_2_trainXcsv", 3, 1),
        (2, "lasso/lasso_top_2_train.csv", 3, 1),
        (4, "rfe_rf/rfe_rf_top_2_train.csv", 3, 1),
        (4, "rfe_rf/rfe_rf_top_2_test.csv", 3, 1),
        (20, f"{top4_prefix}_train.csv", 3, 1),
        (BIG_ID, f"{top2_prefix}_train.csv", 3, 1),
        (BIG_ID, f"{top2_prefix}_test.csv", 3, 4),
    ]
    run_ids, paths, sizes, minutes = zip(*listings)
    return pa.table(
        {
            "run_id": run_ids,
            "path": paths,
            "size_bytes": sizes,
            "modified_at": list(map(_timestamp_at_minute, minutes)),
        }
    )


def _shuffle_with_duplicates(rng, table):
    """Return the rows in random order, with some of them duplicated."""
    indices = np.concatenate(
        [np.arange(len(table)), rng.integers(0, len(table), len(table) // 10)]
    )
    return table.take(rng.permutation(indices))


def _make_selection_log(rng):
    features = [
        *(f"g{number}" for number in range(1, 13)),
        "G1",
        " g1",
        'gr"ö\\ße',
        None,
    ]
    rows = [
        {
            "run_id": run_id,
            "method": method,
            "set_name": f"top_{size}",
            "pos": np.int32(pos),
            "feature": features[index],
        }
        for run_id, method, size in product(
            (1, 2, 3, 8, BIG_ID), ("lasso", "mrmr", "kbest_f", "Zed"), (1, 6)
        )
        if rng.random() < 0.85
        for pos, index in enumerate(
            rng.integers(0 if size > 1 else -3, len(features) if size > 1 else 0, size),
            start=1,
        )
    ]
    return _shuffle_with_duplicates(rng, pa.Table.from_pylist(rows))


def _make_prediction_log(rng):
    rows = []
    for run_id, method, algo, attempt in product(
        (1, 2, 3, BIG_ID), ("lasso", "mrmr"), ("LR", "RID", "DTR"), (1, 2, 5)
    ):
        for split in ("cv", "test", "extra"):
            if rng.random() < (0.05 if attempt == 1 and split != "extra" else 0.6):
                continue
            num_rows = 60 if run_id == BIG_ID else rng.integers(1, 12)
            targets = (
                np.full(num_rows, 0.1)
                if rng.random() < 0.1
                else rng.normal(20, 3, num_rows)
            )
            predictions = (
                np.full(num_rows, 19.9)
                if rng.random() < 0.1
                else targets + rng.normal(0, 1, num_rows)
            )
            if run_id == 3:
                targets = np.arange(4.0)
                predictions = np.arange(4.0) + (split == "test")
            for row_no, pair in enumerate(zip(targets.tolist(), predictions.tolist())):
                y_true, y_pred = (
                    value if rng.random() < 0.95 else rng.choice([None, np.nan, np.inf])
                    for value in pair
                )
                model_key = {
                    "run_id": run_id,
                    "method": method,
                    "set_name": "top_2",
                    "algo": algo,
                }
                row_key = {
                    "attempt": np.int32(attempt),
                    "split": split,
                    "row_no": row_no,
                }
                written_at = _timestamp_at_minute(rng.integers(0, 50_000))
                rows.append(
                    model_key
                    | row_key
                    | {"y_true": y_true, "y_pred": y_pred, "written_at": written_at}
                )
    return _shuffle_with_duplicates(rng, pa.Table.from_pylist(rows))


def _make_feature_lists():
    feature_sets = {
        ("lab", "top_3"): ["feat_7", "feat_1", "feat_4"],
        ("lab", "repeats"): ["feat_9", None, TWINS[1], "feat_9", TWINS[0], CONSTANT],
        ("../up", "a/b c"): ["feat_8", "feat_20"],
        ("lab", "train_only"): ["feat_20"],
        ("lab", "nothing"): [None],
        ("typos", "many"): [
            "feat_1",
            "Feat_2",
            " feat_3",
            "hl_10",
            "row_id",
            "feat_25",
            "feat_99",
        ],
    }
    rows = [
        {
            "method": method,
            "set_name": set_name,
            "pos": np.int32(pos),
            "feature": feature,
        }
        for (method, set_name), features in feature_sets.items()
        for pos, feature in enumerate(features, start=1)
    ]
    return pa.Table.from_pylist(rows[::-1])


def write_tables(data_dir, train_rows=None):
    """Write all tables to ``data_dir`` as Parquet; ``train_rows`` limits the row count of the training tables."""
    rng = np.random.default_rng(7)
    test_table = _make_samples(rng, 300, _make_narrow_features).drop_columns("feat_20")
    column_names = test_table.column_names
    tables = {
        "train_samples": _make_samples(rng, 800, _make_narrow_features).drop_columns(
            "feat_25"
        )[:train_rows],
        "test_samples": test_table.select(
            [*column_names[:3], *column_names[3:-6][::-1], *column_names[-6:]]
        ),
        "wide_train": _make_samples(rng, 140, _make_wide_features)[:train_rows],
        "wide_test": _make_samples(rng, 60, _make_wide_features),
        "csv_lines": _make_csv_lines_table(rng),
        "run_requests": _make_run_requests(),
        "algorithm_lists": _make_algorithm_lists(),
        "output_files": _make_output_files(),
        "selection_log": _make_selection_log(rng),
        "prediction_log": _make_prediction_log(rng),
        "feature_lists": _make_feature_lists(),
        "train_csv": _make_large_csv(
            rng, [*_CSV_FEATURES, "train only"], 60, train_rows
        ),
        "test_csv": _make_large_csv(rng, ["test only", *_CSV_FEATURES[::-1]], 30),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir
