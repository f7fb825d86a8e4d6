"""Test sample table readers and fault-tolerant output storage."""

import pandas as pd
import pytest

from winnowfit.errors import InvalidInput
from winnowfit.session import CHECKPOINT_DIR_KEY, make_output_path, get_shared_dir
from winnowfit.sources.samples import Dataset, read_input, read_samples
from winnowfit.sources.storage import VersionedFolder, escape_path_segment


def make_empty_df(spark, column_names):
    return spark.createDataFrame(
        [], ", ".join(f"`{name}` double" for name in column_names.split())
    )


def test_non_numeric_csv_values_are_read_as_null(spark, tmp_path):
    # Synthetic rows, intentionally malformed.
    (tmp_path / "samples.COM").write_bytes(
        'a.b,"c d", größe\r\n1, 2e1 ,"3"\r\n\r\nNA,,x\r\n4,5,6'.encode()
    )
    df = read_samples(spark, str(tmp_path / "samples.COM"))
    assert df.columns == ["row_id", "a.b", "c d", "größe"]
    assert sorted(df.collect()) == [(0, 1, 20, 3), (1, None, None, None), (2, 4, 5, 6)]


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b,y\n1,2,3\n")
    (tmp_path / "second.csv").write_text("b,a,y\n2,1,3\n")
    with pytest.raises(InvalidInput, match="same header"):
        read_samples(spark, str(tmp_path))


@pytest.mark.parametrize("first", ["a", "row_id", ""])
def test_rows_with_wrong_field_count_are_quarantined_and_counted(
    spark, tmp_path, caplog, first
):
    # Synthetic rows, intentionally malformed.
    (tmp_path / "samples.csv").write_text(f"{first},b,y\n0,2,3\n1,5,20,200\n2,6\n3,,\n")
    actual = read_input(spark, str(tmp_path / "samples.csv"))
    assert sorted(actual.rows.select("row_id", "y").collect()) == [(0, 3), (3, None)]
    assert sorted(actual.malformed.collect()) == [(1, "1,5,20,200"), (2, "2,6")]
    assert actual.malformed_count == 2 and "2 lines" in caplog.text


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_row_ids_preserve_input_order_across_files_and_splits(
    spark, tmp_path, file_format
):
    for name, numbers in (
        ("a", range(40)),
        ("b", range(40, 900)),
        ("c", range(900, 1000)),
    ):
        getattr(pd.DataFrame({"number": numbers}), f"to_{file_format}")(
            tmp_path / name, index=False
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    assert sorted(read_samples(session, str(tmp_path)).collect()) == [
        (number, number) for number in range(1000)
    ]


def test_rejects_missing_or_invalid_inputs(spark, tmp_path):
    for path in (tmp_path, tmp_path / "nowhere.csv"):
        with pytest.raises(FileNotFoundError):
            read_samples(spark, str(path))
    for content, message in (("a,b,A\n1,2,3\n", "twice"), ("\n", "no header")):
        (tmp_path / "samples.csv").write_text(content)
        with pytest.raises(InvalidInput, match=message):
            read_samples(spark, str(tmp_path / "samples.csv"))


def test_common_features_preserve_training_column_order(spark, caplog):
    dataset = Dataset.from_label_block(
        make_empty_df(spark, "row_id a b c y z"), make_empty_df(spark, "d c a y z"), 2
    )
    assert (dataset.features, dataset.labels, dataset.target) == (
        ("a", "c"),
        ("y", "z"),
        "z",
    )
    assert "['b', 'd']" in caplog.text


@pytest.mark.parametrize(
    ("test_columns", "settings", "message"),
    [
        ("a b y", {"label_count": 0}, "between 1 and 2"),
        ("a b y", {"label_count": 3}, "between 1 and 2"),
        ("a b y", {"label_count": 1, "target": "a"}, r"none of the labels \['y'\]"),
        ("c d y", {"label_count": 1}, "no feature in common"),
    ],
)
def test_rejects_invalid_column_layouts(spark, test_columns, settings, message):
    with pytest.raises(InvalidInput, match=message):
        Dataset.from_label_block(
            make_empty_df(spark, "a b y"),
            make_empty_df(spark, test_columns),
            **settings,
        )


def test_rejects_string_column(spark):
    with pytest.raises(InvalidInput, match="not numeric.*name"):
        Dataset.from_label_block(
            spark.createDataFrame([], "name string, y double"), label_count=1
        )


@pytest.mark.parametrize("name", ["..", "a/b", "_hidden", ".", "", "a*b", "x:y"])
def test_escaped_name_is_single_non_hidden_path_segment(name):
    assert escape_path_segment(name)[0] not in "._" and not set(
        escape_path_segment(name)
    ) & set("/*:")


def test_output_path_is_under_configured_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get(CHECKPOINT_DIR_KEY)
    assert make_output_path(spark, "job").startswith(get_shared_dir(spark))


def test_uncommitted_version_is_never_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.new_version() as first_version:
        assert folder.current() is None
    with pytest.raises(KeyboardInterrupt), folder.new_version():
        raise KeyboardInterrupt
    assert list(folder.committed()) == [first_version]
