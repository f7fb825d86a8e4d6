"""Test that per-document filters use a single scan and shuffle only small inputs."""

import pytest

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    with_extra_columns,
)
from winnowfit.llm.decontamination import drop_contaminated
from winnowfit.llm.toxicity import ToxicityModel, drop_toxic
from winnowfit.sources import frames
from winnowfit.sources.frames import create_small_dataframe

# "grumbl" is a synthetic insult used only for this test.
TOXIC_ROWS = [
    (1, "you grumbl"),
    (1, "you grumbl"),
    (9008, "You GRUMBL!"),
    (None, "oh you grumbl"),
]


def without_insults(docs):
    return drop_toxic(docs, ToxicityModel({"grumbl": 5.0}, (0, 1), (4.0,)))


def without_quotes(docs):
    return drop_contaminated(
        docs,
        create_small_dataframe(
            docs.sparkSession, [("a", "you grumbl")], "item_id string, text string"
        ),
    )


@pytest.mark.parametrize("drop", [without_insults, without_quotes])
@pytest.mark.parametrize("splits, exchanges", [(0, 1), (10_000, 0)])
def test_filter_scans_once_and_shuffles_only_small_inputs(
    spark, tmp_path, capsys, monkeypatch, drop, splits, exchanges
):
    monkeypatch.setattr(frames, "scan_partitions", lambda scan: splits)
    make_documents_df(spark, TOXIC_ROWS + edge_case_rows()).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    filtered_df = drop(docs)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and plan.count("Exchange") == exchanges
    )
    assert filtered_df.schema == docs.schema and to_multiset(
        filtered_df
    ) == to_multiset(with_extra_columns(edge_case_rows()))
