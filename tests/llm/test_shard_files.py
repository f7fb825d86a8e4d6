import pyarrow.parquet as pq

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from winnowfit.llm.sharding import assign_shards, write_shards

ROWS = [
    (doc_id, generate_text(doc_id, 300) if doc_id % 3 else "a common text")
    for doc_id in range(600)
] + edge_case_rows()


def test_writes_all_rows_to_assigned_shards_in_slot_order(spark, tmp_path):
    docs = make_documents_df(spark, ROWS)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), 4, column="part")
    assert to_multiset(spark.read.parquet(str(output_dir)).drop("part")) == to_multiset(
        with_extra_columns(ROWS)
    )
    written_rows = [
        (shard, doc_id)
        for shard in range(4)
        for file in sorted(output_dir.glob(f"part={shard}/*.parquet"))
        for doc_id in pq.ParquetFile(file).read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert (
        written_rows
        == assign_shards(docs, 4)
        .orderBy("shard", "slot")
        .select("shard", "doc_id")
        .collect()
    )


def test_overwrites_conflicting_column_and_skips_empty_shards(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [(1, None), (2, ""), (3, "x")]),
        str(tmp_path / "few"),
        5,
    )
    shard_by_doc_id = dict(
        spark.read.parquet(str(tmp_path / "few")).select("doc_id", "shard").collect()
    )
    assert shard_by_doc_id[1] == shard_by_doc_id[2] == 1 - shard_by_doc_id[3]
    write_shards(make_documents_df(spark, []), str(tmp_path / "none"), 5)
    assert not list((tmp_path / "none").glob("shard=*"))
