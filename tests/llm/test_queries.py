"""Test query output columns, digests and the full pipeline on a synthetic corpus with injected test cases."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import generate_text
from tests.llm.test_bpe import WORDS, reference_round_trip
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_toxicity import make_graded_example
from tests.support.results import QueryResults, assert_same_rows
from winnowfit.llm import queries

QUESTION = generate_text("question", 12)
LONG = generate_text("original", 4000)
GRADED_EXAMPLES = [make_graded_example(doc_id) for doc_id in range(200)]
TEXTS = {doc_id: text for doc_id, text, _ in GRADED_EXAMPLES} | {
    300: LONG,
    301: LONG + " appended",
    302: generate_text("copied", 70),
    303: generate_text("copied", 70).replace("k", "K"),
    304: f"{generate_text('leaking', 90)} {QUESTION}",
    305: "Some words.\nCC BY\nReleased under the MIT License. All rights reserved",
    306: None,
    307: "",
}
QUERIES = [
    corpus_pipeline.run,
    queries.simhash_near_dedup,
    queries.url_filter,
    queries.bpe_round_trip,
    queries.language_id,
    queries.minimax_sharding,
]


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    languages = [
        "zz" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "aa" for doc_id in TEXTS
    ]
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "lang": languages,
        },
        "labels": {
            "doc_id": range(150),
            "toxic": [min(grade, 1) for _, _, grade in GRADED_EXAMPLES[:150]],
        },
        "benchmark": {"item_id": [2, 10], "text": [QUESTION, QUESTION]},
        "pages": {
            "page_id": [1, 2],
            "url": ["http://a.net/es/", "http://b.org/"],
            "html": [None, "<link rel=canonical href=//a.net/es/>"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tables_dir / f"{name}.parquet")
    return tables_dir


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    with QueryResults(spark, corpus_dir, QUERIES) as query_results:
        yield query_results


@pytest.mark.parametrize("tables", ["made up", "sf0.001"])
@pytest.mark.parametrize(
    "query",
    [queries.exact_dedup, queries.substring_dedup],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(request, spark, corpus_dir, query, tables):
    tables_dir = (
        corpus_dir
        if tables == "made up"
        else request.getfixturevalue("supplied_tables") / tables
    )
    with duckdb.connect() as conn:
        conn.read_parquet(str(tables_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(queries.get_reference_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, str(tables_dir)).toArrow(), expected)


def test_fingerprints_are_sixteen_hexadecimal_digits(results):
    actual = results(queries.simhash_near_dedup, "doc_id")
    assert actual.fingerprint.to_dict() == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in TEXTS.items()
    }
    assert actual.component_id[actual.component_id != actual.index].to_dict() == {
        301: 300,
        303: 302,
        307: 306,
    }


def test_item_ids_are_hashed_in_lexicographic_order(results):
    actual = results(queries.benchmark_decontamination, "doc_id")
    assert list(actual.loc[304]) == [102, 12, 2, sha256("10,2"), True, 12]
    assert list(actual.loc[306]) == [0, 0, 0, sha256(""), False, 0]


def test_all_shards_are_used(results):
    actual = results(queries.minimax_sharding, "doc_id")
    assert (
        set(actual.shard) == set(range(40))
        and set(actual.law) == {"bytes"}
        and actual.grown_shard.isna().all()
    )


def test_token_digests_match_reference(results):
    actual = results(queries.bpe_round_trip, "doc_id")
    for doc_id, text in TEXTS.items():
        n_tokens, ids, decoded = reference_round_trip(WORDS, text)
        assert list(actual.loc[doc_id])[:3] == [n_tokens, sha256(ids), sha256(decoded)]


def test_blocks_page_with_blocked_canonical_url(results):
    actual = results(queries.url_filter, "page_id")
    assert list(actual.verdict) == ["block", "block"] and list(
        actual.rule.fillna("none")
    ) == ["net/es/", "none"]


def test_flags_only_documents_with_insults_as_toxic(results):
    actual = results(queries.toxicity_severity, "doc_id")
    assert list(actual.index[actual.toxic]) == [
        doc_id for doc_id, _, grade in GRADED_EXAMPLES if grade
    ]


def test_license_summary(results):
    actual = results(queries.license_scan, "doc_id")
    assert list(actual.loc[305]) == [
        12,
        2,
        2,
        9,
        "cc-by,reserved",
        "cc-by,mit,reserved",
        1.0,
    ]
    assert list(actual.loc[306].dropna()) == [0, 0, "", "", 0.0]


def test_language_id_excludes_held_out_documents_from_training(results):
    actual = results(queries.language_id, "doc_id")
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in actual.index
    ]
    assert actual.lang_pred.to_dict() == {
        doc_id: "aa" if text else "und" for doc_id, text in TEXTS.items()
    }


def test_pipeline_filters_and_encodes_documents(results):
    dropped_ids = {doc_id for doc_id, _, grade in GRADED_EXAMPLES if grade} | {
        301,
        302,
        304,
        306,
    }
    actual = results(corpus_pipeline.run, "doc_id")
    assert actual.ids.to_dict() == {
        doc_id: reference_round_trip(WORDS, TEXTS[doc_id])[1]
        for doc_id in TEXTS.keys() - dropped_ids
    }
