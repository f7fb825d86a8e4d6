import pytest

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from winnowfit.llm import documents as shared
from winnowfit.llm.exact_dedup import drop_duplicates, duplicate_groups

BASE = generate_text(1, 80)
ROWS = [
    (1, BASE + " end"),
    (2, BASE + " END"),
    (3, BASE + " and"),
    (4, BASE + " end "),
    (5, "x" + BASE[1:] + " end"),
    (None, BASE + " End"),
    (6, "shared id"),
    (6, "goes"),
    (7, "GOES"),
    *((doc_id, "a very common text") for doc_id in range(100, 400)),
    *edge_case_rows(),
]


def expected_dedup_rows():
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(lower_ascii(text), []).append(doc_id)
    for doc_id, text in ROWS:
        member_ids = ids_by_text[lower_ascii(text)]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(member_ids), doc_id == keep_id


@pytest.mark.parametrize("prefix_chars, sieve_words", [(64, 2**20), (1, 1)])
def test_groups_match_brute_force_regardless_of_prefilter_selectivity(
    spark, monkeypatch, prefix_chars, sieve_words
):
    monkeypatch.setattr(shared, "SIEVE_WORDS", sieve_words)
    assert to_multiset(
        duplicate_groups(make_documents_df(spark, ROWS), prefix_chars)
    ) == to_multiset(expected_dedup_rows())


@pytest.mark.parametrize("broadcast_keys, sieve_words", [(0, 1), (0, 16), (1000, 16)])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_keys, sieve_words
):
    monkeypatch.setattr(shared, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(shared, "SIEVE_WORDS", sieve_words)
    expected_rows = {
        row for row, (*_, is_kept) in zip(ROWS, expected_dedup_rows()) if is_kept
    }
    assert to_multiset(drop_duplicates(make_documents_df(spark, ROWS))) == to_multiset(
        with_extra_columns(expected_rows)
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = shared.flag_candidate_rows(
        spark.range(20_000), spark.range(500), ["id"]
    )
    candidate_ids = {row.id for row in flagged_df.filter("suspect").collect()}
    assert candidate_ids >= set(range(500)) and len(candidate_ids) < 510


def test_empty_table(spark):
    assert (
        duplicate_groups(make_documents_df(spark, [])).collect()
        == drop_duplicates(make_documents_df(spark, [])).collect()
        == []
    )
