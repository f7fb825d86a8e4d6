import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from winnowfit.llm.decontamination import drop_contaminated, find_contamination
from winnowfit.llm.suffix_array import SuffixArray
from winnowfit.sources.frames import create_small_dataframe

QUESTION = generate_text("question", 40).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:30]) + " " + generate_text("other", 9)),
    (11, "Short, rare item!"),
    (12, "echo " * 30),
    (None, "nameless entry"),
    (13, None),
    (14, "?!"),
]
ROWS = [
    (1, f"{generate_text(1, 20)} {' '.join(QUESTION)} {generate_text(2, 20)}"),
    (2, ",\n".join(QUESTION[3:13]).replace("k", "K")),
    (3, " ".join(QUESTION[3:12])),
    (4, " ".join(QUESTION[12:21])),
    (5, " ".join(QUESTION[:12] + ["gap"] + QUESTION[8:25])),
    (6, "SHORT rare-item, short rare items, short rare item"),
    (7, "echo " * 500),
    (8, "a nameless entry"),
    (8, "the same id, but clean"),
    (None, "short rare item"),
    *edge_case_rows(),
]


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_report(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ITEMS:
        item = split_words(item)
        length = min(len(item), 10)
        ngrams = {
            item[start : start + length] for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return doc_id, len(words), len(matched_positions), tuple(sorted(matched_item_ids))


def make_benchmark_df(spark, items=ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS end"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(-1, 2), max_size=12)
)
def test_suffix_array_is_sorted_and_finds_all_matches(tokens, query):
    tokens, query = [*tokens, 3], [*query, -1]
    index = SuffixArray(np.array(tokens))
    assert index.order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    actual = {
        (length, start, position)
        for length, *ranges in index.narrow(np.array(query))
        for start, low, high in zip(*ranges)
        for position in index.order[low:high]
    }
    assert actual == {
        (length, start, position)
        for start in range(len(query))
        for length in range(1, len(query) - start)
        for position in range(len(tokens))
        if tokens[position : position + length] == query[start : start + length]
    }


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_report_matches_brute_force_with_single_or_multiple_passes(spark, block_bytes):
    report = find_contamination(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark),
        block_bytes=block_bytes,
    ).collect()
    assert to_multiset(
        (*row[:3], tuple(row.item_ids)) for row in report
    ) == to_multiset(reference_report(*row) for row in ROWS)
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in report}
    assert matches[1] == [(20, 40, "2"), (35, 15, "10")]
    assert matches[5] == [(0, 12, "2"), (13, 17, "2"), (20, 10, "10")]


def test_matches_do_not_cross_document_boundaries(spark):
    split_passage_df = make_documents_df(spark, ROWS[2:4], partitions=1)
    assert (
        find_contamination(split_passage_df, make_benchmark_df(spark))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [row for row in ROWS if not reference_report(*row)[2]]
    assert to_multiset(
        drop_contaminated(make_documents_df(spark, ROWS), make_benchmark_df(spark))
    ) == to_multiset(with_extra_columns(clean_rows))


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents_df(spark, [(1, None)]), make_benchmark_df(spark)
    ).first() == (1, 0, 0, [], [])
