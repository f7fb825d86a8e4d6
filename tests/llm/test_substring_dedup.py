import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from winnowfit.llm.substring_dedup import remove_repeats


def split_words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_remove_repeats(rows, window):
    tokenized_texts = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for words in tokenized_texts
        for start in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        repeat_starts = [
            start
            for start in range(len(words) - window + 1)
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


def run_remove_repeats(spark, rows, window):
    result = remove_repeats(make_documents_df(spark, rows), window).collect()
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )


def test_removes_only_repeats_of_at_least_window_length_at_any_offset(spark):
    rows = edge_case_rows() + [
        (1, "la " * 36),
        (2, "lu " * 35),
        (3, f"{generate_text('own', 40)} between {generate_text('own', 40)}"),
    ]
    for offset in range(19):
        for length in (34, 35, 60):
            passage = generate_text(f"{offset} {length}", length)
            rows.append(
                (
                    len(rows) + 10,
                    f"{generate_text(len(rows), offset)} first{offset} {passage} x{length}",
                )
            )
            rows.append(
                (
                    len(rows) + 10,
                    passage.replace(" ", "\n\t")
                    + " "
                    + generate_text(len(rows), 7 * offset),
                )
            )
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 23)} {generate_text('hot', 50)} {doc_id}",
        )
        for doc_id in range(500, 700)
    ]
    assert run_remove_repeats(spark, rows, 35) == to_multiset(
        reference_remove_repeats(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 8, 11])
def test_small_vocabulary_with_false_positive_anchors_matches_reference(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abA", k=rng.randrange(60))))
        for doc_id in range(60)
    ] + [(60, "once")]
    assert run_remove_repeats(spark, rows, window) == to_multiset(
        reference_remove_repeats(rows, window)
    )


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "Title\n\na b c d e\nThe  end"), (2, "a b c"), (3, "c d e")]
    actual = (
        remove_repeats(make_documents_df(spark, rows), 3).filter("doc_id = 1").first()
    )
    assert (list(map(tuple, actual.spans)), actual.text) == (
        [(1, 5)],
        "Title\n\nThe  end",
    )


def test_empty_table_and_only_empty_texts(spark):
    assert run_remove_repeats(spark, [], 35) == to_multiset([])
    assert run_remove_repeats(spark, [(1, None), (2, "")], 35) == to_multiset(
        [(1, 0, 0, ()), (2, 0, 0, ())]
    )
