import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
)
from winnowfit.llm.licenses import (
    PARAGRAPH_SEPARATOR,
    find_matching_blocks,
    scan_licenses,
)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_block_template_pairs_match_brute_force(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{index}" for index in range(25)]

    def sample_text(word_limit):
        return " ".join(
            rng.choices(vocabulary, range(25, 0, -1), k=rng.randrange(word_limit))
        )

    templates = [(f"t{index}", sample_text(14)) for index in range(15)]
    templates += [("none", "!"), ("rare", "w0 w1 w2 w3 absent")]
    rows = [
        (doc_id, "\n".join(sample_text(30) + " Other" for _ in range(4)))
        for doc_id in range(80)
    ]
    rows += [rows[0], *edge_case_rows()]
    expected = [
        (
            doc_id,
            block_index,
            template_index,
            label,
            len(template_words & set(split_words(line))) / len(template_words),
        )
        for doc_id, text in rows
        for block_index, line in enumerate((text or "").split("\n"))
        for template_index, (label, template) in enumerate(templates)
        if (template_words := set(split_words(template)))
        and len(template_words & set(split_words(line)))
        >= Fraction(threshold) * len(template_words)
    ]
    assert expected and to_multiset(
        find_matching_blocks(
            make_documents_df(spark, rows), templates, float(threshold)
        )
    ) == to_multiset(expected)


def test_detects_license_phrases_and_notices(spark):
    rows = [
        (1, "Intro words.\nLicensed under CC BY-NC 4.0.\nALL rights\nreserved"),
        (2, "Under the Apache License (version 2.0), as amended"),
        (3, "acc by; écc by; cc bye; general public licenses; cc cc_by cc"),
        (4, generate_text("long", 40_000) + "\nReleased under the MIT License."),
        (None, "the general, public - license"),
    ]
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (list(map(tuple, row.mentions)), row.labels, row.score)
        for row in actual
    } == {
        1: ([(4, "cc-by"), (9, "reserved")], ["cc-by", "cc-by-nc", "reserved"], 1.0),
        2: ([], ["apache-2.0"], 7 / 8),
        3: ([(10, "cc-by")], ["cc-by"], 0.0),
        4: ([], ["mit"], 1.0),
        None: ([(1, "gpl")], ["gpl"], 0.0),
    }


def test_detects_line_wrapped_notice_with_paragraph_separator(spark):
    text = "code\n\nPermission is hereby granted, free of\ncharge, to any person obtaining\na copy of this software"
    assert scan_licenses(
        make_documents_df(spark, [(1, text)]), block_separator=PARAGRAPH_SEPARATOR
    ).first().notices == [(1, "mit", 1.0)]


def test_edge_case_rows_have_word_counts_but_no_labels(spark):
    actual_df = scan_licenses(make_documents_df(spark, edge_case_rows())).selectExpr(
        "doc_id", "n_words", "size(labels)"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, len(split_words(text)), 0) for doc_id, text in edge_case_rows()
    )


def test_empty_table_and_empty_license_definitions(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert scan_licenses(
        make_documents_df(spark, [(1, "cc by")]), [], {}
    ).collect() == [(1, 2, [], [], [], 0.0)]
