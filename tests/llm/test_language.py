import numpy as np
import pytest

from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from winnowfit.llm import language
from winnowfit.llm.language import fit_languages, count_ngrams, identify_languages
from winnowfit.sources.frames import create_small_dataframe

# Synthetic languages. "cc" uses two scripts, so a single centroid cannot represent it.
SYLLABLES = [
    ("aa", "th er on an ing wh st ea".split()),
    ("bb", "ci ón os ll an ez ñe st".split()),
    ("cc", "zl ko vi ja ič er dr mo".split()),
    ("cc", "зл ко ви ја ич ер др мо".split()),
]


def example(doc_id):
    lang, syllables = SYLLABLES[doc_id % 4]
    return doc_id, generate_text(doc_id, 10 + doc_id % 97, syllables), lang


def make_labelled_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).selectExpr("*", "1 AS text_hash")


def collect_language_predictions(spark, model, rows):
    return identify_languages(make_documents_df(spark, rows), model).collect()


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "12 !", "yy"), (3, "unlabelled", None)]
    rows = [*map(example, range(600)), *[example(0)] * 300, *invalid_rows]
    return fit_languages(make_labelled_df(spark, rows), examples_per_language=100)


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = list(map(example, range(600, 900)))
    predictions = {
        row.doc_id: row
        for row in collect_language_predictions(
            spark, model, [row[:2] for row in held_out]
        )
    }
    assert all(
        predictions[doc_id].nearest == lang and 0.4 < predictions[doc_id].score <= 1
        for doc_id, _, lang in held_out
    )
    assert np.mean([row.rejected for row in predictions.values()]) < 0.03
    assert set(model.languages) == {"aa", "bb", "cc"} and len(model.languages) > 6
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_rejects_unknown_language(spark, model):
    [row] = collect_language_predictions(
        spark, model, [(1, generate_text(1, 80, "κα λη με ρα qu xy".split()))]
    )
    assert (row.language, row.rejected) == (
        "und",
        True,
    ) and row.nearest in model.languages


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 200, SYLLABLES[0][1])
        + " "
        + generate_text(2, 70_000, SYLLABLES[1][1])
    )
    assert collect_language_predictions(spark, model, [(1, text)])[0].nearest == "bb"


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected_counts = count_ngrams(generate_text(1, 300))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 50)
    assert np.array_equal(count_ngrams(generate_text(1, 300)), expected_counts)


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    predictions = collect_language_predictions(spark, model, edge_case_rows())
    assert len(predictions) == len(edge_case_rows())
    assert {(row.doc_id, row.score) for row in predictions if row.nearest == "und"} == {
        (doc_id, 0.0) for doc_id in (9001, 9002, 9003, 2**63 - 1)
    }


def test_empty_tables(spark, model):
    assert collect_language_predictions(spark, model, []) == []
    assert collect_language_predictions(
        spark, fit_languages(make_labelled_df(spark, [])), [(1, "text")]
    ) == [(1, "und", "und", 0.0, True)]
