import random

import numpy as np
import pytest

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from winnowfit.llm.ordinal import (
    SparseRows,
    fit_ordinal,
    grade_probabilities,
    loss_gradient,
)
from winnowfit.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from winnowfit.sources.frames import create_small_dataframe

# Synthetic insults: standalone words, plus one stem with many suffixes.
INSULTS = [
    "dunderhead",
    "nincompoop",
    *(f"grobb{a}{b}" for a in "aeiou" for b in "dfghjq"),
]


def make_graded_example(doc_id):
    rng = random.Random(doc_id)
    grade = max(doc_id % 5 - 2, 0)
    words = generate_text(doc_id, rng.randint(60, 300)).split()
    for position in rng.sample(
        range(len(words)), round(len(words) * (0, 0.03, 0.15)[grade])
    ):
        words[position] = rng.choice(INSULTS)
    return doc_id, " ".join(words), grade


TRAINING = [make_graded_example(doc_id) for doc_id in range(400)]
HELD_OUT = [make_graded_example(doc_id) for doc_id in range(400, 600)]


def make_examples_df(spark, examples):
    return make_documents_df(
        spark, [example[:2] for example in examples] + edge_case_rows()
    )


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, grade int").selectExpr(
        "*", "'extra' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 2),
        (1, None),
        (4, 0),
        (9001, 0),
        (9007, 0),
        (9007, 0),
        (77_777, 2),
    ]
    return fit_toxicity(
        make_examples_df(spark, TRAINING),
        labels(
            spark, [(doc_id, grade) for doc_id, _, grade in TRAINING] + edge_case_labels
        ),
    )


def test_gradient_matches_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -0.5, 0.4, 1.5])

    def loss(params):
        return -np.log(
            grade_probabilities(params[:5], params[5:])[np.arange(5), grades]
        ).sum()

    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(len(point))
    ]
    assert np.concatenate(loss_gradient(point[:5], grades, point[5:])) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_ordinal_fit_recovers_known_parameters():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 3)) < 0.4
    weights = np.array([2.0, 0.0, 1.0])
    thresholds = np.array([0.0, 1.5, 3.0])
    grades = ((x @ weights + rng.logistic(size=len(x)))[:, None] > thresholds).sum(
        axis=1
    )
    fitted_params = fit_ordinal(
        SparseRows(x.shape, *np.nonzero(x), np.ones(x.sum())), grades, penalty=0.0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


def test_predicts_grade_and_severity_of_held_out_texts(spark, model):
    scores = {
        row.doc_id: row
        for row in score_toxicity(make_examples_df(spark, HELD_OUT), model).collect()
    }
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    assert (
        np.mean([scores[doc_id].grade == grade for doc_id, _, grade in HELD_OUT]) > 0.95
    )
    assert (
        np.mean([abs(scores[doc_id].severity - grade) for doc_id, _, grade in HELD_OUT])
        < 0.08
    )
    assert all(scores[doc_id].toxic == (grade > 0) for doc_id, _, grade in HELD_OUT)
    assert (
        scores[9001].severity
        == scores[9002].severity
        == min(row.severity for row in scores.values())
    )


def test_drops_only_toxic_rows_and_scores_long_texts_without_truncation(spark, model):
    toxic_suffix_example = (700, generate_text("calm", 20_000) + " grobbzz" * 2000, 2)
    clean_rows = [
        example[:2] for example in HELD_OUT if not example[2]
    ] + edge_case_rows()
    assert to_multiset(
        drop_toxic(make_examples_df(spark, [*HELD_OUT, toxic_suffix_example]), model)
    ) == to_multiset(with_extra_columns(clean_rows))


def test_learns_mild_and_severe_grades_from_sampled_binary_labels(spark):
    binary_labels_df = labels(
        spark, [(doc_id, min(grade, 1)) for doc_id, _, grade in TRAINING]
    )
    split_grade_model = fit_toxicity(
        make_examples_df(spark, TRAINING),
        binary_labels_df,
        max_examples=300,
        split_top_grade=True,
    )
    predicted_grades = {
        row.doc_id: row.grade
        for row in score_toxicity(
            make_examples_df(spark, HELD_OUT), split_grade_model
        ).collect()
    }
    assert (
        np.mean([predicted_grades[doc_id] == grade for doc_id, _, grade in HELD_OUT])
        > 0.9
    )


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, known):
    docs = make_examples_df(spark, TRAINING[:10])
    scores_df = (
        score_toxicity(docs, fit_toxicity(docs, labels(spark, known)))
        .drop("doc_id")
        .distinct()
    )
    assert scores_df.collect() == [(0.0, 0, 0.0, False)]


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        drop_toxic(empty_df, fit_toxicity(empty_df, labels(spark, [(1, 1)]))).collect()
        == []
    )
