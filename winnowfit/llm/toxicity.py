"""Toxicity grading using cumulative-link ordinal regression on words and word stems.

Each feature value is the square root of a word's or stem's frequency, as a percentage of the text's words.
Spark counts all features in the labelled examples and selects those overrepresented in toxic texts after
accounting for length. Weights are non-negative and shared across grades, so a text with none of the
selected features is clean. The model is small, and scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, xxhash64

from winnowfit.llm.batches import filter_texts, map_texts, unicode_texts
from winnowfit.llm.documents import select_texts
from winnowfit.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from winnowfit.session import checkpoint
from winnowfit.sources.frames import repartition_if_small

MAX_EXAMPLES = 30_000
MAX_FEATURES = 2048
PENALTY = 0.02
TOXICITY_THRESHOLD = 0.5

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = range(4, 9)
_MAX_FEATURE_LENGTH = 64
# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights (stems end in a hyphen), grades in ascending order, and the thresholds between grades."""

    weights: Mapping[str, float]
    grades: Sequence[int] = (0,)
    thresholds: Sequence[float] = ()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = PENALTY,
    split_top_grade: bool = False,
) -> ToxicityModel:
    """Fit a model from ``labels`` with ``doc_id`` and an integer ``grade`` (0 is clean, higher is more toxic).

    Samples at most ``max_examples`` labelled documents by hash and deduplicates them by text. Null ids and
    grades are ignored, and conflicting grades resolve to the highest. With fewer than two distinct grades,
    the model always predicts the observed grade, or 0 if there is none. For binary labels, ``split_top_grade``
    separates mild from severe by moving the higher-scoring half of the toxic texts up one grade and refitting.
    """
    examples = _sample_examples(docs, labels, max_examples)
    vocabulary = _select_toxic_features(examples, max_features)
    columns = {feature: column for column, feature in enumerate(vocabulary)}
    schema = "text_hash long, grade int, columns array<int>, values array<float>"
    table = (
        map_texts(examples, partial(_vectorize_batch, columns), schema)
        .orderBy("text_hash")
        .limit(max_examples)
        .toArrow()
    )
    if not table.num_rows:
        return ToxicityModel({})

    entries = pc.list_parent_indices(table["values"]), *map(
        pc.list_flatten, (table["columns"], table["values"])
    )
    x = SparseRows((len(table), len(vocabulary)), *map(np.asarray, entries))
    y = table["grade"].to_numpy()
    grades, grade_indices = np.unique(y, return_inverse=True)
    if len(grades) == 1:
        return ToxicityModel({}, grades.tolist())
    weights, thresholds = fit_ordinal(x, grade_indices, penalty)
    scores = x.times(weights)
    is_top_grade = y == grades[-1]
    is_severe = is_top_grade & (scores > np.median(scores[is_top_grade]))
    if split_top_grade and is_severe.any():
        grades = np.append(grades, grades[-1] + 1)
        weights, thresholds = fit_ordinal(x, grade_indices + is_severe, penalty)
    positive_weights = {
        feature: weight
        for feature, weight in zip(vocabulary, weights.tolist())
        if weight > 0
    }
    return ToxicityModel(positive_weights, grades.tolist(), thresholds.tolist())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id, severity, grade, p_toxic, toxic`` for every row.

    ``severity`` is the expected grade and ``grade`` is the median. ``p_toxic`` is the probability of a
    grade above 0, and a row is ``toxic`` if that probability exceeds ``threshold``. Null texts, empty texts
    and texts without words have no features and get the model's lowest severity.
    """
    schema = "doc_id long, severity double, grade int, p_toxic double"
    scored = map_texts(
        repartition_if_small(select_texts(docs)), partial(_score_batch, model), schema
    )
    return scored.withColumn("toxic", col("p_toxic") > threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out toxic rows without a shuffle, preserving all columns."""
    return filter_texts(
        docs, lambda batch: _score_batch(model, batch)["p_toxic"] <= threshold
    )


def _split_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _extract_features(words: Collection[str]) -> list[str]:
    return [
        *words,
        *(
            word[:length] + "-"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ),
    ]


def _sparse_rows(
    feature_map: Mapping[str, float], batch: pa.RecordBatch
) -> Iterator[tuple[list[float], np.ndarray]]:
    """For each text, yield the ``feature_map`` entries (indices or weights) and values of its matching features."""
    prefix_length = _STEM_LENGTHS[0]
    prefixes = {feature[:prefix_length] for feature in feature_map}
    for words in map(_split_words, unicode_texts(batch)):
        counts = Counter(
            _extract_features(
                [word for word in words if word[:prefix_length] in prefixes]
            )
        )
        matched = sorted(counts.keys() & feature_map.keys())
        yield [feature_map[name] for name in matched], np.sqrt(
            [100 * counts[name] / len(words) for name in matched]
        )


def _vectorize_batch(columns: Mapping[str, int], batch: pa.RecordBatch) -> dict:
    return dict(zip(("columns", "values"), zip(*_sparse_rows(columns, batch))))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` labelled ids and return their distinct texts with the highest ``grade`` of each."""
    graded = labels.select(
        col("doc_id").cast("long"), col("grade").cast("int")
    ).dropna()
    sampled = (
        graded.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    distinct = (
        select_texts(docs)
        .join(broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    return checkpoint(distinct.withColumn("text_hash", xxhash64("text")))


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    clean, toxic = Counter(), Counter()
    for text, grade in zip(unicode_texts(batch), batch["grade"].to_pylist()):
        (toxic if grade > 0 else clean).update(
            set(_extract_features(set(_split_words(text))))
        )
    features = [
        feature
        for feature in clean.keys() | toxic.keys()
        if len(feature) <= _MAX_FEATURE_LENGTH
    ]
    return {
        "feature": features,
        "clean": list(map(clean.get, features)),
        "toxic": list(map(toxic.get, features)),
    }


def _select_toxic_features(examples: DataFrame, limit: int) -> list[str]:
    """Select the features most associated with toxic texts, by G-test against the toxic share of all features."""
    sums = [coalesce(F.sum(label), lit(0)).alias(label) for label in ("clean", "toxic")]
    batch_counts = map_texts(
        examples, _count_document_frequencies, "feature string, clean long, toxic long"
    )
    doc_frequencies = checkpoint(batch_counts.groupBy("feature").agg(*sums))
    n_clean, n_toxic = doc_frequencies.agg(*sums).first()
    if not n_clean or not n_toxic:
        return []
    doc_count = col("clean") + col("toxic")

    def compute_g_term(label: str, total: int) -> Column:
        return coalesce(
            2
            * col(label)
            * log(col(label) / (doc_count * total / (n_clean + n_toxic))),
            lit(0),
        )

    overrepresented = doc_frequencies.filter(
        col("toxic") / doc_count > n_toxic / (n_clean + n_toxic)
    )
    scored = overrepresented.withColumn(
        "g", compute_g_term("clean", n_clean) + compute_g_term("toxic", n_toxic)
    )
    return [
        row.feature
        for row in scored.filter(col("g") > _G_TEST_CRITICAL_VALUE)
        .orderBy(desc("g"), "feature")
        .take(limit)
    ]


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> dict:
    scores = np.array([np.dot(*row) for row in _sparse_rows(model.weights, batch)])
    probs = grade_probabilities(scores, np.array(model.thresholds))
    grades = np.array(model.grades)
    median = grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
    return {
        "severity": probs @ grades,
        "grade": median,
        "p_toxic": probs[:, grades > 0].sum(axis=1).clip(0, 1),
    }
