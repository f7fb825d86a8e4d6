"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Spherical k-means
(Dhillon and Modha, 2001) fits several centroids per language to cover different scripts, genres and
lengths. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if it is farther from that centroid than nearly all of the centroid's training texts.

Document frequencies and rejection radii are computed from the full training set. Only the centroids
are fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, row_number, when, xxhash64

from winnowfit.llm.batches import map_texts, unicode_texts
from winnowfit.llm.documents import select_texts, text_or_empty
from winnowfit.session import checkpoint
from winnowfit.sources.frames import (
    collect_at_most,
    create_small_dataframe,
    repartition_if_small,
)

UNDETERMINED = "und"
DIMENSION_BITS = 15
MAX_CENTROIDS = 1024
CENTROIDS_PER_LANGUAGE = 4
EXAMPLES_PER_LANGUAGE = 1000
REJECTION_RATE = 0.002

_MAX_NGRAM_LENGTH = 3
_CHARACTERS_AT_ONCE = 2**18
_KMEANS_STEPS = 20
_SPARE_EXAMPLES = 20
# Resolution of the equal-width distance histogram, and the margin added to a quantile to get a radius.
_DISTANCE_STEPS, _RADIUS_MARGIN = 1000, 0.05
# Knuth's multiplier for 32-bit hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights per n-gram bucket, plus each centroid's vector (a column of ``centroids``), language and radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: np.ndarray

    def nearest(self, text: str) -> tuple[int, float]:
        """Return the index and cosine similarity of the nearest centroid, breaking ties by lowest index.

        Returns ``(-1, 0.0)`` if the text has no letters or the model has no centroids.
        """
        buckets, weights = _tfidf_vector(text, self.idf)
        if not len(buckets) or not self.languages:
            return -1, 0.0
        similarities = weights @ self.centroids[buckets]
        return int(similarities.argmax()), min(float(similarities.max()), 1.0)


def fit_languages(
    labelled_df: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Each language's centroids are fitted on at most ``examples_per_language`` distinct texts, sampled by
    hash. At most ``rejection_rate`` of the same-language training texts nearest to a centroid fall outside
    its radius. If there are no usable rows, the model has no languages.
    """
    texts = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sc = texts.sparkSession.sparkContext

    idf = _compute_idf(repartition_if_small(texts))
    vectors = map_texts(
        _sample_examples(texts, examples_per_language),
        partial(_vectorize_batch, sc.broadcast(idf)),
        "lang string, text_hash long, buckets array<int>, weights array<float>",
    )

    def fit_centroids(table: pa.Table) -> pa.Table:
        lang_centroids = _spherical_kmeans(
            table.sort_by("text_hash"), centroids_per_language
        )
        rows = [
            {"lang": table["lang"][0].as_py(), "centroid": centroid.tobytes()}
            for centroid in lang_centroids
        ]
        return pa.Table.from_pylist(
            rows, pa.schema({"lang": pa.string(), "centroid": pa.binary()})
        )

    centroids_df = vectors.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid binary"
    )
    rows = sorted(collect_at_most(centroids_df, MAX_CENTROIDS, "language centroids"))
    centroids = (
        np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
        .reshape(-1, len(idf))
        .T.copy()
    )
    model = LanguageModel(
        idf, centroids, [row.lang for row in rows], np.ones(len(rows))
    )
    return replace(
        model,
        radii=_compute_radii(
            repartition_if_small(texts), sc.broadcast(model), rejection_rate
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id, language, nearest, score, rejected``.

    ``nearest`` is the language of the nearest centroid and ``score`` is its cosine similarity. ``language``
    equals ``nearest``, or ``und`` if the text is ``rejected`` for falling outside the centroid's radius.
    If the text is null or has no letters, or the model has no languages, the row is rejected with ``und``
    in both columns and a score of 0.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        indices, scores = map(
            np.array, zip(*map(model_bc.value.nearest, unicode_texts(batch)))
        )
        languages = [*model_bc.value.languages, UNDETERMINED]
        radii = np.append(model_bc.value.radii, 0)
        return {
            "nearest": [languages[i] for i in indices],
            "score": scores,
            "rejected": 1 - scores > radii[indices],
        }

    predictions = map_texts(
        repartition_if_small(select_texts(docs)),
        predict_batch,
        "doc_id long, nearest string, score double, rejected boolean",
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    return predictions.select(
        "doc_id", language.alias("language"), "nearest", "score", "rejected"
    )


@cache
def _letter_codes() -> np.ndarray:
    """Return a code point lookup table that maps letters to themselves and everything else to a space."""
    codes = np.arange(0x110000, dtype="<u4")
    return np.where(np.strings.isalpha(codes.view("<U1")), codes, np.uint32(ord(" ")))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of the lowercased character 1- to 3-grams that contain a letter."""
    padded, result = f"  {text.lower()}  ", None
    for start in range(0, len(padded) - _MAX_NGRAM_LENGTH + 1, _CHARACTERS_AT_ONCE):
        piece = padded[start : start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        buckets, counts = np.unique(_hash_ngrams(piece), return_counts=True)
        if result is not None:
            totals = np.bincount(
                np.append(result[0], buckets), np.append(result[1], counts)
            )
            buckets = np.flatnonzero(totals)
            counts = totals[totals > 0]
        result = buckets, counts
    return result


def _hash_ngrams(piece: str) -> np.ndarray:
    codes = _letter_codes().take(np.frombuffer(piece.encode("utf-32-le"), "<u4"))
    num_positions = len(codes) - _MAX_NGRAM_LENGTH + 1
    hashes = np.zeros(num_positions, np.uint32)
    has_letter = np.zeros(num_positions, bool)
    ngram_hashes = []
    for offset in range(_MAX_NGRAM_LENGTH):
        next_codes = codes[offset : offset + num_positions]
        hashes = ((hashes ^ (hashes >> 15)) + next_codes) * _HASH_MULTIPLIER
        has_letter |= next_codes != ord(" ")
        ngram_hashes.append(hashes[has_letter])
    return np.concatenate(ngram_hashes) >> (32 - DIMENSION_BITS)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / (np.linalg.norm(weights) or 1)


def _vectorize_batch(idf: Broadcast, batch: pa.RecordBatch) -> dict:
    buckets, weights = zip(
        *(_tfidf_vector(text, idf.value) for text in unicode_texts(batch))
    )
    return {
        "buckets": [text_buckets.astype(np.int32) for text_buckets in buckets],
        "weights": weights,
    }


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket, using one extra trailing bucket to count the documents."""
    num_buckets = 2**DIMENSION_BITS

    def count_batch(batch: pa.RecordBatch) -> dict:
        doc_freq = np.zeros(num_buckets + 1, np.int64)
        for text in unicode_texts(batch):
            doc_freq[count_ngrams(text)[0]] += 1
        doc_freq[num_buckets] = len(batch)
        return {"bucket": np.flatnonzero(doc_freq), "holders": doc_freq[doc_freq > 0]}

    partial_counts = map_texts(texts, count_batch, "bucket int, holders long")
    table = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freq = np.bincount(
        table["bucket"].to_numpy(), table["holders"].to_numpy(), num_buckets + 1
    )
    return (
        1 + np.log((1 + doc_freq[num_buckets]) / (1 + doc_freq[:num_buckets]))
    ).astype(np.float32)


def _sample_examples(texts: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language, downsampling to about twice that before ranking."""
    keys = ["lang", "text_hash"]
    hashed_df = texts.withColumn("text_hash", xxhash64("text"))
    unique_keys = checkpoint(hashed_df.select(*keys).distinct())
    sizes = collect_at_most(
        unique_keys.groupBy("lang").count(), MAX_CENTROIDS, "languages"
    )
    sampled_keys = (
        unique_keys.join(
            broadcast(
                create_small_dataframe(
                    texts.sparkSession, sizes, "lang string, size long"
                )
            ),
            "lang",
        )
        .filter(pmod("text_hash", "size") < 2 * limit + _SPARE_EXAMPLES)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
        )
        .filter(col("place") <= limit)
    )
    return hashed_df.join(broadcast(sampled_keys), keys, "left_semi").dropDuplicates(
        keys
    )


def _spherical_kmeans(vectors: pa.Table, num_clusters: int) -> list[np.ndarray]:
    """Fit up to ``num_clusters`` centroids with spherical k-means.

    Initial clusters are quantile bins of similarity to the overall mean, which is robust to outliers.
    """
    rows = [
        (buckets.values.to_numpy(), weights.values.to_numpy())
        for buckets, weights in zip(*vectors.columns[2:])
    ]
    rows = [row for row in rows if len(row[0])]
    if not rows:
        return []

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        sums = np.zeros((num_clusters, 2**DIMENSION_BITS), np.float32)
        for (buckets, weights), cluster in zip(rows, assignments):
            sums[cluster, buckets] += weights
        sums = sums[np.unique(assignments)]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()

    def compute_similarities(centroids: np.ndarray) -> np.ndarray:
        return np.array([weights @ centroids[buckets] for buckets, weights in rows])

    similarity_to_mean = compute_similarities(
        compute_centroids(np.zeros(len(rows), int))
    )[:, 0]
    assignments = (
        similarity_to_mean.argsort(kind="stable").argsort() * num_clusters // len(rows)
    )
    for _ in range(_KMEANS_STEPS):
        centroids = compute_centroids(assignments)
        assignments, prev_assignments = (
            compute_similarities(centroids).argmax(axis=1),
            assignments,
        )
        if np.array_equal(assignments, prev_assignments):
            break
    return list(centroids.T)


def _compute_radii(
    texts: DataFrame, model: Broadcast, rejection_rate: float
) -> np.ndarray:
    """Compute each centroid's rejection radius.

    The radius is the ``1 - rejection_rate`` distance quantile of its correctly classified texts, plus a margin.
    """

    def bin_distances(batch: pa.RecordBatch) -> dict:
        indices, scores = map(
            np.array, zip(*map(model.value.nearest, unicode_texts(batch)))
        )
        correct = [
            i >= 0 and model.value.languages[i] == lang
            for i, lang in zip(indices, batch["lang"].to_pylist())
        ]
        return {
            "centroid": indices[correct],
            "step": np.ceil((1 - scores[correct]) * _DISTANCE_STEPS).astype(int),
        }

    table = (
        map_texts(texts, bin_distances, "centroid int, step int")
        .groupBy("centroid", "step")
        .count()
        .toArrow()
    )
    histogram = np.zeros((len(model.value.languages), _DISTANCE_STEPS + 1))
    histogram[table["centroid"].to_numpy(), table["step"].to_numpy()] = table[
        "count"
    ].to_numpy()
    cum_counts = histogram.cumsum(axis=1)
    return (cum_counts < (1 - rejection_rate) * cum_counts[:, -1:]).sum(
        axis=1
    ) / _DISTANCE_STEPS + _RADIUS_MARGIN
