"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination and BPE encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``, ``labels``
and ``benchmark``. All stages except the last return a filtered DataFrame with the same columns as ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winnowfit.llm import bpe
from winnowfit.llm.decontamination import drop_contaminated
from winnowfit.llm.exact_dedup import drop_duplicates
from winnowfit.llm.queries import fit_from_binary_labels, table, with_token_digests
from winnowfit.llm.simhash import drop_near_duplicates
from winnowfit.llm.toxicity import drop_toxic
from winnowfit.session import make_output_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(
        docs,
        fit_from_binary_labels(
            table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
        ),
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids and add digests of the ids and the decoded text."""
    return with_token_digests(bpe.encode(docs, round_trip=True))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under a new output directory."""
    output_dir = make_output_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
