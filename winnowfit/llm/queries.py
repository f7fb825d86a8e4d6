"""Queries that run each corpus operator with its production settings, given ``(spark, data_dir)``.

The queries return digests instead of rewritten texts and token IDs so that two runs can be compared
row by row. Call the operators directly for the full output.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from winnowfit.llm import bpe
from winnowfit.llm.decontamination import find_contamination
from winnowfit.llm.exact_dedup import duplicate_groups, text_digest
from winnowfit.llm.language import fit_languages, identify_languages
from winnowfit.llm.licenses import scan_licenses
from winnowfit.llm.sharding import assign_shards
from winnowfit.llm.simhash import near_duplicate_groups
from winnowfit.llm.substring_dedup import remove_repeats
from winnowfit.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from winnowfit.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_alias_edges,
    classify_urls,
    create_rule_table,
)

SHARDS = 40
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL that produces the same result as the named query."""
    return (
        resources.files(__package__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matched items."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def minimax_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards, keeping identical texts in the same shard."""
    assignments = assign_shards(table(spark, data_dir, "documents"), SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return with_token_digests(
        bpe.encode(table(spark, data_dir, "documents"), round_trip=True)
    ).drop("ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests, "reused_bytes", "ids")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained from its group of exact duplicates."""
    return duplicate_groups(
        table(spark, data_dir, "documents"), carry={"text_sha256": text_digest()}
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each page is allowed by the rule for its URL, falling back to the rules for its aliases."""
    pages = table(spark, data_dir, "pages")
    return classify_urls(
        pages, create_rule_table(spark, URL_RULES), extract_alias_edges(pages)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages, with a digest of the remaining words."""
    deduped_df = remove_repeats(table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 = clean, 1 = mild, 2 = severe) and whether it is toxic."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_from_binary_labels(docs, table(spark, data_dir, "labels"))
    )


def fit_from_binary_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a three-grade toxicity model from labels with a binary (0 or 1) ``toxic`` column."""
    return fit_toxicity(
        docs, labels.select("doc_id", col("toxic").alias("grade")), split_top_grade=True
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the license phrases and notices found in each document."""
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training.

    ``lang_pred`` is the nearest language even for a rejected text, in which case ``accepted_lang`` is ``und``.
    """
    docs = table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        col("language").alias("accepted_lang"),
    )
