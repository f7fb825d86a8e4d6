"""Apply URL allow and block rules to pages and their aliases, using only DataFrame functions.

Redirects and canonical links indicate that two URLs refer to the same page. They form a graph whose
connected components are alias groups, so a blocked page cannot bypass the filter under another URL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from winnowfit.llm.components import connected_components
from winnowfit.llm.documents import lower_ascii
from winnowfit.llm.groups import salted_left_join, salt_column, with_group_aggregates
from winnowfit.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
    canonicalize_url,
)
from winnowfit.operators.skew import salted_join
from winnowfit.session import checkpoint

ALLOW, BLOCK = "allow", "block"
BROADCAST_RULE_BYTES = 2**24

_BYTES_PER_RULE = 64


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(action, host, path)``. Read large blocklists with Spark instead."""
    rows = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    fields = (
        col("rule")[index].alias(name)
        for index, name in enumerate(("action", "host", "path"))
    )
    return spark.range(1).select(explode(rows).alias("rule")).select(*fields)


def extract_alias_edges(pages: DataFrame) -> DataFrame:
    """Extract ``source, target`` edges for canonical links and refresh redirects from ``url`` and ``html``.

    Every URL also gets an edge to its canonicalized form, since crawls rarely record those redirects.
    Null pages and references that are not web URLs produce no edges.
    """
    url = col("url").cast("string")
    references = pages.select(
        url.alias("source"),
        explode(extract_alias_targets(col("html"))).alias("reference"),
    )
    declared_edges = references.select(
        "source", resolve_url(col("source"), col("reference")).alias("target")
    )
    return declared_edges.union(pages.select(url, canonicalize_url(url))).dropna()


def classify_urls(pages: DataFrame, rules: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, inherited`` for every ``page_id, url`` row.

    An ``action, host, path`` rule matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest rule takes precedence, with ties going to ``allow``. A direct match always applies.
    A page with no match is allowed unless it ``inherited`` a block: that is, ``edges`` of ``source, target``
    URLs connect it to a blocked URL and to no explicitly allowed one. Aliases need not appear in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Rules
    with no host or an unknown action are ignored, and a null rule path matches every path.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id", extract_host(url), extract_path(url), normalize_url(url)
    )
    parsed = parsed.toDF("page_id", "host", "path", "node")
    links = edges.select(
        normalize_url(col("source")).alias("a"), normalize_url(col("target")).alias("b")
    )
    nodes = (
        connected_components(links)
        .unionByName(parsed.select("node").dropna(), allowMissingColumns=True)
        .groupBy("node")
        .agg(coalesce(F.max("component"), "node").alias("component"))
    )
    aggregates = {
        f"any_{action}": (F.max, col("action").eqNullSafe(action))
        for action in (ALLOW, BLOCK)
    }
    alias_groups = with_group_aggregates(
        checkpoint(_with_matching_rule(nodes, rules)),
        ["component"],
        "node",
        **aggregates,
    )

    inherited = coalesce(
        col("action").isNull() & col("any_block") & ~col("any_allow"), lit(False)
    )
    verdict = coalesce("action", when(inherited, BLOCK).otherwise(ALLOW))
    joined = salted_left_join(parsed, alias_groups, "node", "page_id")
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited.alias("inherited"),
    )


def _with_matching_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each node's highest-precedence matching ``rule`` and its ``action``, or nulls if none matches."""
    suffix = lower_ascii(col("host"))
    prefix = coalesce("path", lit(""))
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    valid_rules = valid_rules.select(
        "action", suffix.alias("suffix"), prefix.alias("prefix")
    )
    rule = concat("suffix", "prefix")
    rule_bytes, max_labels = valid_rules.agg(
        F.sum(octet_length(rule) + _BYTES_PER_RULE),
        F.max(_count_host_labels(col("suffix"))),
    ).first()

    def extract_host_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -num_labels)

    suffixes = array_distinct(
        transform(sequence(lit(1), lit(max_labels or 1)), extract_host_suffix)
    )
    probes = nodes.withColumns(
        {"host": extract_host(col("node")), "path": extract_path(col("node"))}
    )
    probes = probes.withColumn("suffix", explode(suffixes))
    if (rule_bytes or 0) <= BROADCAST_RULE_BYTES:
        candidates = probes.join(broadcast(valid_rules), "suffix", "left")
    else:
        salted = probes.withColumn("salt", salt_column(nodes, "node"))
        candidates = salted_join(salted, valid_rules, ["suffix"], "salt", "left")

    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_match = F.max(when(col("path").startswith(col("prefix")), precedence))
    return candidates.groupBy("node", "component").agg(
        best_match["rule"].alias("rule"), best_match["action"].alias("action")
    )


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))
