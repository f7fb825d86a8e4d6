"""License notice detection using an exact set-similarity join built only from DataFrame functions.

A text block matches a template if it contains enough of the template's distinct words. Words are
ranked from rarest to most common by the number of blocks in the corpus that contain them. Three
filters prune candidate pairs with no false negatives (Xiao et al., "Efficient similarity joins for
near duplicate detection", 2008):

- length: a block must contain at least as many template words as the template's minimum overlap;
- prefix: a matching pair must share a word in both prefixes (the rarest few words of each side);
- position: enough words must follow that shared word on both sides to reach the minimum overlap.

Words outside the template vocabulary cannot contribute to an overlap, so they are dropped during the scan.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    from_json,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from winnowfit.errors import InvalidInput, SizeLimitError
from winnowfit.llm.documents import ROW_KEY, lower_ascii, row_key, select_texts
from winnowfit.session import checkpoint

CONTAINMENT_THRESHOLD = 0.8
LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"
# Templates and phrases are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_BYTES = 2**22

# (label, text) pairs with the standard one-sentence notice for each license.
TEMPLATES = (
    ("agpl", "Licensed under the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# ASCII characters other than letters and digits separate words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = CONTAINMENT_THRESHOLD,
    block_separator: str = LINE_SEPARATOR,
) -> DataFrame:
    """Return ``doc_id, block, template, label, containment`` for each block-template pair meeting the threshold.

    Block and template indices are zero-based. Null texts, empty texts and templates without words
    never match. Duplicate input rows produce duplicate matches.
    """
    return _match_templates(docs, templates, min_containment, block_separator).drop(
        *ROW_KEY
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = CONTAINMENT_THRESHOLD,
    block_separator: str = LINE_SEPARATOR,
) -> DataFrame:
    """Scan each row for licenses, returning ``doc_id, n_words, mentions, notices, labels, score``.

    ``mentions`` holds the starting word index and label of each phrase occurrence. ``notices`` holds the
    highest-containment matches for each block, including ties. ``labels`` holds the sorted, distinct
    labels from both. ``score`` is the highest containment, or 0 if there are no notices. Null and empty
    texts have no words and no labels.
    """
    matches = _match_templates(docs, templates, min_containment, block_separator)
    all_notices = collect_set(struct("block", "label", "containment")).alias("all")
    per_block = matches.groupBy(*ROW_KEY, "block").agg(
        all_notices, F.max("containment").alias("top")
    )
    best_matches = F.filter("all", lambda match: match["containment"] == col("top"))
    notices = per_block.groupBy(*ROW_KEY).agg(
        sort_array(flatten(collect_list(best_matches))).alias("notices")
    )

    doc_cols = row_key() | {
        "n_words": regexp_count("text", lit(_WORD)).cast("long"),
        "mentions": _find_mentions(phrases),
    }
    return (
        select_texts(docs)
        .withColumns(doc_cols)
        .drop("text")
        .join(notices, ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            coalesce("notices", array()).alias("notices"),
        )
        .withColumn(
            "labels", sort_array(array_union("mentions.label", "notices.label"))
        )
        .withColumn("score", coalesce(array_max("notices.containment"), lit(0.0)))
    )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _words_column(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(_WORD), 0)


def _typed_literal(value: object, schema: str) -> Column:
    serialized = json.dumps(value)
    if len(serialized) > MAX_TEMPLATE_BYTES:
        raise SizeLimitError(
            f"more than {MAX_TEMPLATE_BYTES} bytes of templates or phrases; scan in several jobs"
        )
    return from_json(lit(serialized), schema)


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    """Find phrase occurrences in ``text``. Only the few texts that pass a regex prefilter are tokenized."""
    tokenized = [
        {"words": words, "label": label}
        for phrase, label in phrases.items()
        if (words := _split_words(phrase))
    ]
    phrases_col = _typed_literal(
        tokenized, "array<struct<words array<string>, label string>>"
    )
    phrase_regex = "(?i)" + "|".join(
        f"[{_SEPARATORS}]+".join(phrase["words"]) for phrase in tokenized
    )

    def find_occurrences(words: Column) -> Column:
        def match_at(word: Column, index: Column) -> Column:
            def is_match(phrase: Column) -> Column:
                phrase_words = phrase["words"]
                return (phrase_words[0] == word) & (
                    F.slice(words, index + 1, size(phrase_words)) == phrase_words
                )

            start = index.cast("long").alias("word")
            return transform(
                F.filter(phrases_col, is_match),
                lambda p: struct(start, p["label"].alias("label")),
            )

        return flatten(transform(words, match_at))

    # Bind the words to a lambda variable so they are evaluated once rather than on every reference.
    mentions = transform(array(_words_column(col("text"))), find_occurrences)[0]
    return when(col("text").rlike(phrase_regex), mentions).otherwise(array())


def _match_templates(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]],
    threshold: float,
    separator: str,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise InvalidInput("the containment threshold lies above 0 and is at most 1")
    word_sets = [set(_split_words(text)) for _, text in templates]
    vocabulary = sorted(set().union(*word_sets))
    blocks = checkpoint(_split_into_blocks(docs, vocabulary, separator))
    frequency = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    sorted_vocab = sorted(vocabulary, key=lambda word: frequency.get(word, 0))
    rank_by_word = {word: rank for rank, word in enumerate(sorted_vocab, 1)}

    template_rows = [
        {
            "template": template_id,
            "label": label,
            "template_words": sorted(map(rank_by_word.get, words)),
        }
        | {"needed": max(math.ceil(round(threshold * len(words), 9)), 1)}
        for template_id, ((label, _), words) in enumerate(zip(templates, word_sets))
        if words
    ]
    schema = "array<struct<template int, label string, template_words array<long>, needed int>>"
    prefix_index = docs.sparkSession.range(1).select(
        inline(_typed_literal(template_rows, schema))
    )
    prefix_index = _explode_prefixes(
        prefix_index, "template_words", col("needed"), "template_rest"
    )

    min_overlap = min((template["needed"] for template in template_rows), default=1)
    vocab_col = _typed_literal(sorted_vocab, "array<string>")
    ranks = sort_array(transform("words", lambda word: array_position(vocab_col, word)))
    candidate_blocks = blocks.filter(size("words") >= min_overlap).withColumn(
        "words", ranks
    )
    probes = _explode_prefixes(candidate_blocks, "words", lit(min_overlap), "rest")

    overlap = array_intersect("words", "template_words")
    return (
        probes.join(broadcast(prefix_index), "word")
        .filter(size("words") >= col("needed"))
        .filter(least("rest", "template_rest") >= col("needed"))
        # A pair can join on several words; deduplicate by keeping only the row for the rarest one.
        .filter((array_min(overlap) == col("word")) & (size(overlap) >= col("needed")))
        .withColumn("containment", size(overlap) / size("template_words"))
        .select("doc_id", *ROW_KEY, "block", "template", "label", "containment")
    )


def _split_into_blocks(
    docs: DataFrame, vocabulary: Sequence[str], separator: str
) -> DataFrame:
    """Split texts into blocks with their distinct in-vocabulary ``words``, dropping blocks that have none."""
    vocab_words = array_distinct(
        F.filter(_words_column(col("text")), lambda word: word.isin(vocabulary))
    )
    return (
        select_texts(docs)
        .withColumns(row_key())
        .select(
            "doc_id",
            *ROW_KEY,
            posexplode(split("text", separator)).alias("block", "text"),
        )
        # The explode prevents pushdown of the filter below, which would tokenize every block twice.
        .select("doc_id", *ROW_KEY, "block", explode(array(vocab_words)).alias("words"))
        .filter(size("words") > 0)
    )


def _explode_prefixes(
    df: DataFrame, words_col: str, min_overlap: Column, remaining_col: str
) -> DataFrame:
    """Emit one row per prefix ``word``, i.e. each word that could be the rarest of ``min_overlap`` shared words.

    ``remaining_col`` holds the number of words from that word (inclusive) to the end of the array.
    """
    prefix = F.slice(words_col, 1, size(words_col) - min_overlap + 1)
    exploded_df = df.select("*", posexplode(prefix).alias("position", "word"))
    return exploded_df.withColumn(
        remaining_col, size(words_col) - col("position")
    ).drop("position")
