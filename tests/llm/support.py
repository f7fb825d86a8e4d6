"""Helpers for building small test corpora. All texts, addresses and insults are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter

from winnowfit.sources.frames import create_small_dataframe

# Extra input columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key_id key_hash salt suspect kept digest size shard row fingerprint component matches ids words score "
    "toxic grade length host path rule node listed"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "pé", "ra", "si", "to", "Vu", "we", "ßa", "zo"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows with null, empty, blank, non-ASCII and long texts, a duplicate row, a duplicate id and a null id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "ÉCOLE İstanbul ΟΔΟΣ 漢字\u00a0x\u2003y 🙂 \x00 \x1c"),
        (9005, "école İstanbul ΟΔΟΣ 漢字\u00a0x\u2003y 🙂 \x00 \x1c"),
        (9006, generate_text("long", 30_000)),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("twice", 60)),
        (9008, generate_text("one id", 50)),
        (9008, generate_text("two texts", 50)),
        (None, generate_text("no id", 50)),
        (-(2**63), "solo"),
        (2**63 - 1, "... !!! 123"),
    ]


def make_documents_df(spark, rows, partitions=3):
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def with_extra_columns(rows):
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(members) for node, members in components.items()}
