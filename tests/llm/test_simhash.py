import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.support import (
    to_multiset,
    reference_components,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from winnowfit.llm.gray_index import PageIndex, find_near_duplicate_edges
from winnowfit.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from winnowfit.sources.frames import create_small_dataframe


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def signed(value):
    return value - (value >> 63 << 64)


def clustered_fingerprints(seed, count):
    """Generate fingerprints by random walks of a few bit flips, so near pairs cover both high and low bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        value = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(fingerprints))


@pytest.fixture(scope="module")
def rows():
    variant_rows = []
    for seed in range(12):
        words = generate_text(seed, 900).split()
        for variant in range(5):
            words[37 * variant] = f"edit{variant}"
            variant_rows.append((100 - 5 * seed - variant, " ".join(words)))
    return (
        variant_rows
        + [(200, variant_rows[0][1].upper()), (201, "Two\nwords"), (202, "two  WORDS ")]
        + edge_case_rows()
    )


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, near_pairs(set(fingerprints), 2))
    result = []
    for (doc_id, _), doc_fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[doc_fingerprint] and other_id is not None
        ]
        result.append(
            (
                doc_id,
                signed(doc_fingerprint),
                min(member_ids, default=None),
                doc_id == min(member_ids, default=None),
            )
        )
    return result


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint("Ça  VA".encode())
        == spark.range(1).select(xxhash64(lit("Ça va"))).first()[0]
    )


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_page_index_matches_brute_force_hamming_search(distance):
    index = PageIndex(np.array(clustered_fingerprints(distance, 700), np.uint64))
    probes = index.fingerprints ^ np.uint64(1 << 40) * (
        np.arange(len(index.fingerprints), dtype=np.uint64) % 2
    )
    within_distance = np.bitwise_count(probes[:, None] ^ index.fingerprints) <= distance
    assert sorted(zip(*index.search(probes, distance))) == list(
        zip(*np.nonzero(within_distance))
    )


@pytest.mark.parametrize("page_size", [5, 4096])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, page_size):
    fingerprints = list(map(signed, clustered_fingerprints(7, 1200)))
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, 2, page_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, 2)
    )


def test_groups_match_brute_force(spark, rows, expected):
    assert any(
        hash_a != hash_b
        for _, hash_a, group_a, _ in expected
        for _, hash_b, group_b, _ in expected
        if group_a == group_b
    )
    assert to_multiset(
        near_duplicate_groups(make_documents_df(spark, rows), page_size=8)
    ) == to_multiset(expected)


def test_keeps_one_row_per_group(spark, rows, expected):
    expected_rows = {row for row, (*_, is_kept) in zip(rows, expected) if is_kept}
    assert to_multiset(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset(with_extra_columns(expected_rows))


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
