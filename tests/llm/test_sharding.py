import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.support import to_multiset, make_documents_df, edge_case_rows
from winnowfit.llm.sharding import assign_shards


def utf8(text):
    return (text or "").encode()


def reference_min_capacity(rows, shards):
    """Compute the minimum shard capacity by dynamic programming over contiguous partitions of hash-ordered groups."""
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[hashlib.sha256(utf8(text)).digest()] += len(utf8(text)) + 16
    min_capacity = prefix_sums = [
        0,
        *accumulate(size for _, size in sorted(group_sizes.items())),
    ]
    for _ in range(1, shards):
        min_capacity = [
            min(
                max(min_capacity[split], total - prefix_sums[split])
                for split in range(stop + 1)
            )
            for stop, total in enumerate(prefix_sums)
        ]
    return min_capacity[-1]


def make_variable_size_rows(count):
    rng = random.Random(count)
    return [
        (doc_id, f"é{doc_id % (count - 40)}" + "x" * rng.choice([0, 0, 30, 200, 900]))
        for doc_id in range(count)
    ]


def check_and_get_shard_loads(spark, rows, shards, **options):
    assignments = assign_shards(
        make_documents_df(spark, rows), shards, **options
    ).collect()
    expected_metadata = [
        (doc_id, len(utf8(text)) + 16, zlib.crc32(utf8(text))) for doc_id, text in rows
    ]
    assert to_multiset(row[:3] for row in assignments) == to_multiset(expected_metadata)
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    loads = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.size, row.text_crc32].add(row.shard)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    assert sorted(loads) == list(range(min(shards, len(shards_by_group))))
    assert max(loads.values()) == reference_min_capacity(rows, shards)
    return loads


@pytest.mark.parametrize("per_read", [16, 4096])
def test_capacity_is_minimal_regardless_of_boundaries_per_read(spark, per_read):
    loads = check_and_get_shard_loads(
        spark, make_variable_size_rows(400), 7, per_read=per_read
    )
    assert max(loads.values()) - min(loads.values()) < 2000


def test_balances_shards_without_splitting_skewed_group(spark):
    check_and_get_shard_loads(
        spark,
        make_variable_size_rows(200)
        + [(doc_id, "hot " * 20) for doc_id in range(1000, 1400)],
        8,
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_rows_with_one_shard_or_more_shards_than_groups(spark, shards):
    check_and_get_shard_loads(spark, edge_case_rows(), shards)


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), 40).collect() == []
