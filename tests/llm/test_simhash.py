"""Test SimHash fingerprints, tiling and near-duplicate groups against all-pairs comparison."""

import random

import pytest

from pisolake.llm import jobs, simhash
from pisolake.llm.corpus import DOCUMENTS
from pisolake.scaling.graphs import connected_components
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_document,
    make_dataframe,
    make_documents,
    edge_case_rows,
    edge_case_texts,
)
from tests.samples import read_rows


def signed(value):
    return value - (value >> 63 << 64)


def make_skewed_fingerprints(rng, radius, count):
    """Return fingerprints that collide under one bit mask, plus near duplicates at most two bits away."""
    free_bits = ~simhash._random_bit_masks(radius + 1, 0)[0]
    fingerprints = [rng.getrandbits(64) & free_bits for _ in range(count)]
    return fingerprints + [
        value ^ (5 << rng.randrange(60) & free_bits) for value in fingerprints[:100]
    ]


def test_fingerprints_match_brute_force_on_edge_cases(spark):
    texts = [
        *edge_case_texts(),
        "a b c " * 40_000,
        "tie of two shingles",
        "ONE",
        "école two",
    ]
    fingerprints = [brute_force.simhash(text) for text in texts]
    groups = brute_force.simhash_components(fingerprints, 2)
    assert groups[:4] == [0] * 4 and groups[-2] == 4 and groups[-1] != 5
    assert_same_rows(
        simhash.find_near_duplicate_groups(
            make_dataframe(spark, make_documents(texts))
        ),
        zip(
            range(len(texts)),
            map(signed, fingerprints),
            groups,
            map(groups.count, groups),
            strict=True,
        ),
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_small_tiles_preserve_connected_components(spark, many_partitions, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    skewed_fingerprints = [rng.getrandbits(18) for _ in range(400)]
    skewed_fingerprints += make_skewed_fingerprints(rng, radius, 1000)
    fingerprints = sorted({*fingerprints, *skewed_fingerprints}, key=signed)
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (signed(value), signed(fingerprints[root]))
        for value, root in zip(
            fingerprints,
            brute_force.simhash_components(fingerprints, radius),
            strict=True,
        )
        if value != fingerprints[root]
    ]
    assert_same_rows(
        connected_components(simhash.find_hamming_edges(fingerprints_df, radius, 8)),
        expected,
    )


def test_splits_oversized_shard(spark):
    fingerprints = {
        signed(value) for value in make_skewed_fingerprints(random.Random(1), 2, 5000)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    shard_sizes = (
        simhash.assign_shards(fingerprints_df, 2, 50)
        .groupBy("shard")
        .count()
        .toPandas()["count"]
    )
    assert shard_sizes.max() < 150 and shard_sizes.sum() == 5 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = edge_case_rows()
    duplicates = [
        make_document(7, rows[1]["text"]),
        make_document(8, rows[1]["text"]),
        make_document(9, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_dataframe(spark, rows + duplicates)
    )["doc_id", "text", "first"]
    expected = [*rows[3:], duplicates[0], duplicates[2]]
    assert_same_rows(
        deduplicated_df, [(row["doc_id"], row["text"], "extra") for row in expected]
    )


def test_handles_null_and_duplicate_ids(spark):
    groups_df = simhash.find_near_duplicate_groups(
        make_dataframe(spark, edge_case_rows())
    ).drop("fingerprint")
    assert_same_rows(
        groups_df, [(None, None, 1), (None, None, 1), (1, 1, 2), (1, 1, 2), (1, 1, 1)]
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_dataframe(spark, [])).collect() == []


def test_job_groups_all_documents(spark, sample_lake):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_lake, DOCUMENTS)
    )
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    expected = [
        (doc_id, f"{value:016x}", docs[root][0])
        for (doc_id, _), value, root in zip(
            docs, fingerprints, brute_force.simhash_components(fingerprints, 2)
        )
    ]
    assert_same_rows(
        jobs.near_duplicates(spark, sample_lake).drop("group_size"), expected
    )
