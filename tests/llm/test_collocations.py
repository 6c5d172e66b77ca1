"""Tests for count streams and phrase scores against a brute-force count of every phrase."""

import random
from dataclasses import astuple

import pytest

from pisolake.llm import count_streams, jobs, sorted_ranges
from pisolake.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    score_phrases,
    get_top_phrases,
)
from pisolake.llm.corpus import DOCUMENTS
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

COLUMNS = "lang rank phrase count left_count right_count total_words score".split()
COUNTS_SCHEMA = "lang string, key string, count bigint"


@pytest.fixture
def small_ranges(monkeypatch, many_partitions):
    """Shrink the ranges to force a multi-pass sort."""
    monkeypatch.setattr(count_streams, "RANGE_BYTES", 500)
    monkeypatch.setattr(count_streams, "_SCANNED_KEYS", 37)
    monkeypatch.setattr(sorted_ranges, "FAN_OUT", 3)
    monkeypatch.setattr(sorted_ranges, "_MERGED_BYTES", 5000)


def assert_matches_brute_force(spark, rows, config, per_language=2000):
    actual_df = get_top_phrases(
        mine_collocations(make_dataframe(spark, rows), config), per_language
    )
    expected = brute_force.collocations(rows, *astuple(config), per_language)
    assert expected
    assert_same_rows(actual_df.select(COLUMNS), expected)


def test_matches_hand_computed_counts_and_scores(spark):
    docs_df = make_dataframe(
        spark, make_documents(["New York City, new york city! new", "york\nnew\tyork"])
    )
    actual_df = mine_collocations(docs_df, CollocationConfig(min_count=2))
    assert_same_rows(
        actual_df.select(
            "phrase",
            "count",
            "cut",
            "left_count",
            "right_count",
            "total_words",
            "score",
        ),
        [("new york", 3, 1, 4, 4, 10, 1875), ("new york city", 2, 1, 4, 2, 10, 2500)],
    )


@pytest.mark.parametrize(
    ("rule", "top"),
    [(CollocationConfig(5, 3), 2000), (CollocationConfig(3, 7, 55), 20)],
)
def test_counts_phrases_across_batches_and_ranges(spark, small_ranges, rule, top):
    rng = random.Random(1)
    # One word makes up half of the text, and some words share a prefix.
    fragments = ["a "] * 8 + [
        "A\t",
        "ab ",
        "a\x01 ",
        "é ",
        "É ",
        "🏡 ",
        "ｚ ",
        "b.",
        "b\n",
    ]
    rows = [
        make_document(doc_id, "".join(rng.choices(fragments, k=60)), lang=lang)
        for doc_id, lang in enumerate(["en", "en", "e", "", None, "und"] * 15)
    ]
    assert_matches_brute_force(spark, rows, rule, top)


def test_skewed_phrase_is_split_across_ranges(spark, small_ranges, monkeypatch):
    merge_runs = count_streams.merge_runs
    rng = random.Random(2)

    def merge_with_size_limit(runs):
        if sum(run["size"] for run in runs) > 600:
            raise MemoryError("The range is too large.")
        return merge_runs(runs)

    monkeypatch.setattr(count_streams, "merge_runs", merge_with_size_limit)
    monkeypatch.setattr(sorted_ranges, "FAN_OUT", 20)
    texts = [
        " ".join(f"of the {rng.randrange(900)}" for _ in range(30)) for _ in range(100)
    ]
    assert_matches_brute_force(
        spark, make_documents(texts), CollocationConfig(min_count=6)
    )


def test_handles_edge_case_rows(spark):
    rows = (
        make_documents([*edge_case_texts(), *edge_case_texts()[:-1], "la " * 30_000])
        + edge_case_rows()
    )
    assert_matches_brute_force(spark, rows, CollocationConfig(min_count=2))


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert (
        mine_collocations(make_dataframe(spark, make_documents(texts))).collect() == []
    )


def test_scoring_is_exact_beyond_64_bits_and_uses_sort_merge_join(spark, capsys):
    total = 10**15 + 37
    left = 3 * 10**12 + 1
    right = 7 * 10**11 + 3
    joint = 10**11 + 9
    counts = {"": total, "a ": left, "b ": right, "a b ": joint}
    phrases_df = score_phrases(
        spark.createDataFrame([("en", *row) for row in counts.items()], COUNTS_SCHEMA)
    )
    assert [row.score for row in phrases_df.collect()] == [
        1000 * joint * total // (left * right)
    ]
    phrases_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_job_ranks_phrases_per_language(spark, sample_lake):
    expected = brute_force.collocations(
        read_rows(sample_lake, DOCUMENTS), 5, 100, 100, 2000
    )
    assert expected
    assert_same_rows(jobs.top_collocations(spark, sample_lake), expected)
