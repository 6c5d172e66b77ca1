"""Test suffix arrays and substring deduplication against pure Python references."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pisolake.llm import jobs, substring_dedup
from pisolake.llm.corpus import DOCUMENTS
from pisolake.llm.substring_dedup import remove_repeated_substrings
from pisolake.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_documents,
    edge_case_rows,
    edge_case_texts,
    prose,
)
from tests.samples import read_rows


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=90),
    st.integers(1, 100),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, depth):
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [bytes(symbols[start : start + depth]) for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()),
        min_size=1,
        max_size=90,
    ),
    st.integers(1, 100),
)
def test_sparse_suffix_array_sorts_only_selected_suffixes(flagged_symbols, depth):
    symbols, is_selected = zip(*flagged_symbols, strict=True)
    starts = np.flatnonzero(is_selected)
    suffix_array = build_suffix_array(np.array(symbols, np.uint8), depth, starts)
    padded = [
        bytes(symbols[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == starts.tolist() and padded == sorted(padded)


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result = remove_repeated_substrings(
        make_dataframe(spark, rows), min_bytes, **options
    ).collect()
    expected = brute_force.remove_repeated_bytes(
        [row["text"] for row in rows], min_bytes
    )
    assert_same_rows(
        [
            (r.doc_id, r.row, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
            for r in result
        ],
        [
            (row["doc_id"], "extra", *dedup_result)
            for row, dedup_result in zip(rows, expected, strict=True)
        ],
    )


def test_handles_edge_cases_and_min_bytes_boundary(spark):
    rng = random.Random(1)
    at_min, below_min, split_text = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 600)
    )
    texts = [f"<{at_min}>", f"[{at_min}]", f"<{below_min}>", f"[{below_min}]"]
    texts += [split_text, split_text[:300], split_text[300:]]
    periodic = ["x" * 400, "y" * 401, "ñu " * 30_000]
    assert_matches_brute_force(
        spark,
        [*make_documents(texts + periodic + edge_case_texts()), *edge_case_rows()],
        400,
    )


@pytest.mark.parametrize("min_bytes", [1, 12])
def test_matches_brute_force_on_small_alphabet(spark, min_bytes):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, make_documents([*texts, "z"]), min_bytes)


def test_splits_oversized_shards_when_all_documents_share_a_passage(spark, monkeypatch):
    rng = random.Random(3)
    original_search = substring_dedup._search_shard

    def search_with_size_limit(segments, window):
        if sum(len(segment["data"]) for segment in segments) > 2 * 1000:
            raise MemoryError("The shard is too large.")
        return original_search(segments, window)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_with_size_limit)
    passage = prose(rng, 15)
    texts = [prose(rng, 12) + passage + prose(rng, 12) for _ in range(150)]
    assert_matches_brute_force(spark, make_documents(texts), 50, shard_bytes=1000)


def assert_shared_spans_match_brute_force(spark, rows, min_words, **options):
    result_df = remove_repeated_substrings(
        make_dataframe(spark, rows), shared_words=min_words, **options
    )
    expected = brute_force.shared_word_spans(rows, min_words)
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.shared_spans)))
            for row in result_df.collect()
        ],
        [(row["doc_id"], spans) for row, spans in zip(rows, expected, strict=True)],
    )
    return expected


def test_shared_spans_require_min_words_and_multiple_documents(spark):
    rng = random.Random(4)
    at_min, below_min, single_doc_passage = (
        " ".join(rng.choices("abcdef", k=size)) for size in (51, 50, 80)
    )
    texts = [
        f"x {at_min} y",
        at_min.replace(" ", "\n "),
        f"x {below_min} y",
        f"y {below_min} x",
    ]
    texts += [f"{single_doc_passage} x {single_doc_passage}", "la " * 500]
    rows = [*make_documents(texts + edge_case_texts()), *edge_case_rows()]
    expected = assert_shared_spans_match_brute_force(spark, rows, 51)
    assert expected == [[(1, 52)], [(0, 51)], *[[]] * (len(rows) - 2)]


def test_shared_spans_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40)) * 2) for _ in range(80)]
    assert_shared_spans_match_brute_force(
        spark, make_documents(texts), 13, shard_bytes=1000
    )


def test_partial_utf8_sequence_decodes_to_replacement_character(spark):
    docs_df = make_dataframe(spark, make_documents(["abcdé", "abcdè"]))
    assert {
        row.kept_text for row in remove_repeated_substrings(docs_df, 5).collect()
    } == {"�"}


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400, shared_words=51)


def test_job_reports_stats_and_hash_of_deduplicated_text(spark, tiny_lake):
    docs = read_rows(tiny_lake, DOCUMENTS)
    dedup_results = brute_force.remove_repeated_bytes(
        [row["text"] for row in docs], 400
    )
    shared_spans_per_doc = brute_force.shared_word_spans(docs, 51)
    expected = [
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (
            bool(shared_spans),
            max((end - start for start, end in shared_spans), default=0),
        )
        for row, (removed_spans, kept_bytes), shared_spans in zip(
            docs, dedup_results, shared_spans_per_doc, strict=True
        )
        for size in [len(row["text"].encode())]
    ]
    assert_same_rows(jobs.repeated_passages(spark, tiny_lake), expected)
