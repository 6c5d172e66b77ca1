"""Test longest common extension queries and periodic run detection against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pisolake.llm import jobs, periodic_runs
from pisolake.llm.batches import lengths_to_offsets
from pisolake.llm.common_extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    LongestCommonExtensionIndex,
)
from pisolake.llm.corpus import DOCUMENTS
from pisolake.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_periodic_runs,
    find_runs,
)
from pisolake.sources.lake import Lake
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

REPEATED_UNIT_STRATEGY = st.tuples(
    st.lists(st.integers(0, 2), max_size=9), st.integers(1, 40)
)
PERIODIC_TEXT_STRATEGY = st.builds(
    lambda runs, copies: [symbol for unit, repeats in runs for symbol in unit * repeats]
    * copies,
    st.lists(REPEATED_UNIT_STRATEGY, max_size=4),
    st.integers(1, 5),
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@settings(deadline=None)
@given(PERIODIC_TEXT_STRATEGY)
def test_extensions_match_common_prefix_lengths(text):
    symbols, rng = [0, *text, -1], random.Random(0)
    pairs = [rng.sample(range(len(symbols)), 2) for _ in range(100)]
    expected = [len(os.path.commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert (
        LongestCommonExtensionIndex(np.array(symbols))
        .extensions(*np.array(pairs).T)
        .tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(PERIODIC_TEXT_STRATEGY, min_size=1, max_size=3),
    st.integers(1, 9),
    st.integers(2, 5),
)
def test_find_runs_matches_brute_force(texts, min_words, min_repeats):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    expected = [
        [offset + start, period, offset + start + length]
        for offset, text in zip(offsets[:-1], texts, strict=True)
        for start, length, period in brute_force.periodic_runs(
            text, min_words, min_repeats
        )
    ]
    codes = np.array([symbol for text in texts for symbol in text], np.int32)
    assert (
        find_runs(codes, offsets, PeriodicRunConfig(min_words, min_repeats)).T.tolist()
        == expected
    )


def test_collapses_runs_in_known_examples(spark):
    cases = {
        "a a a a a": ([], "a a a a a"),
        "x a\ta\na  a a a y": ([(1, 6, 1)], "x a y"),
        "a a a A a a a": ([], "a a a A a a a"),
        "a b a b a b a": ([], "a b a b a b a"),
        "a b a b a b a b b b b b b": ([(0, 8, 2), (7, 6, 1)], "a b"),
        "a a a a a a b "
        * 4: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b"),
    }
    result = collapse_periodic_runs(
        make_dataframe(spark, make_documents(list(cases)))
    ).collect()
    assert {row.text: (row.runs, row.collapsed_text) for row in result} == cases
    assert {row.row for row in result} == {"extra"}


def test_report_handles_edge_cases_long_runs_and_ties(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 5000)
    monkeypatch.setattr(periodic_runs, "_BATCH_BYTES", 1000)
    # These degenerate texts are synthetic.
    periodic_texts = [
        "la " * 20_000,
        f"{prose(random.Random(1), 900)} " * 9,
        "a b " * 4 + "c " * 8,
    ]
    rows = make_documents([*edge_case_texts(), *periodic_texts]) + edge_case_rows()
    words_per_doc = [
        brute_force.WORD_PATTERN.findall(row["text"] or "") for row in rows
    ]
    assert_same_rows(
        jobs.build_periodic_run_report(
            collapse_periodic_runs(make_dataframe(spark, rows))
        ),
        [
            (row["doc_id"], *brute_force.summarize_periodic_runs(words))
            for row, words in zip(rows, words_per_doc)
        ],
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert collapse_periodic_runs(make_dataframe(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PeriodicRunConfig(min_repeats=1)


def test_plan_has_one_search_call_and_no_shuffle(spark, tiny_lake, capsys):
    jobs.build_periodic_run_report(
        collapse_periodic_runs(Lake(spark, tiny_lake).read(DOCUMENTS))
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("search(") == 1


def test_job_reports_every_document(spark, sample_lake):
    expected = [
        (
            row["doc_id"],
            *brute_force.summarize_periodic_runs(
                brute_force.WORD_PATTERN.findall(row["text"])
            ),
        )
        for row in read_rows(sample_lake, DOCUMENTS)
    ]
    assert_same_rows(jobs.looping_texts(spark, sample_lake), expected)
