"""Tests for deduplicating runs of lines (keeping the first) against a suffix trie reference."""

import random

import pytest

from pisolake.llm import jobs
from pisolake.llm.corpus import DOCUMENTS
from pisolake.llm.line_dedup import MIN_CHARS, MIN_DOCUMENTS, remove_repeated_lines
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


def test_removes_duplicate_line_runs(spark):
    texts = [
        "menu\nlong line\nok",
        "menu\nown\nlong line\nbye",
        "x\nlong line\nbye\nok",
        "a\n" * 7,
    ]
    result = (
        remove_repeated_lines(make_dataframe(spark, make_documents(texts)), 10)
        .orderBy("doc_id")
        .collect()
    )
    assert [(r.text, r.n_lines, r.n_removed_lines, r.removed_runs) for r in result] == [
        ("menu\nlong line\nok", 3, 0, []),
        ("menu\nown\nbye", 4, 1, [(2, 3)]),
        ("x\nok", 4, 2, [(1, 3)]),
        ("a\n", 8, 6, [(1, 7)]),
    ]


def test_removes_short_lines_shared_by_many_documents(spark, many_partitions):
    footer = "Subscribe to our weekly letter"
    texts = [f"a{n}\n{footer}\nb{n}\n\n \xa0\nc{n}\nHome\nHelp" for n in range(300)]
    deduped_texts = [f"a{n}\nb{n}\n\n \xa0\nc{n}" for n in range(1, 300)]
    rare_texts = ["Yes.\nx", "y\nYes.", "}\n1\n}\n2\n}\n3\n}"]
    result_df = remove_repeated_lines(
        make_dataframe(spark, make_documents(texts + rare_texts))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        enumerate([texts[0], *deduped_texts, *rare_texts]),
    )


@pytest.mark.parametrize("min_chars", [1, 14])
def test_matches_brute_force_with_few_distinct_lines(spark, many_partitions, min_chars):
    rng = random.Random(min_chars)
    lines = ["", "a", "b", "b", "ccc", "a much longer line"]
    texts = [
        "\n".join(rng.choices([*lines * 5, str(rng.random())], k=rng.randrange(40)))
        for _ in range(80)
    ] + edge_case_texts()
    result_df = remove_repeated_lines(
        make_dataframe(spark, make_documents(texts)), min_chars
    )
    expected = brute_force.deduplicate_substrings(texts, min_chars, MIN_DOCUMENTS)
    assert_same_rows(result_df.select("doc_id", "text"), enumerate(expected))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = edge_case_rows()
    duplicate_doc = make_document(2, rows[1]["text"])
    result_df = remove_repeated_lines(
        make_dataframe(spark, [*rows, duplicate_doc])
    ).select("doc_id", "text", "line")
    rows[1]["text"] = ""
    assert_same_rows(
        result_df,
        [(row["doc_id"], row["text"], "extra") for row in [*rows, duplicate_doc]],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_dataframe(spark, [])).collect() == []


def test_job_matches_brute_force_without_python_udfs(spark, sample_lake, capsys):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_lake, DOCUMENTS)
    )
    ids, texts = zip(*docs, strict=True)
    result_df = jobs.repeated_lines(spark, sample_lake)
    expected = brute_force.deduplicate_substrings(texts, MIN_CHARS, MIN_DOCUMENTS)
    assert_same_rows(
        result_df.select("doc_id", "text"), zip(ids, expected, strict=True)
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
