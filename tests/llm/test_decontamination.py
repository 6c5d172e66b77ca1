"""Tests for the CGK embedding, its recall, and flagging contaminated documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pisolake.llm import cgk, jobs
from pisolake.llm.corpus import BENCHMARK, DOCUMENTS
from pisolake.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    flag_contaminated,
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


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(enumerate(items)), BENCHMARK.schema)


@given(st.text("abé", min_size=1, max_size=70), st.text("abé", max_size=90))
def test_substring_edit_distance_matches_brute_force(passage, text):
    assert cgk.substring_edit_distance(passage, text) == brute_force.substring_distance(
        passage, text
    )


def test_hashes_match_step_by_step_cgk_walk():
    data = np.frombuffer(prose(random.Random(1), 20).encode(), np.uint8)
    ((starts, hashes),) = cgk.SampledCgkEmbedding(32, 3).hashes(data, np.arange(50))
    for repetition, actual_hashes in enumerate(hashes):
        advances, symbol_hashes = cgk.SampledCgkEmbedding.randomness(32, repetition)
        for start in starts:
            position, expected_hash = start, 0
            for step in range(64):
                if position < start + 32:
                    expected_hash += symbol_hashes[step, data[position]]
                    position += advances[step, data[position]]
            assert (actual_hashes[start] - expected_hash) % 2**40 == 0


def apply_random_edits(text, rng):
    chars = list(text)
    for _ in range(len(text) // 10):
        position = rng.randrange(len(chars))
        chars[position : position + 1] = rng.choice(["", "x", "x" + chars[position]])
    return "".join(chars)


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=40), st.text("abé", max_size=30), st.randoms()
)
def test_exact_probing_finds_every_match(passage, context, rng):
    texts = [context, context + apply_random_edits(passage, rng) + context]
    index = cgk.PassageIndex(
        [passage], [cgk.resolve_probe_config(cgk.EXACT_PROBE_CONFIG, passage, 0.1)], 0.1
    )
    distances = [brute_force.substring_distance(passage, text) for text in texts]
    expected = {
        (row, 0): distance
        for row, distance in enumerate(distances)
        if distance <= len(passage) // 10
    }
    assert index.search(pa.array(texts)) == expected


def test_broadcast_and_join_plans_reach_target_recall_at_every_length(spark):
    rng = random.Random(2)
    lengths = (12, 30, 40, 50, 66, 100, 160, 400)
    items = [
        prose(rng, length)[: length - 1] + "q" for length in lengths for _ in range(150)
    ]
    texts = [
        f"{prose(rng, 9)} {apply_random_edits(item, rng)} {prose(rng, 9)}"
        for item in items
    ]
    docs_df = make_dataframe(spark, make_documents(texts))
    benchmark_df = make_benchmark_df(spark, items)
    broadcast_leaks, join_leaks = (
        dict(
            flag_contaminated(docs_df, benchmark_df, config)
            .select("doc_id", "leaks")
            .collect()
        )
        for config in (LeakSearchConfig(), LeakSearchConfig(broadcast_bytes=0))
    )
    assert broadcast_leaks == join_leaks
    is_detected = [
        doc_id in dict(broadcast_leaks[doc_id]) for doc_id in range(len(items))
    ]
    assert np.reshape(is_detected, (len(lengths), -1)).mean(axis=1).min() >= 0.9
    for doc_id in range(0, len(items), 10):
        normalized = " ".join(texts[doc_id].replace(".", " ").split())
        assert (
            brute_force.substring_distance(items[doc_id], normalized)
            <= len(items[doc_id]) // 10
        )
        for item_id, distance in broadcast_leaks[doc_id]:
            assert distance == brute_force.substring_distance(
                items[item_id], normalized
            )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 150])
def test_flagging_handles_edge_case_texts_and_items(spark, broadcast_bytes):
    rng = random.Random(3)
    item = "".join(rng.choices("abcdefgh", k=100))
    other_item = prose(rng, 20)
    items = [item, other_item, other_item, "Two?", None, "", "?!"]
    cases = {
        item: [(0, 0)],
        edge_case_texts()[-1] + item: [(0, 0)],
        f"{item[:90]}{'z' * 10}": [(0, 10)],
        f"{item[:89]}{'z' * 11}": [],
        f"{item[:95]} and again {item[:98]}": [(0, 2)],
        other_item.replace(" ", ",\n ")
        .replace("a", "A")
        .replace("ñ", "Ñ"): [(1, 0), (2, 0)],
        item[:50]: [],
        item[50:]: [],
    } | {text: [(3, 0)] if text == "ÉCOLE Two" else [] for text in edge_case_texts()}
    docs_df = make_dataframe(spark, make_documents(list(cases)))
    config = LeakSearchConfig(broadcast_bytes=broadcast_bytes)
    flagged_rows = sorted(
        flag_contaminated(docs_df, make_benchmark_df(spark, items), config).collect()
    )
    assert [row.leaks for row in flagged_rows] == list(cases.values())
    assert all(
        row.contaminated == bool(row.leaks) and row.row == "extra"
        for row in flagged_rows
    )


def test_drops_rows_by_text_not_doc_id(spark):
    rows = edge_case_rows()
    benchmark_df = make_benchmark_df(
        spark, [rows[1]["text"][:90], rows[4]["text"][-90:]]
    )
    clean_df = drop_contaminated(make_dataframe(spark, rows), benchmark_df).select(
        "doc_id", "text", "leaks"
    )
    assert_same_rows(
        clean_df, [(rows[n]["doc_id"], rows[n]["text"], "extra") for n in (0, 2, 3)]
    )


def test_small_benchmark_is_searched_once_without_shuffle(spark, tiny_lake, capsys):
    lake = Lake(spark, tiny_lake)
    for operator in (flag_contaminated, drop_contaminated):
        operator(lake.read(DOCUMENTS), lake.read(BENCHMARK)).explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan and plan.count("find_leaks(") == 1


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_dataframe(spark, []), make_benchmark_df(spark, ["an item"])
        ).collect()
        == []
    )
    flagged_df = flag_contaminated(
        make_dataframe(spark, edge_case_rows()), make_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * 5


def test_job_finds_every_verbatim_leak(spark, sample_lake):
    items = read_rows(sample_lake, BENCHMARK)
    docs = read_rows(sample_lake, DOCUMENTS)
    verbatim_ids = {
        doc["doc_id"] for doc in docs for item in items if item["text"] in doc["text"]
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_lake).collect()
        if row.leaks
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
