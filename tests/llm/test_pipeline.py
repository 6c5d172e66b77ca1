"""End-to-end pipeline tests on documents with injected defects. The insults are synthetic."""

import random

import corpus_pipeline
from pisolake.llm.corpus import BENCHMARK, DOCUMENTS
from pisolake.sources.scratch import write_scratch_table
from tests.llm.samples import (
    make_document,
    make_dataframe,
    edge_case_rows,
    edge_case_texts,
    paragraphs,
    prose,
)
from tests.samples import read_rows


def run_stages(spark, docs_df, lake_path):
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = write_scratch_table(stage(spark, docs_df, lake_path))
        assert name == "packing" or docs_df.columns == DOCUMENTS.columns
        yield docs_df.collect()


def test_each_stage_produces_expected_output(spark, sample_lake):
    rng = random.Random(1)
    benchmark_text = read_rows(sample_lake, BENCHMARK)[0]["text"]
    clean_text = paragraphs(rng, 12, 60)
    unique_text = prose(rng, 40)
    texts_by_id = {
        10: clean_text,
        11: f"{prose(rng, 30)} You pathetic idiot.",
        12: f"{unique_text}\n{clean_text.splitlines()[3]}",
        13: clean_text.replace("\n", " "),
        14: f"{prose(rng, 30)} {benchmark_text} {prose(rng, 30)}",
        15: edge_case_texts()[-1],
        16: "",
    }
    docs_df = make_dataframe(
        spark,
        [*(make_document(*pair) for pair in texts_by_id.items()), *edge_case_rows()],
    )
    non_toxic, trimmed, deduplicated, decontaminated, segments = run_stages(
        spark, docs_df, sample_lake
    )

    def sorted_ids(rows):
        return sorted(row.doc_id or 0 for row in rows)

    assert (
        sorted_ids(non_toxic)
        == sorted_ids(trimmed)
        == [0, 0, 1, 1, 1, 10, 12, 13, 14, 15, 16]
    )
    assert [(row.text, row.n_chars) for row in trimmed if row.doc_id == 12] == [
        (unique_text, len(unique_text))
    ]
    assert sorted_ids(deduplicated) == [0, 1, 1, 10, 12, 14, 15, 16]
    assert (
        sorted_ids(decontaminated)
        == sorted_ids(s for s in segments if s.start == 0)
        == [0, 1, 1, 10, 12, 15, 16]
    )
    assert {row.text for row in decontaminated} >= {clean_text, texts_by_id[15]}


def test_handles_empty_input(spark, tiny_lake):
    assert list(run_stages(spark, make_dataframe(spark, []), tiny_lake)) == [[]] * 5


def test_pipeline_packs_full_length_sequences(spark, tiny_lake):
    segments = corpus_pipeline.run(spark, tiny_lake).toPandas()
    sequence_lengths = segments.groupby("sequence_id").length.sum()
    assert (sequence_lengths[:-1] == 2048).all() and (
        segments.ids.map(len) == 4 * segments.length
    ).all()
    assert 0.6 < segments.doc_id.nunique() / len(read_rows(tiny_lake, DOCUMENTS)) < 0.95
