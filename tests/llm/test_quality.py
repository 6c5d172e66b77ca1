"""Test base counts against a pure Python reference, and the label model against ground truth."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pisolake.llm import jobs, quality
from pisolake.llm.corpus import DOCUMENTS, LABELS
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_documents,
    edge_case_rows,
    edge_case_texts,
    paragraphs,
    prose,
)
from tests.samples import read_rows


def test_base_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    nine_gram = "a b c d e f g h i"
    texts = [
        *edge_case_texts(),
        *("w " * count for count in (7, 8, 9, 50_000)),
        *(prose(rng, count) for count in (19, 20)),
        *(f"{nine_gram} {prose(rng, count)} {nine_gram}" for count in (41, 42)),
        "x\n \n \nx\nx\r\nx \n\n#*$%&|<>a#b",
        *(" ".join(rng.choices("ab", k=40)) for _ in range(30)),
    ]
    rows = make_documents(texts) + edge_case_rows()
    result = quality.score_quality(make_dataframe(spark, rows)).collect()
    expected = [(row["doc_id"], *brute_force.base_counts(row["text"])) for row in rows]
    assert_same_rows([row[:7] for row in result], expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.8, 0.6, 0.55])
    true_labels = rng.choice([1, -1], (20_000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    rows = list(zip(votes.tolist(), (true_labels[:, 0] > 0).tolist(), strict=True))
    votes_df = spark.createDataFrame(rows, "votes array<int>, is_good boolean")
    model = quality.fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    model_correct = votes_df.filter(
        (model.probability(col("votes")) >= 0.5) == col("is_good")
    ).count()
    baseline_correct = ((votes >= 0).all(axis=1) == (true_labels[:, 0] > 0)).sum()
    assert model_correct > 0.93 * len(rows) > 1.3 * baseline_correct


def test_unreliable_rule_is_outvoted(spark):
    rng = random.Random(3)
    texts = [paragraphs(rng, 4) for _ in range(120)]
    texts[:20] = [text.replace(" ", "### ") for text in texts[:20]]
    rules = (
        *quality.LABELING_RULES,
        quality.LabelingRule("coin", bad="word_chars % 3 = 0"),
    )
    result = (
        quality.score_quality(make_dataframe(spark, make_documents(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in result] == [False] * 20 + [True] * 100
    assert sum(row.objections == ["coin"] for row in result) > 20


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    texts = [paragraphs(rng, 1 + n % 5).rstrip("." * (n % 2)) for n in range(200)]
    assert all(
        row.kept
        for row in quality.score_quality(
            make_dataframe(spark, make_documents(texts))
        ).collect()
    )


def test_min_probability_is_inclusive(spark):
    docs_df = make_dataframe(spark, make_documents([paragraphs(random.Random(5), 4)]))
    probability = quality.score_quality(docs_df).first().quality_probability
    thresholds = probability, float(np.nextafter(probability, 2))
    kept_flags = [
        quality.score_quality(docs_df, min_probability=threshold).first().kept
        for threshold in thresholds
    ]
    assert kept_flags == [True, False]


def test_handles_empty_input(spark):
    assert quality.score_quality(make_dataframe(spark, [])).collect() == []


def test_job_agrees_with_held_out_labels(spark, sample_lake):
    results_by_id = {
        row.doc_id: row for row in jobs.document_quality(spark, sample_lake).collect()
    }
    for doc in read_rows(sample_lake, DOCUMENTS):
        assert results_by_id[doc["doc_id"]][1:7] == brute_force.base_counts(doc["text"])
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_rows(sample_lake, LABELS)
    ]
    assert (
        np.mean(
            [
                row.kept == label
                for row, label in labelled_results
                if not row.base_failed
            ]
        )
        > 0.98
    )
