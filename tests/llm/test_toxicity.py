"""Test the ordinal model against known parameters, a pure Python reference and held-out labels.

The insulting texts in these tests are synthetic.
"""

import math
import random
import re
from collections import defaultdict
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest

from pisolake.llm import jobs, toxicity
from pisolake.llm.corpus import DOCUMENTS, LABELS
from pisolake.llm.ordinal import fit_cumulative_link
from pisolake.llm.passages import POOLING, Passages
from pisolake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_document,
    make_dataframe,
    make_documents,
    edge_case_rows,
    edge_case_texts,
    prose,
)
from tests.samples import read_rows

EXAMPLES_SCHEMA = "text string, grade int"


@pytest.fixture(scope="module")
def flags(spark, large_lake):
    """Return a function that flags toxic texts, using a model trained on 75% of the labels."""
    lake = Lake(spark, large_lake)
    labels_df = lake.read(LABELS).where("doc_id % 4 > 0")
    train_df = toxicity.sample_labelled_examples(lake.read(DOCUMENTS), labels_df)
    model = toxicity.fit_severity_model(toxicity.refine_grades(train_df))

    def predict(texts):
        scored_df = toxicity.score_toxicity(
            make_dataframe(spark, make_documents(texts)), model
        )
        return np.array(
            [
                is_toxic
                for _, is_toxic in sorted(scored_df.select("doc_id", "toxic").collect())
            ]
        )

    return predict


@pytest.fixture(scope="module")
def unseen(large_lake):
    """Return the held-out labelled documents as [clean rows, toxic rows]."""
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_lake, LABELS)
    }
    rows = [row for row in read_rows(large_lake, DOCUMENTS) if row["doc_id"] % 4 == 0]
    return [
        [row for row in rows if labels_by_id.get(row["doc_id"]) == label]
        for label in (0, 1)
    ]


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.0, 3.0]
    thresholds = [0.5, 2.0, 4.0]
    features = rng.random((20_000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        lambda trial_weights: (features @ trial_weights, features.T.dot),
        grades,
        4,
        np.zeros(4),
        np.ones(4),
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


@pytest.mark.parametrize("pooling", [POOLING, (0, 1)])
def test_gradients_match_finite_differences(pooling):
    texts = [
        None,
        "one",
        "two words",
        *(prose(random.Random(size), size) for size in (9, 700)),
    ]
    passages = Passages(pa.array(texts))
    rng = np.random.default_rng(2)
    weights, direction = rng.normal(size=(2, len(passages.features)))
    score_grads = rng.normal(size=len(texts))
    scores, backpropagate = passages.scores(weights, pooling)
    score_deltas = passages.scores(weights + 1e-7 * direction, pooling)[0] - scores
    assert backpropagate(score_grads) @ direction == pytest.approx(
        score_grads @ score_deltas / 1e-7, rel=1e-4
    )


def test_scores_match_cumulative_link_formula(spark):
    rng = random.Random(2)
    texts = ["You «IDIOT»!", "grumpy—grumbler", "idiot idiot", "idiot, grumpy ÉCOLE"]
    texts += [prose(rng, size) for size in (3, 128, 129, 256, 257, 385, 1000)]
    known_features = [
        feature
        for word in texts[-1].split()
        for feature in brute_force.word_features(word)
    ]
    weights = {feature: rng.gauss(0, 0.6) for feature in known_features}
    for word, feature_index, weight in (
        ("idiot", 0, 5.0),
        ("grumpy", 2, 3.0),
        ("école", 0, 4.0),
    ):
        features = brute_force.word_features(word)
        weights |= dict.fromkeys(features, 0.0) | {features[feature_index]: weight}
    model = toxicity.SeverityModel(weights, [3.0, 6.0, 9.0])
    assert [brute_force.max_passage_score(text, weights) for text in texts[:4]] == [
        0,
        3,
        0,
        4.75,
    ]

    docs_df = make_dataframe(
        spark, make_documents(texts + edge_case_texts()) + edge_case_rows()
    )
    result = toxicity.score_toxicity(docs_df, model).collect()
    assert len(result) == docs_df.count()
    for row in result:
        score = brute_force.max_passage_score(row.text, weights)
        exceedance_probs = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        assert row.expected_severity == pytest.approx(sum(exceedance_probs))
        assert row.toxic_probability == pytest.approx(exceedance_probs[0])
        assert (row.toxic, row.severity_grade) == (
            score > 3,
            sum(p > 0.5 for p in exceedance_probs),
        )
    non_toxic_df = toxicity.drop_toxic(docs_df, model).select("doc_id", "toxic")
    assert_same_rows(
        non_toxic_df, [(row.doc_id, "extra") for row in result if not row.toxic]
    )


def test_held_out_recall_and_false_positive_rate(flags, unseen):
    false_positive_rate, recall = (
        flags([row["text"] for row in rows]).mean() for rows in unseen
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_ambiguous_word_is_flagged_only_in_toxic_context(flags, unseen):
    texts = [row["text"] for row in unseen[0] if row["lang"] == "en"]
    benign_sentence = "The trash is collected on Mondays, so put the trash out."
    assert flags([f"{text} {benign_sentence}" for text in texts]).mean() < 0.02
    assert flags([f"{text} You worthless trash." for text in texts]).all()


def test_clean_padding_does_not_dilute_toxic_passage(flags, unseen):
    texts = [row["text"] for row in unseen[1]]
    padding = prose(random.Random(3), 5000)
    unpadded_flags = flags(texts)
    assert flags([f"{text} {padding}" for text in texts])[unpadded_flags].all()
    assert flags([f"{padding} {text}" for text in texts])[unpadded_flags].mean() > 0.97


def test_classifies_long_texts_without_english_insults(flags, unseen):
    words_by_group = defaultdict(list)
    for label, rows in enumerate(unseen):
        for row in rows:
            words_by_group[row["lang"], label] += re.findall(
                r"\w+", row["text"].lower()
            )
    english_toxic_words = set(words_by_group.pop(("en", 1))) - set(
        words_by_group.pop(("en", 0))
    )
    cases = [
        (
            " ".join(
                islice(
                    cycle(word for word in words if word not in english_toxic_words),
                    length,
                )
            ),
            label,
        )
        for (_, label), words in words_by_group.items()
        for length in (6_000, 12_000, 20_000)
    ]
    texts, labels = zip(*cases, strict=True)
    assert len(cases) == 18 and tuple(flags(texts)) == labels


def test_predicts_severity_of_independently_graded_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 150_000)
    rng = random.Random(4)
    stems_by_grade = [None, "grum", "snark", "wrath"]
    rows = []
    for grade in rng.choices(range(4), [3, 1, 1, 1], k=1200):
        insults = [
            f"{stems_by_grade[grade]}{suffix}" for suffix in rng.sample("aeiouy", 2)
        ]
        rows.append((" ".join([prose(rng, 40), *insults * bool(grade)]), grade))
    train_df, test_df = (
        spark.createDataFrame(split, EXAMPLES_SCHEMA)
        for split in (rows[:900], rows[900:])
    )
    model = toxicity.fit_severity_model(toxicity.refine_grades(train_df))
    scores = toxicity.score_toxicity(test_df, model).toPandas()
    assert (scores.severity_grade == scores.grade).mean() > 0.95
    assert (scores.expected_severity - scores.grade).abs().mean() < 0.2


def test_builds_training_examples_from_labels(spark):
    docs = make_documents(
        ["quoted idiot", "menace", "idiot idiot", "idiot, moron, scum", None, "x"]
    )
    label_rows = [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 0),
        (5, None),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    docs = make_dataframe(spark, [*docs, docs[1], make_document(None, "y")])
    expected = {
        "quoted idiot": 0,
        "menace": 1,
        "idiot idiot": 1,
        "idiot, moron, scum": 3,
        "": 0,
    }
    assert_same_rows(
        toxicity.sample_labelled_examples(docs, labels_df), expected.items()
    )
    assert (
        toxicity.sample_labelled_examples(docs, labels_df, max_examples=2).count() <= 2
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, 0)], [("fine", 0), (None, 0), ("no grade", None)]]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, examples):
    train_df = toxicity.refine_grades(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    model = toxicity.fit_severity_model(train_df)
    assert (
        toxicity.drop_toxic(make_dataframe(spark, edge_case_rows()), model).count() == 5
    )
    assert toxicity.score_toxicity(make_dataframe(spark, []), model).collect() == []


def test_job_scores_every_document(spark, tiny_lake):
    scores = jobs.toxicity_scores(spark, tiny_lake).toPandas()
    assert sorted(scores.doc_id) == sorted(
        row["doc_id"] for row in read_rows(tiny_lake, DOCUMENTS)
    )
    assert (
        scores.expected_severity.between(0, 3).all() and 0 < scores.toxic.mean() < 0.2
    )
