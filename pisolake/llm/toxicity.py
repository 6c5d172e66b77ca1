"""Toxicity scoring based on the expected grade of a cumulative-link ordinal regression.

The model has no built-in word list and learns only from examples; see `passages` for its features.
It is trained on a bounded sample of labelled documents by averaging per-shard models, and then
applied to all documents without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from pisolake.llm.batches import to_byte_buffers, iter_row_slices
from pisolake.llm.corpus import group_round_robin, text_or_empty
from pisolake.llm.ordinal import fit_cumulative_link, sigmoid
from pisolake.llm.passages import FEATURE_BITS, Passages
from pisolake.sources.scratch import write_scratch_table

GRADES = ("clean", "mild", "strong", "severe")
MAX_EXAMPLES = 20_000
# Approximate amount of text per training task.
SHARD_BYTES = 8 * 2**20

_BATCH_BYTES = 2 * 2**20
# No word has a high weight at the start, so an initial binary model sums over all words but one.
_BINARY_MODEL_POOLING = (0, 1)
# The L1 penalty grows with the square root of a feature's total count in the initial model, then
# with its count in clean texts. This keeps common words from becoming the second high-weight word.
_PENALTY = 0.5
_ROUGH_PENALTY_PER_ROOT = 0.15
_PENALTY_PER_CLEAN_USE = 0.016


@dataclass(frozen=True)
class SeverityModel:
    """Hashed feature weights and the ascending thresholds between grades."""

    weights: Mapping[int, float]
    thresholds: Sequence[float]

    def exceedances(self, text: Column) -> Column:
        """Return the exceedance probabilities P(grade > 0), P(grade > 1) and so on."""

        def predict(texts: pa.Array) -> pa.Array:
            weights = np.zeros(2**FEATURE_BITS)
            scores = np.zeros(len(texts))
            weights[list(self.weights)] = list(self.weights.values())
            for rows in iter_row_slices(to_byte_buffers(texts)[1], _BATCH_BYTES):
                passages = Passages(texts[rows])
                scores[rows], _ = passages.scores(weights[passages.features])
            return pa.array(sigmoid(scores[:, None] - self.thresholds).tolist())

        return arrow_udf(predict, "array<double>")(make_valid_utf8(text))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to `max_examples` documents, returning `text` and the `toxic` label as `grade`.

    Sampling uses a hash of `doc_id`. Null ids and labels are skipped. Conflicting labels resolve
    to the highest label, and duplicate ids to the lexicographically greatest text.
    """
    deduped_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").max("toxic")
    )
    sample = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample.toDF("doc_id", "grade")), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max(text_or_empty()).alias("text"))
        .select("text", "grade")
    )


def refine_grades(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Convert binary toxicity labels to GRADES. Labels that are already ordinal are kept.

    A binary model ranks the toxic examples, which are then bucketed by quantile. The resulting
    grades reflect model confidence, which may differ from how a reader would rate the harm.
    """
    examples = write_scratch_table(examples)
    if examples.agg(F.max("grade")).first()[0] != 1:
        return examples
    probability = fit_severity_model(examples, 2, max_examples).exceedances(
        text_or_empty()
    )[0]
    toxic = write_scratch_table(
        examples.filter("grade = 1").select("text", probability.alias("odds"))
    )
    n_buckets = len(GRADES) - 1
    quantiles = toxic.approxQuantile(
        "odds", [i / n_buckets for i in range(1, n_buckets)], 0
    )
    grade = 1 + sum((col("odds") > quantile).cast("int") for quantile in quantiles)
    return (
        examples.filter("grade = 0")
        .select("text", "grade")
        .union(toxic.select("text", grade))
    )


def fit_severity_model(
    examples: DataFrame, n_grades: int = len(GRADES), max_examples: int = MAX_EXAMPLES
) -> SeverityModel:
    """Fit a model to at most `max_examples` rows of `text` and `grade`, where grade 0 is clean.

    Rows are deduplicated, and those without a valid grade are skipped. With no examples, the model
    classifies everything as clean. Only non-zero weights are collected to the driver.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    grade = col("grade").cast("int")
    graded = examples.select(text, grade).filter(grade.between(0, n_grades - 1))
    graded = write_scratch_table(graded.distinct())
    n_examples, n_bytes = graded.agg(count("*"), F.sum(octet_length("text"))).first()
    if n_examples > max_examples:
        raise ValueError(
            f"{n_examples} examples are more than max_examples = {max_examples}."
        )
    if not n_examples:
        return SeverityModel({}, [np.inf] * (n_grades - 1))

    def fit_shard(shard: pa.Table) -> pa.Table:
        indices, values = _fit_parameters(
            shard.sort_by([("text", "ascending")]), n_grades
        )
        return pa.table({"number": indices, "value": values * len(shard) / n_examples})

    shards = graded.withColumn(
        "shard", pmod(F.hash("text"), lit(1 + n_bytes // SHARD_BYTES))
    )
    fitted = group_round_robin(shards, "shard").applyInArrow(
        fit_shard, "number bigint, value double"
    )
    parameters = dict(fitted.groupBy("number").sum("value").collect())
    thresholds = [parameters.pop(index) for index in range(1 - n_grades, 0)]
    return SeverityModel(parameters, thresholds)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Add `expected_severity`, the median `severity_grade`, `toxic_probability` and `toxic`.

    A document is toxic if P(grade > 0) is strictly greater than `max_probability`. Existing columns
    with these names are replaced and all others pass through. Each row is scored independently on
    all of its passages, without truncation, so ids may be null or duplicated and empty input yields
    no rows. Null, empty and one-word texts get the model's base rate.
    """
    exceedances = col("expected_severity")
    return docs.withColumn(
        "expected_severity", model.exceedances(text_or_empty())
    ).withColumns(
        {
            "expected_severity": aggregate(
                exceedances, lit(0.0), lambda acc, x: acc + x
            ),
            "severity_grade": size(
                F.filter(exceedances, lambda probability: probability > 0.5)
            ),
            "toxic_probability": exceedances[0],
            "toxic": exceedances[0] > max_probability,
        }
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out rows that `score_toxicity` would flag as toxic, leaving the rest unchanged."""
    return docs.filter(model.exceedances(text_or_empty())[0] <= max_probability)


def _fit_parameters(examples: pa.Table, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted (indices, values). Weights use feature indices and thresholds negative ones."""
    passages = Passages(examples["text"].combine_chunks())
    grades = examples["grade"].to_numpy()
    binary_l1 = _PENALTY + _ROUGH_PENALTY_PER_ROOT * np.sqrt(
        passages.occurrences(grades >= 0)
    )
    final_l1 = _PENALTY + _PENALTY_PER_CLEAN_USE * passages.occurrences(grades == 0)
    score_fn = partial(passages.scores, pooling=_BINARY_MODEL_POOLING)
    weights, _ = fit_cumulative_link(
        score_fn, grades > 0, 2, np.zeros(len(binary_l1)), binary_l1
    )
    weights, thresholds = fit_cumulative_link(
        passages.scores, grades, n_grades, weights, final_l1
    )
    nonzero = np.flatnonzero(weights)
    indices = np.append(passages.features[nonzero], np.arange(1 - n_grades, 0))
    return indices, np.append(weights[nonzero], thresholds)
