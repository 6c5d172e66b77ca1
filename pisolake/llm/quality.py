"""Score document quality by weak supervision, using only DataFrame operations.

Labeling rules vote good or bad, or abstain. No labels are needed: expectation-maximisation
estimates each rule's accuracy from their agreement (Dawid and Skene, 1979), and documents are
classified by their posterior probability of being good instead of having to pass every rule.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pisolake.llm.corpus import evaluate_once, text_or_empty
from pisolake.sources.scratch import write_scratch_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# There are at most 3**MAX_RULES vote patterns, and only their counts are collected to the driver.
MAX_RULES = 12

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lowercase or capitalised words, each followed by at most one punctuation mark.
_PLAIN_WORDS_PATTERN = r"(?<!\S)(?:\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:?]?(?:\s++|\z))++"
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Prior pseudo-counts for each rule's correct votes, abstentions and incorrect votes.
_PRIOR_COUNTS = {1: 4.0, 0: 2.0, -1: 1.0}
_BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the columns returned by `measure`. The rule abstains if neither is true."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


LABELING_RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("capitals", bad="n_capitals > 0.4 * word_chars"),
    LabelingRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    LabelingRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.2 * n_words"),
    LabelingRule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    LabelingRule(
        "signs", bad="n_signs > 0.25 * word_chars", good="n_signs < 0.1 * word_chars"
    ),
    LabelingRule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.15 * n_words",
    ),
    LabelingRule(
        "sentences",
        bad="n_ended_lines < 0.2 * n_lines",
        good="n_ended_lines > 0.6 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and per-rule vote likelihoods, keyed by (label, vote)."""

    good_share: float
    likelihoods: Sequence[Mapping[tuple[int, int], float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        return [
            sum(prior * likelihood[label, label] for label, prior in priors.items())
            / sum(
                prior * (1 - likelihood[label, ABSTAIN])
                for label, prior in priors.items()
            )
            for likelihood in self.likelihoods
        ]

    def evidence(self) -> tuple[float, list[list[float]]]:
        """Return the prior log-odds of GOOD and each rule's log-likelihood ratios for VOTES."""
        log_ratios = [
            [math.log(p[GOOD, v] / p[BAD, v]) for v in VOTES] for p in self.likelihoods
        ]
        return math.log(self.good_share / (1 - self.good_share)), log_ratios

    def probability(self, votes: Column) -> Column:
        prior, log_ratios = self.evidence()
        terms = (
            lit(weights)[votes[index] - BAD] for index, weights in enumerate(log_ratios)
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Fit the label model to the votes on all documents, then score each document.

    Returns one row per input row with `doc_id`, the five base counts from `measure`, `base_failed`
    (too few words or too many repeated words), `kept`, `quality_probability` and `objections` (the
    rules that voted bad). Other columns are ignored, and empty input returns no rows. Null and
    empty texts fail because they have no words, and long texts are never truncated. Rows with a
    null or duplicate `doc_id` are scored normally. The `min_probability` threshold is inclusive.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    votes = array(*(rule.vote() for rule in rules))
    votes_df = write_scratch_table(measure(docs)).withColumn("votes", votes)
    probability = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    rule_names = lit([rule.name for rule in rules])
    return votes_df.select(
        "doc_id",
        *_BASE_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        F.filter(rule_names, lambda _, index: col("votes")[index] == BAD).alias(
            "objections"
        ),
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the rules. Words are split on ASCII whitespace.

    The base counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in a window that occurs more than once).
    `n_signs` and `n_capitals` only cover `odd_words`, the words that don't look like plain prose.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    tokenized_df = texts_df.withColumns(
        {
            "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            "odd_words": regexp_replace("text", _PLAIN_WORDS_PATTERN, ""),
        }
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("odd_words", f"[^{char_class}]+", ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_ended_lines": size(F.filter("lines", _has_terminal_punctuation)),
        "n_distinct_words": size(array_distinct("words")),
        "n_odd_words": regexp_count("odd_words", lit(_WORD_PATTERN)),
        "n_signs": count_chars(r"\p{N}\p{P}\p{S}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
    }
    return tokenized_df.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Run expectation-maximisation on the counts of each `votes` pattern in the whole table."""
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    # Initialise with a strict filter: a document is good only if no rule votes bad.
    posteriors = [float(BAD not in votes) for votes, _ in patterns]
    for _ in range(_MAX_ITERATIONS):
        model = _run_maximization_step(patterns, posteriors, n_rules)
        prior, log_ratios = model.evidence()
        log_odds = (
            prior
            + sum(
                weights[vote - BAD]
                for weights, vote in zip(log_ratios, votes, strict=True)
            )
            for votes, _ in patterns
        )
        previous = posteriors
        posteriors = [1 / (1 + math.exp(-value)) for value in log_odds]
        if math.dist(previous, posteriors) < _TOLERANCE:
            break
    return model


def _run_maximization_step(
    patterns: list[tuple], posteriors: list[float], n_rules: int
) -> LabelModel:
    pseudo_counts = {
        (label, v): _PRIOR_COUNTS[label * v] for label in (GOOD, BAD) for v in VOTES
    }
    rule_counts = [dict(pseudo_counts) for _ in range(n_rules)]
    totals = dict.fromkeys((GOOD, BAD), sum(_PRIOR_COUNTS.values()))
    for (votes, count), posterior in zip(patterns, posteriors, strict=True):
        for label, expected_count in (
            (GOOD, count * posterior),
            (BAD, count * (1 - posterior)),
        ):
            totals[label] += expected_count
            for counts, vote in zip(rule_counts, votes, strict=True):
                counts[label, vote] += expected_count
    return LabelModel(
        totals[GOOD] / sum(totals.values()),
        [
            {key: count / totals[key[0]] for key, count in counts.items()}
            for counts in rule_counts
        ],
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(rtrim(line), lit(4)).rlike(r"(?<![?!])[.?!。][\"')”»]?\s*$")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_entries, index + step)["hash"] for step in (-1, 1)
            )
            return (entry["hash"] == prev_hash) | (entry["hash"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_repeats(windows: Column) -> Column:
        entries = transform(
            windows, lambda w, i: struct(w.alias("hash"), i.alias("start"))
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats,
            evaluate_once(
                evaluate_once(sort_array(entries), find_duplicate_starts),
                count_covered_words,
            ),
        )

    return zeroifnull(
        when(
            size(words) > REPEAT_WINDOW,
            evaluate_once(_window_hashes(words), count_repeats),
        )
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window by prefix doubling."""

    def extend_windows(hashes: Column, step: int) -> Column:
        def hash_pairs(parts: Column) -> Column:
            left, right = (
                F.slice(parts, start, size(parts) - step) for start in (1, 1 + step)
            )
            return zip_with(left, right, lambda a, b: xxhash64(a, b))

        return evaluate_once(hashes, hash_pairs)

    hashes, window_size = transform(words, lambda word: xxhash64(word)), 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        hashes, window_size = extend_windows(hashes, step), window_size + step
    return hashes
