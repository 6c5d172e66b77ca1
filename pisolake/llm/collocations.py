"""Mine collocations: phrases whose parts co-occur far more often than expected by chance.

Frequent n-grams are processed as two sorted streams. Prefix order gives each phrase the counts of
its prefixes and right extensions, and suffix order those of its suffixes and left extensions. A
sort-merge join of the two streams then provides every count needed to score the phrase.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from pisolake.llm.count_streams import (
    count_ngrams,
    reverse_ngram_keys,
    add_prefix_stats,
)
from pisolake.sources.scratch import write_scratch_table

UNDETERMINED_LANG = "und"


@dataclass(frozen=True)
class CollocationConfig:
    """Mining thresholds: a phrase needs 2 to `max_words` words and `min_count` occurrences.

    A phrase is dropped as a fragment if a longer phrase containing it has at least
    `fragment_percent` percent of its count.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return every qualifying `phrase` per `lang`, with the columns described in `score_phrases`.

    Only ASCII letters are lowercased, and phrases never span punctuation or a line break. All
    occurrences in the full text are counted, including overlaps and those in duplicate rows. A null
    `lang` becomes "und", a null text is treated as empty, other columns are ignored, and empty
    input returns no rows.
    """
    lang = coalesce("lang", lit(UNDETERMINED_LANG)).alias("lang")
    texts_df = docs.select(lang, make_valid_utf8("text").alias("text"))
    counts_df = write_scratch_table(
        count_ngrams(texts_df, config.max_words, config.min_count)
    )
    return score_phrases(counts_df, config.fragment_percent)


def score_phrases(counts_df: DataFrame, fragment_percent: int = 100) -> DataFrame:
    """Score each phrase from `count_ngrams` by its lowest-scoring two-way split (`cut`).

    The `score` is 1000 * `count` * `total_words` / (`left_count` * `right_count`), rounded down in
    exact arithmetic. Ties are broken by the earliest split position.
    """
    prefix_stats_df = add_prefix_stats(counts_df).toDF(
        "lang", "key", "count", "lefts", "to_right"
    )
    suffix_stats_df = reverse_ngram_keys(
        add_prefix_stats(reverse_ngram_keys(counts_df))
    ).drop("count")
    suffix_stats_df = suffix_stats_df.toDF("lang", "key", "rights", "to_left")
    count = col("count")
    num_words = size("lefts")
    total_words = get("lefts", 0)

    def score_split(split_pos: Column) -> Column:
        left_count = get("lefts", split_pos)
        right_count = get("rights", num_words - split_pos)
        numerator = _to_decimal(count) * _to_decimal(total_words)
        denominator = _to_decimal(left_count) * _to_decimal(right_count)
        return struct(
            call_function("div", numerator * 1000, denominator).alias("score"),
            split_pos.alias("cut"),
            left_count.alias("left_count"),
            right_count.alias("right_count"),
        )

    is_fragment = (
        _to_decimal(greatest("to_left", "to_right")) * 100
        >= _to_decimal(count) * fragment_percent
    )
    phrase = rtrim("key").alias("phrase")
    return (
        prefix_stats_df.join(suffix_stats_df.hint("merge"), ["lang", "key"])
        .filter((num_words >= 2) & ~is_fragment)
        .withColumn(
            "weakest",
            array_min(transform(sequence(lit(1), num_words - 1), score_split)),
        )
        .select("lang", phrase, "count", total_words.alias("total_words"), "weakest.*")
    )


def get_top_phrases(phrases_df: DataFrame, top_n: int) -> DataFrame:
    """Return the top phrases per language with their `rank`, by score, count, then UTF-8 order.

    Phrases are first ranked within hash buckets, so the final task for each language only
    processes the top rows of each bucket.
    """

    def select_top_n(df: DataFrame, *bucket_cols: Column) -> DataFrame:
        sort_cols = desc("score"), desc("count"), "phrase"
        rank = row_number().over(
            Window.partitionBy("lang", *bucket_cols).orderBy(*sort_cols)
        )
        return df.withColumn("rank", rank).filter(col("rank") <= top_n)

    num_buckets = int(phrases_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked_df = select_top_n(
        select_top_n(phrases_df, pmod(xxhash64("phrase"), lit(num_buckets)))
    )
    return ranked_df.withColumn("rank", col("rank").cast("bigint"))


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")
