"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. All stages but the last return only the columns of `documents`. Every stage handles nulls,
duplicate rows, texts of any length and empty input, as documented by its operator.

Tie-breaking: a toxicity score of exactly 0.5 is non-toxic. Line and near-duplicate deduplication
keep the lowest `doc_id` (nulls last), and a text hash breaks ties between documents sharing an id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pisolake.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from pisolake.llm.corpus import BENCHMARK, DOCUMENTS
from pisolake.llm.tokens import TokenizerFile
from pisolake.sources.lake import Lake
from pisolake.sources.scratch import write_scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled data."""
    return toxicity.drop_toxic(
        docs.select(DOCUMENTS.columns), jobs.train_severity_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and recompute `n_chars` for modified texts."""
    deduped_df = line_dedup.remove_repeated_lines(docs.select(DOCUMENTS.columns))
    n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENTS.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    benchmark_df = Lake(spark, sf_dir).read(BENCHMARK)
    return decontamination.drop_contaminated(
        docs.select(DOCUMENTS.columns), benchmark_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the chunks with their token `ids`."""
    chunks_df = packing.pack_documents(docs, TokenizerFile(jobs.TRAINING_TOKENIZER))
    return jobs.build_chunk_index(chunks_df, "ids")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PIPELINE_STAGES on `documents`, writing each result to shared storage as Parquet."""
    docs = Lake(spark, sf_dir).read_spread(DOCUMENTS)
    for _, stage in PIPELINE_STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
