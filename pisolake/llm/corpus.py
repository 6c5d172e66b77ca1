"""Corpus table definitions and helpers for joining results back to documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from pisolake.scaling.heavy_keys import is_heavy_key, salted_lookup
from pisolake.sources.scratch import write_scratch_table
from pisolake.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    key=("doc_id",),
)
PAGES = Table("pages", "page_id bigint, url string, html string", key=("page_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", key=("item_id",))
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", key=("doc_id",))

DOCUMENT_KEY = ["doc_order", "doc_hash"]

_NULLS_LAST_SENTINEL = 2**63 - 1


def document_key_columns() -> list[Column]:
    """Return the DOCUMENT_KEY columns, which identify a document even if `doc_id` is null or reused.

    The columns are never null and sort by `doc_id`, nulls last. Rows share a key only if they have
    the same id and the same text.
    """
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(_NULLS_LAST_SENTINEL)).alias("doc_order"),
        xxhash64(doc_id, "text").alias("doc_hash"),
    ]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Add DOCUMENT_KEY and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(*document_key_columns(), struct("*").alias("row"))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per DOCUMENT_KEY, to the documents.

    Result columns are null for unmatched documents and replace existing columns of the same name.
    """
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    return (
        wrap_with_document_key(docs.drop(*result_cols))
        .join(results, DOCUMENT_KEY, "left")
        .select("row.*", *result_cols)
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with arbitrarily skewed keys to a lookup table with one row per key.

    Spark can't split a skewed partition of a join that directly follows an aggregation.
    Materializing the lookup table allows the split and tells Spark if it is small enough to broadcast.
    """
    return df.join(write_scratch_table(lookup_df), list(join_keys), how)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join like `skew_safe_join`, but detect and salt heavy keys. Intended for wide rows."""
    return salted_lookup(
        df,
        write_scratch_table(lookup_df),
        join_key,
        is_heavy_key(df, join_key),
        salt_by,
    )


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by a column of consecutive integers, partitioning round-robin instead of by hash."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_df = df.withColumn(group_col, col(group_col).cast("int"))
    return typed_df.repartitionById(num_partitions, group_col).groupBy(group_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` references it in a higher-order array function."""
    return transform(array(value), func)[0]
