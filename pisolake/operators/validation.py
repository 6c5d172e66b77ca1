"""Validate incoming rows against the constraints of the target table."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from pisolake.scaling.rows import filter_without_pushdown
from pisolake.sources.tables import RESULT_PAGES, Table

_INT32_RANGE = (-(2**31), 2**31 - 1)


def find_constraint_violation(table: Table, values: Mapping[str, Column]) -> Column:
    """Return the reason for the first constraint violation, or null. Values are never truncated."""
    violations = {
        "missing_value": [
            values[name].isNull() for name in table.required if name in values
        ],
        "out_of_range": [
            ~values[name].between(*_INT32_RANGE)
            for name in table.int32
            if name in values
        ],
        "too_long": [
            length(values[name]) > limit
            for name, limit in table.max_lengths.items()
            if name in values
        ],
    }
    reasons = [
        when(reduce(or_, checks), reason)
        for reason, checks in violations.items()
        if checks
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate the table columns present in `df` and add `reject_reason`."""
    return df.withColumn(
        "reject_reason",
        find_constraint_violation(table, {name: df[name] for name in df.columns}),
    )


def split_valid_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incoming result pages into valid rows and deduplicated rejects with their reasons.

    Pages without a URL or fetch timestamp are rejected because they can't be ordered.
    """
    reason = (
        when(isnotnull("_corrupt_record"), "unreadable")
        .when(isnull("url"), "no_url")
        .otherwise("no_time")
    )
    is_valid = isnull("_corrupt_record") & isnotnull("url") & isnotnull("fetched_at")
    rejected = pages.filter(~is_valid).select(
        sha2(to_json(struct("*", col("fetched_at").cast("string"))), 256).alias(
            "digest"
        ),
        *RESULT_PAGES.columns,
        col("_corrupt_record").alias("source_line"),
        reason.alias("reject_reason"),
    )
    return pages.filter(is_valid).select(RESULT_PAGES.columns), rejected.distinct()


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a `reject_reason`, dropping that column."""
    return filter_without_pushdown(df, isnull("reject_reason")).drop("reject_reason")


def refused(df: DataFrame) -> DataFrame:
    """Return the rows with a `reject_reason`."""
    return filter_without_pushdown(df, isnotnull("reject_reason"))
