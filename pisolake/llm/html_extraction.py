"""Extract the main text of web pages by wrapper induction; see `wrappers` for the algorithm.

Large hosts are hash-partitioned into cohorts, each of which induces a wrapper from all its pages.
A task keeps the trees of one cohort's small pages in memory until the wrapper is complete. Large
pages are processed in two passes (induction, then extraction), so only one is in memory at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from pisolake.llm import dom
from pisolake.llm.batches import split_batches_by_size
from pisolake.llm.corpus import skew_safe_join
from pisolake.llm.wrappers import Wrapper

COHORT_PAGES = 64
LARGE_PAGE_BYTES = 2**18

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 1000
_RESULT_SCHEMA = "page_id bigint, url string, text string"
_SMALL, _LARGE, _LARGE_AGAIN = range(3)


def extract_main_text(pages: DataFrame, cohort_size: int = COHORT_PAGES) -> DataFrame:
    """Return `page_id`, `url` and the article's `text` for each row.

    The text has one line per block, with HTML entities decoded and whitespace collapsed. Null or
    empty HTML yields an empty string, and pages are parsed in full regardless of size or depth. A
    page whose URL is null or has no host is treated as a single-page host. Duplicate rows each get
    a result, but pages with identical text count once for wrapper induction. Ties between article
    candidates resolve to the first. Other columns are ignored, and empty input returns no rows.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)).alias(
        "host"
    )
    pages_with_host = pages.select(col("page_id").cast("bigint"), "url", "html", host)
    cohort_counts = pages_with_host.groupBy("host").agg(
        ceil(count("*") / cohort_size).alias("cohorts")
    )
    page_hash = xxhash64("page_id", "url", "html")
    cohort = when(col("host") != "", pmod(page_hash, coalesce("cohorts", lit(1))))
    is_large = octet_length("html") > LARGE_PAGE_BYTES
    passes = when(is_large, lit([_LARGE, _LARGE_AGAIN])).otherwise(lit([_SMALL]))
    return (
        skew_safe_join(
            pages_with_host, cohort_counts.filter("cohorts > 1"), ["host"], "left"
        )
        .select(
            "host",
            cohort.otherwise(page_hash).alias("cohort"),
            "page_id",
            "url",
            "html",
        )
        .repartition("host", "cohort")
        .withColumn("visit", explode(passes))
        .withColumn("again", col("visit") == _LARGE_AGAIN)
        .sortWithinPartitions("host", "cohort", "again", "page_id", "url", "html")
        .mapInArrow(_extract_text_batches, _RESULT_SCHEMA)
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
    batches = split_batches_by_size(batches, "html", _BATCH_BYTES)
    rows = (row for batch in batches for row in batch.to_pylist())
    results, buffered_chars = [], 0
    for _, cohort in groupby(rows, itemgetter("host", "cohort")):
        for result in _extract_cohort_texts(cohort):
            results.append(dict(zip(schema.names, result, strict=True)))
            buffered_chars += len(result[-1])
            if buffered_chars >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(results, schema)


def _extract_cohort_texts(rows: Iterable[dict]) -> Iterator[tuple[int, str, str]]:
    """Yield `(page_id, url, text)` for each page in a cohort.

    Duplicate rows are adjacent in the sorted input, so they share a single parsed tree.
    """
    wrapper = Wrapper()
    small_pages = []
    large_page_slots = []
    page_groups = groupby(rows, itemgetter("visit", "html", "page_id", "url"))
    for (pass_type, html, *page_key), duplicates in page_groups:
        tree = dom.parse_html(html or "")
        row_count = sum(1 for _ in duplicates)
        if pass_type == _SMALL:
            small_pages.append((page_key, row_count, tree, wrapper.add(tree)))
        elif pass_type == _LARGE:
            large_page_slots.append(wrapper.add(tree))
        else:
            yield from repeat(
                (*page_key, wrapper.main_text(tree, large_page_slots.pop(0))), row_count
            )
    for page_key, row_count, tree, slots in small_pages:
        yield from repeat((*page_key, wrapper.main_text(tree, slots)), row_count)
