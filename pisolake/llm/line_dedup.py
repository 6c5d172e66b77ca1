"""Deduplicate repeated runs of lines using only DataFrame operations.

Each document is encoded as a sequence of line ids, with a suffix starting at every line. Prefix
doubling sorts the suffixes into a suffix array, where the occurrences of a run of d lines form an
interval in which adjacent suffixes have a longest common prefix (LCP) of at least d lines. All but
the earliest occurrence are duplicates.

A unique line can't be part of a repeat, so suffixes are truncated there. A run is long if it has at
least `min_chars` characters, and minimal if dropping its first or its last line takes it below that
threshold. Minimal runs cover every long run, so a suffix only needs sorting up to its longest
minimal run, and the number of doubling passes is independent of document length.

A shorter run also counts as boilerplate if it occurs in at least `min_documents` documents. The
same then holds for each of its lines, so single-line intervals are enough to find all such runs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    isnotnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    row_number,
    sequence,
    shiftright,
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

from pisolake.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_key_columns,
    evaluate_once,
    skew_safe_join,
)
from pisolake.scaling.ordering import add_running_aggregates
from pisolake.sources.scratch import write_scratch_table

MIN_CHARS = 50
# Two documents may share a short line by chance. At this document count or above, ignore length.
MIN_DOCUMENTS = 3

_LINE_KEY = [*DOCUMENT_KEY, "line"]
# A span (the `stretch` column) is a maximal run of non-unique lines within one document.
_SPAN_KEY = [*DOCUMENT_KEY, "stretch"]
_END_OF_SPAN = -1
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove repeated runs of lines, keeping the first occurrence of each.

    Lines are split on \\n and compared exactly. A run qualifies if it has at least `min_chars`
    characters, including newlines. A non-blank line of any length qualifies if it occurs in at
    least `min_documents` documents. Other short lines are removed only as part of a longer run.
    Occurrences are ordered by `doc_id` (nulls last), text hash and line number. Runs never cross
    document boundaries.

    Replaces `text` and adds `n_lines`, `n_removed_lines` and `removed_runs`, the maximal removed
    line ranges from `start` to `end` (exclusive). Existing columns with these names are replaced
    and all others pass through. Returns one row per input row, and none for empty input. Null and
    empty texts are unchanged, and texts are never truncated. Rows with the same id and text are
    treated as one document and get the same result.
    """
    if min_chars < 1 or min_documents < 1:
        raise ValueError("min_chars and min_documents must be at least 1.")
    suffixes = write_scratch_table(
        _build_suffixes(_find_repeated_lines(docs, min_chars), min_chars)
    )
    duplicates = _find_duplicate_runs(
        _compute_common_prefixes(_build_suffix_array(suffixes)), min_documents
    )
    covered_lines = explode(sequence("line", col("line") + col("depth") - 1))
    removals = (
        duplicates.select(*DOCUMENT_KEY, covered_lines.alias("line"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("line")).alias("removed_runs"))
    )
    line_numbers = coalesce("removed_runs", array().cast("array<int>"))
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    return join_document_results(docs, write_scratch_table(removals)).withColumns(
        {
            "text": when(
                size(line_numbers) > 0, _text_without_lines(line_numbers)
            ).otherwise(col("text")),
            "n_lines": zeroifnull(n_newlines + 1).cast("bigint"),
            "n_removed_lines": size(line_numbers).cast("bigint"),
            "removed_runs": _maximal_runs(line_numbers),
        }
    )


def _find_repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position, `line_id` and `chars` of every line that occurs more than once.

    `is_short_text` marks non-blank lines that are too short to be a long run on their own.
    """
    lines = docs.select(*document_key_columns(), "text").select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content")
    )
    hash_columns = {"high": xxhash64("content"), "low": xxhash64(lit(1), "content")}
    is_short_text = (col("chars") < min_chars) & col("content").rlike(r"(?U)\S")
    lines = write_scratch_table(
        lines.withColumns({**hash_columns, "chars": length("content") + 1})
        .withColumn("is_short_text", is_short_text)
        .drop("content")
    )
    line_ids = (
        lines.groupBy(*hash_columns)
        .count()
        .filter("count > 1")
        .select(*hash_columns, monotonically_increasing_id().alias("line_id"))
    )
    repeated = skew_safe_join(lines, line_ids, hash_columns)
    return repeated.select(*_LINE_KEY, "line_id", "chars", "is_short_text").distinct()


def _build_suffixes(lines: DataFrame, min_chars: int) -> DataFrame:
    """Build the truncated suffix that starts at each line.

    `shortest` is the length of the shortest minimal run from that line, and `prefix` holds the line
    ids of the longest. If no long run starts there, `shortest` is null and `prefix` holds only the
    line itself. `reach` is the maximum prefix length in the span.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    span_window = Window.partitionBy(*_SPAN_KEY).orderBy("offset")
    lookahead_window = span_window.rangeBetween(0, min_chars - 1)
    full_span_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    shortest = when(col("is_long"), size("run"))
    extended_run = concat(array("line_id"), coalesce("next_run", array()))
    longest = greatest(shortest, size(extended_run) - col("next_is_long").cast("int"))
    suffixes = (
        lines.withColumns(
            {
                "stretch": col("line") - count("*").over(running_window),
                "offset": F.sum("chars").over(running_window) - col("chars"),
            }
        )
        .withColumns(
            {
                "run": collect_list("line_id").over(lookahead_window),
                "is_long": F.sum("chars").over(lookahead_window) >= min_chars,
            }
        )
        .withColumns(
            {
                "next_run": lead("run").over(span_window),
                "next_is_long": lead("is_long", default=False).over(span_window),
            }
        )
        .withColumns(
            {
                "shortest": shortest,
                "prefix": F.slice(
                    extended_run, 1, when(col("is_long"), longest).otherwise(1)
                ),
            }
        )
        .withColumn("reach", F.max(array_size("prefix")).over(full_span_window))
    )
    return suffixes.select(
        *_SPAN_KEY, "line", "line_id", "is_short_text", "shortest", "prefix", "reach"
    )


def _build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes by prefix doubling and assign each an increasing position (`place`).

    Element k of `ranks` orders a suffix by its first 2**k lines. Each pass ranks the pairs of a
    suffix's rank and the rank 2**k lines ahead. A span leaves the loop once it is sorted up to its
    maximum prefix length (`reach`).
    """
    unsorted = suffixes.withColumn("ranks", array("line_id"))
    max_depth = unsorted.agg(F.max("reach")).first()[0] or 0
    finished, depth = [], 1
    while depth < max_depth:
        finished.append(unsorted.filter(col("reach") <= depth))
        unsorted = _run_prefix_doubling_pass(
            unsorted.filter(col("reach") > depth), depth
        )
        depth *= 2
    ranked = reduce(DataFrame.unionByName, finished, unsorted)
    suffix_array = _add_increasing_id(ranked, ["line_id", "ranks", *_LINE_KEY], "place")
    return write_scratch_table(
        suffix_array.drop("stretch", "line_id", "reach", "ranks")
    )


def _run_prefix_doubling_pass(suffixes: DataFrame, depth: int) -> DataFrame:
    rank = element_at("ranks", -1)
    span_window = Window.partitionBy(*_SPAN_KEY).orderBy("line")
    rank_pair = {
        "front": rank,
        "back": lead(rank, depth, _END_OF_SPAN).over(span_window),
    }
    paired = suffixes.withColumns(rank_pair)
    ranks = _add_increasing_id(
        paired.select(*rank_pair).distinct(), list(rank_pair), "rank"
    )
    doubled = skew_safe_join(paired, ranks, rank_pair).withColumn(
        "ranks", concat("ranks", array("rank"))
    )
    return write_scratch_table(doubled.select(suffixes.columns))


def _compute_common_prefixes(suffix_array: DataFrame) -> DataFrame:
    """Return one row per minimal run or short line.

    `depth` is its length in lines, and `common` is the LCP length with the previous suffix.
    """
    with_previous = add_running_aggregates(
        suffix_array,
        [],
        ["place"],
        _partition_id_from_position(),
        {"previous": (F.max, struct("place", "prefix"))},
    )
    line_matches = zip_with(
        "prefix",
        "previous.prefix",
        lambda current, previous: current.eqNullSafe(previous),
    )
    lcp_length = zeroifnull(
        array_position(array_append(line_matches, False), False) - 1
    )
    runs = with_previous.filter(isnotnull("shortest") | col("is_short_text"))
    minimal_lengths = coalesce(sequence("shortest", size("prefix")), array())
    depths = when(col("is_short_text"), array_prepend(minimal_lengths, 1)).otherwise(
        minimal_lengths
    )
    is_short = (col("is_short_text") & (col("depth") == 1)).alias("is_short")
    return write_scratch_table(
        runs.withColumns({"common": lcp_length, "depth": explode(depths)}).select(
            "place", *_LINE_KEY, "common", "depth", is_short
        )
    )


def _find_duplicate_runs(runs: DataFrame, min_documents: int) -> DataFrame:
    """Return all but the earliest run in each LCP interval, excluding rare short lines.

    A new interval starts wherever the LCP is shorter than the run.
    """
    boundary = when(col("common") < col("depth"), col("place"))
    occurrences = add_running_aggregates(
        runs,
        ["depth"],
        ["place"],
        _partition_id_from_position(),
        {"opened": (F.max, boundary)},
    )
    interval_start = coalesce(boundary, "opened").alias("start")
    occurrences = write_scratch_table(
        occurrences.select(*_LINE_KEY, "depth", "is_short", interval_start)
    )
    first_occurrences = occurrences.groupBy("depth", "start").agg(
        F.min(struct(*_LINE_KEY)).alias("first")
    )
    duplicates = occurrences.join(
        first_occurrences.select("first.*", "depth"), [*_LINE_KEY, "depth"], "anti"
    )
    rare_lines = _find_rare_short_lines(occurrences, min_documents)
    return duplicates.join(rare_lines, rare_lines.columns, "anti")


def _find_rare_short_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return interval and document keys for short lines in fewer than `min_documents` documents.

    The row number limit lets each task shuffle at most `min_documents` rows per interval.
    """
    interval_docs = (
        occurrences.filter("is_short")
        .select("is_short", "start", *DOCUMENT_KEY)
        .distinct()
    )
    interval_window = Window.partitionBy("start")
    return (
        interval_docs.withColumn(
            "number", row_number().over(interval_window.orderBy(*DOCUMENT_KEY))
        )
        .filter(col("number") <= min_documents)
        .withColumn("documents", F.max("number").over(interval_window))
        .filter(col("documents") < min_documents)
        .select(interval_docs.columns)
    )


def _add_increasing_id(
    df: DataFrame, order_by: Sequence[str], id_column: str
) -> DataFrame:
    """Range-partition and sort by `order_by`, then add an increasing id that may have gaps."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_column, monotonically_increasing_id())


def _partition_id_from_position() -> Column:
    return shiftright("place", _ROW_BITS)


def _text_without_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return evaluate_once(split("text", "\n"), join_remaining_lines)


def _maximal_runs(line_numbers: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            line_numbers, lambda n, i: ~get(line_numbers, i + step).eqNullSafe(n + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
