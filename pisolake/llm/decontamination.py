"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

The benchmark is the query set. Its items are normalized and a probe config is tuned for each length
bucket. The corpus is hashed once, regardless of benchmark size. A small benchmark is broadcast and
matched without a shuffle. For a large one, only a bounded-size hash filter is broadcast, and the
document hashes that pass it are joined to the item hashes. See `cgk` for the search algorithm.
"""

import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    xxhash64,
    zeroifnull,
)

from pisolake.llm import cgk
from pisolake.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    cache_per_worker,
    iter_row_slices,
    split_batches_by_size,
)
from pisolake.llm.cgk import ProbeHasher, HashFilter, PassageIndex, ProbeConfig
from pisolake.llm.corpus import DOCUMENT_KEY, wrap_with_document_key, skew_safe_join
from pisolake.scaling.rows import filter_without_pushdown
from pisolake.sources.scratch import write_scratch_table

# Candidate probe configs, cheapest first.
_PROBE_CONFIGS = (
    *(ProbeConfig(24, repetitions) for repetitions in (1, 2, 3, 4, 6, 8)),
    *(ProbeConfig(12, repetitions) for repetitions in (1, 2, 3, 4, 6, 8, 12)),
)
_LENGTH_BUCKETS_PER_DOUBLING = 3
_RECALL_TRIALS = 500
_RECALL_TRIAL_CHARS = 500_000
_BATCH_BYTES = 2**20
# Maximum filter size in 64-bit words. As the filter fills up, more false positives reach the join.
_MAX_FILTER_WORDS = 2**23
_FILTER_PARTITIONS = 64
_BYTES_PER_ITEM = 100
_PROBE_CONFIG_SCHEMA = "width int, repetitions int, is_exact boolean"
_LEAKS_SCHEMA = "array<struct<item_id bigint, edit_distance int>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, recall target and broadcast limit for the leak search.

    A match may differ by `max_edit_share` of the item's characters, ignoring case, whitespace and
    ASCII punctuation. Exact copies are always found. For each length bucket, hash repetitions are
    increased until `target_recall` is reached on simulated copies with the maximum allowed edits;
    otherwise the bucket falls back to exact search. Benchmarks of up to `broadcast_bytes` are
    broadcast to the executors, which does not affect the result.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.97
    broadcast_bytes: int = 2**21

    def __post_init__(self):
        if not 0 <= self.max_edit_share < 1:
            raise ValueError("max_edit_share must be at least 0 and less than 1.")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add `contaminated` and `leaks`, an array of matched `item_id` and verified `edit_distance`.

    Existing columns with those names are replaced; all others pass through. Each row is checked
    independently on its full text, regardless of length, so ids may be null or duplicated. Empty
    input returns no rows. Null and empty texts are never flagged. Items without a letter or digit
    match nothing, items with identical text are all reported, and an empty benchmark flags nothing.
    """
    with_leaks = _add_leaks(docs.drop("contaminated", "leaks"), benchmark, search)
    return with_leaks.select(
        "row.*", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    return filter_without_pushdown(
        _add_leaks(docs, benchmark, search), size("leaks") == 0
    ).select("row.*")


def select_probe_config(items: Sequence[str], search: LeakSearchConfig) -> ProbeConfig:
    """Return the cheapest config that meets the target recall on randomly edited normalized items."""
    rng = random.Random(0)
    edit_share = search.max_edit_share
    num_trials = min(_RECALL_TRIALS, 1 + _RECALL_TRIAL_CHARS // max(map(len, items)))
    item_indices = list(islice(cycle(range(len(items))), num_trials))
    edited_items = pa.array(
        [
            _apply_random_edits(items[item_idx], edit_share, rng)
            for item_idx in item_indices
        ]
    )
    data, offsets = cgk.normalize_texts(edited_items)
    for config in _PROBE_CONFIGS:
        item_configs = [
            cgk.resolve_probe_config(config, item, edit_share) for item in items
        ]
        eligible_rows = {
            row
            for row, item_idx in enumerate(item_indices)
            if item_configs[item_idx] == config
        }
        if 2 * len(eligible_rows) < num_trials:
            continue
        hasher = ProbeHasher([config])
        index_entries = set(
            zip(
                *hasher.of_passages(items, [config] * len(items), edit_share)[
                    :2
                ].tolist()
            )
        )
        matched_rows = {
            row
            for starts, hashes in hasher.of_texts(data, offsets)
            for row, probe_hashes in zip(
                offsets.searchsorted(starts, "right") - 1, hashes.T.tolist()
            )
            if any(
                (value, item_indices[row]) in index_entries for value in probe_hashes
            )
        }
        if len(matched_rows & eligible_rows) >= search.target_recall * len(
            eligible_rows
        ):
            return config
    return cgk.EXACT_PROBE_CONFIG


def _add_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return each document as a `row` struct with its sorted, deduplicated `leaks`."""
    rows = wrap_with_document_key(docs).withColumn("text", make_valid_utf8("row.text"))
    items = _prepare_benchmark_items(benchmark, search)
    (estimated_bytes,) = items.agg(
        zeroifnull(F.sum(octet_length("passage") + _BYTES_PER_ITEM))
    ).first()
    find_leaks = (
        _find_leaks_by_broadcast
        if estimated_bytes <= search.broadcast_bytes
        else _find_leaks_by_join
    )
    leaks = sort_array(array_distinct(coalesce("leaks", array())))
    return find_leaks(rows, items, search.max_edit_share).select(
        "row", leaks.alias("leaks")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Normalize the benchmark items and deduplicate them by `item_id` and `passage`.

    Each item gets a surrogate key (`number`) and a probe config (`probing`).
    """

    def normalize(texts: pa.Array) -> pa.Array:
        return from_byte_buffers(*cgk.normalize_texts(texts)).cast(pa.string())

    def tune_bucket(sample: pa.Table) -> pa.Table:
        config = select_probe_config(sorted(sample["passage"].to_pylist()), search)
        return pa.table(
            {
                "length_class": sample["length_class"][:1],
                "probing": _probe_configs_to_arrow([config]),
            }
        )

    def resolve_configs(passages: pa.Array, configs: pa.Array) -> pa.Array:
        pairs = zip(configs.to_pylist(), passages.to_pylist(), strict=True)
        return _probe_configs_to_arrow(
            [
                cgk.resolve_probe_config(
                    ProbeConfig(**fields), item, search.max_edit_share
                )
                for fields, item in pairs
            ]
        )

    passage = trim(arrow_udf(normalize, "string")(make_valid_utf8("text")))
    length = F.length("passage")
    items = write_scratch_table(
        benchmark.select(col("item_id").cast("bigint"), passage.alias("passage"))
        .distinct()
        .withColumn("length_class", floor(log2(length) * _LENGTH_BUCKETS_PER_DOUBLING))
    ).filter(length > 0)
    sample_window = Window.partitionBy("length_class").orderBy(
        xxhash64("passage"), "passage"
    )
    bucket_configs = (
        items.withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= _RECALL_TRIALS)
        .filter((col("rank") - 1) * length.cast("bigint") <= _RECALL_TRIAL_CHARS)
        .groupBy("length_class")
        .applyInArrow(
            tune_bucket, f"length_class bigint, probing struct<{_PROBE_CONFIG_SCHEMA}>"
        )
    )
    resolved_cols = {
        "probing": arrow_udf(resolve_configs, _PROBE_CONFIG_SCHEMA)(
            "passage", "probing"
        )
    }
    configured_items = skew_safe_join(
        items, bucket_configs, ["length_class"]
    ).withColumns(resolved_cols)
    return write_scratch_table(
        configured_items.withColumn("number", monotonically_increasing_id())
    )


def _probe_configs_to_arrow(configs: Sequence[ProbeConfig]) -> pa.Array:
    types = pa.int32(), pa.int32(), pa.bool_()
    return pa.array(
        map(tuple, configs),
        pa.struct(list(zip(ProbeConfig._fields, types, strict=True))),
    )


def _find_leaks_by_broadcast(
    rows: DataFrame, items: DataFrame, max_edit_share: float
) -> DataFrame:
    item_rows = items.collect()
    index_inputs = [
        [item.passage for item in item_rows],
        [tuple(item.probing) for item in item_rows],
    ]

    def build_index(
        item_ids: list[int], *index_args: list
    ) -> tuple[list[int], PassageIndex]:
        return item_ids, PassageIndex(*index_args, max_edit_share)

    get_index = cache_per_worker(
        rows.sparkSession,
        build_index,
        [item.item_id for item in item_rows],
        *index_inputs,
    )

    def find_leaks(texts: pa.Array) -> pa.Array:
        (item_ids, index), leaks = get_index(), [[] for _ in range(len(texts))]
        for row_slice in iter_row_slices(to_byte_buffers(texts)[1], _BATCH_BYTES):
            for (row, item_idx), distance in index.search(texts[row_slice]).items():
                leaks[row_slice.start + row].append((item_ids[item_idx], distance))
        leak_type = pa.struct({"item_id": pa.int64(), "edit_distance": pa.int32()})
        return pa.array(leaks, pa.list_(leak_type))

    return rows.withColumn("leaks", arrow_udf(find_leaks, _LEAKS_SCHEMA)("text"))


def _find_leaks_by_join(
    rows: DataFrame, items: DataFrame, max_edit_share: float
) -> DataFrame:
    hash_items = partial(_hash_benchmark_items, max_edit_share=max_edit_share)
    index = write_scratch_table(
        items.mapInArrow(hash_items, "hash long, number long, at long")
    )
    configs = [
        tuple(config) for (config,) in items.select("probing").distinct().collect()
    ]

    def build_prefilter(words: np.ndarray) -> tuple[HashFilter, ProbeHasher]:
        return HashFilter(words), ProbeHasher(map(ProbeConfig._make, configs))

    get_filter_and_hasher = cache_per_worker(
        rows.sparkSession, build_prefilter, _build_hash_filter(index)
    )
    texts = rows.select(*DOCUMENT_KEY, "text")
    prefilter = partial(_prefilter_document_hashes, tools=get_filter_and_hasher)
    candidates = texts.mapInArrow(
        prefilter, "doc_order long, doc_hash long, hash long, place long"
    )
    verify = partial(_verify_candidates, max_edit_share=max_edit_share)
    leaks_by_doc = (
        candidates.join(index.hint("merge"), "hash")
        .groupBy(*DOCUMENT_KEY, "number")
        .agg(collect_set(col("place") - col("at")).alias("starts"))
        .join(items.select("number", "item_id", "passage").hint("merge"), "number")
        .join(texts.dropDuplicates(DOCUMENT_KEY).hint("merge"), DOCUMENT_KEY)
        .mapInArrow(
            verify, "doc_order long, doc_hash long, item_id long, edit_distance int"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("item_id", "edit_distance")).alias("leaks"))
    )
    return skew_safe_join(rows, leaks_by_doc, DOCUMENT_KEY, "left")


def _build_hash_filter(index: DataFrame) -> np.ndarray:
    """Build the filter's bit array from all item hashes. Each task fills a strided slice of words."""
    num_words = min(
        _MAX_FILTER_WORDS, max(_FILTER_PARTITIONS, 1 << index.count().bit_length())
    )

    def build_partition(entries: pa.Table) -> pa.Table:
        words = (
            HashFilter(np.zeros(num_words, np.int64))
            .add(entries["hash"].to_numpy())
            .words
        )
        partition_id = entries["part"][0].as_py()
        return pa.table(
            {
                "part": [partition_id],
                "words": [words[partition_id::_FILTER_PARTITIONS].tobytes()],
            }
        )

    partitions = index.select(
        "hash", pmod("hash", lit(_FILTER_PARTITIONS)).alias("part")
    ).groupBy("part")
    words = np.zeros(num_words, np.int64)
    for partition_id, word_bytes in partitions.applyInArrow(
        build_partition, "part bigint, words binary"
    ).collect():
        words[partition_id::_FILTER_PARTITIONS] = np.frombuffer(word_bytes, np.int64)
    return words


def _hash_benchmark_items(
    batches: Iterator[pa.RecordBatch], max_edit_share: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "passage", _BATCH_BYTES):
        configs = [ProbeConfig(**fields) for fields in batch["probing"].to_pylist()]
        passages = batch["passage"].to_pylist()
        hashes, rows, positions = ProbeHasher(configs).of_passages(
            passages, configs, max_edit_share
        )
        yield pa.record_batch(
            {"hash": hashes, "number": batch["number"].take(rows), "at": positions}
        )


def _prefilter_document_hashes(
    batches: Iterator[pa.RecordBatch],
    tools: Callable[[], tuple[HashFilter, ProbeHasher]],
) -> Iterator[pa.RecordBatch]:
    hash_filter, hasher = tools()
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        hashes, rows, positions = hash_filter.passes(
            hasher, *cgk.normalize_texts(batch["text"])
        )
        keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
        yield pa.record_batch(keys | {"hash": hashes, "place": positions})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_edit_share: float
) -> Iterator[pa.RecordBatch]:
    normalize = lru_cache(1)(lambda text: cgk.normalize_texts(pa.array([text]))[0])
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        columns = (batch[name].to_pylist() for name in ("passage", "text", "starts"))
        distances = [
            cgk.verify_edit_distance(passage, normalize(text), starts, max_edit_share)
            for passage, text, starts in zip(*columns, strict=True)
        ]
        distances = pa.array(distances, pa.int32())
        pairs = batch.select([*DOCUMENT_KEY, "item_id"])
        yield pairs.append_column("edit_distance", distances).filter(
            distances.is_valid()
        )


def _apply_random_edits(item: str, edit_share: float, rng: random.Random) -> str:
    """Return `item` with random insertions, deletions and substitutions, plus trailing padding."""
    chars = list(item)
    for position in rng.sample(range(len(item)), int(edit_share * len(item))):
        random_char = rng.choice(item)
        chars[position] = rng.choice([random_char + item[position], "", random_char])
    return "".join(chars) + "0" * _PROBE_CONFIGS[0].width
