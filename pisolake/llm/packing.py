"""Pack documents into training sequences that each mix the sources in target proportions.

Every source has a token queue, and each sequence is one round of deficit round-robin over the
queues. The scheduler state after any number of sequences can be computed directly, so each
partition resumes with exactly the deficits left by the preceding sequences. The result matches a
single sequential pass, regardless of partitioning.

The scheduler is hierarchical: each tree node splits its capacity between two branches, with sources
at the leaves. A source needs only its ancestor nodes, which are computed in Spark, so the number of
sources is unbounded.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    from_json,
    get,
    isnull,
    least,
    lit,
    rpad,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pisolake.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    split_batches_by_size,
)
from pisolake.llm.corpus import document_key_columns, skew_safe_join, salted_left_join
from pisolake.llm.tokens import BATCH_BYTES, Encoder, TokenizerFile
from pisolake.scaling.ordering import add_running_aggregates
from pisolake.sources.scratch import write_scratch_table

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
# Approximate tokens per queue slice. Slicing spreads a large source over many tasks.
SLICE_TOKENS = 2**18

_MAX_SLICES = 2**20
# Shares are fixed-point fractions with this denominator.
_FIXED_POINT_SCALE = 2**30
_SPLIT = 64
_CHUNKS_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class SchedulerNode(NamedTuple):
    """The first branch's capacity share, both branches' token counts, and the branch to follow."""

    share: int
    first_size: int
    second_size: int
    takes_second: int


def build_scheduler_chain(
    sizes: Sequence[int], weights: Sequence[float]
) -> list[list[SchedulerNode]]:
    """Return each queue's ancestor nodes, chaining the queues in the order they are exhausted.

    This order redistributes an empty queue's capacity to the others in proportion to their weights.
    """
    order = sorted(range(len(sizes)), key=lambda queue: sizes[queue] / weights[queue])
    paths, ancestors = [[] for _ in order], []
    for rank, queue in enumerate(order):
        share = round(
            weights[queue]
            / sum(weights[other] for other in order[rank:])
            * _FIXED_POINT_SCALE
        )
        remaining_tokens = sum(sizes[other] for other in order[rank + 1 :])
        paths[queue] = [
            *ancestors,
            SchedulerNode(share, sizes[queue], remaining_tokens, 0),
        ]
        ancestors.append(SchedulerNode(share, sizes[queue], remaining_tokens, 1))
    return paths


class DeficitRoundRobin:
    """Scheduler that determines which part of each sequence a single queue fills.

    At each node, the first branch's deficit grows by its share of the capacity. It emits as many
    whole quanta as the deficit allows and carries the remainder to the next sequence. The second
    branch gets the remaining capacity, and either branch takes over when the other is empty.
    """

    def __init__(self, nodes: Sequence[SchedulerNode], length: int, quantum: int = 1):
        self._forks = nodes
        self._length = length
        self._quantum = quantum
        self._total = nodes[0].first_size + nodes[0].second_size

    def state_after(self, n_sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted by this queue, and by preceding queues, after `n_sequences`."""
        capacity = np.minimum(n_sequences * self._length, self._total)
        preceding = np.zeros_like(capacity)
        for share, first_size, second_size, takes_second in self._forks:
            quanta, remainder = np.divmod(capacity, self._quantum)
            quota = _fixed_point_multiply(quanta, share)
            next_quota = _fixed_point_multiply(quanta + 1, share)
            credit = quota * self._quantum + (next_quota - quota) * remainder
            allocated = np.minimum(
                np.maximum(credit, capacity - second_size), first_size
            )
            capacity, preceding = (
                (capacity - allocated, preceding + allocated)
                if takes_second
                else (allocated, preceding)
            )
        return capacity, preceding

    def turns(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sequence id, queue position and sequence offset per round in a token range.

        Sequence ranges are subdivided down to single sequences, pruning those that contain none of
        the tokens. This avoids scanning the sequences that a rare source skips.
        """
        starts, width = np.zeros(1, np.int64), 1
        while width * self._length < self._total:
            width *= _SPLIT
        while width > 1:
            width //= _SPLIT
            bounds = starts[:, None] + width * np.arange(_SPLIT + 1)
            starts = bounds[:, :-1][
                np.diff(np.clip(self.state_after(bounds)[0], start, end)) > 0
            ]
        emitted, preceding = self.state_after(np.stack([starts, starts + 1]))
        return starts, emitted[0], preceding[1] - preceding[0]


def _fixed_point_multiply(count: np.ndarray, share: int) -> np.ndarray:
    """Multiply by a share and round down, without overflow. The fraction is the carried deficit."""
    high, low = np.divmod(count, _FIXED_POINT_SCALE)
    return high * share + low * share // _FIXED_POINT_SCALE


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    weights: Mapping[str | None, float] | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    slice_tokens: int = SLICE_TOKENS,
    quantum: int = 1,
) -> DataFrame:
    """Split documents into chunks that fill `length`-token sequences; only the last may be short.

    Each document is its token ids followed by `end_id`. `weights` are the target source
    proportions, and unlisted sources get the minimum weight. By default every sequence matches the
    corpus proportions, the only mixture that can be sustained until the last token. Capacity is
    allocated in units of `quantum` tokens, so a larger value gives longer chunks and a coarser mix.

    Returns one row per chunk with `doc_id`, `source`, `doc_tokens`, its `start` in the document,
    `length`, `sequence_id`, `offset` and `ids` as little-endian 32-bit integers. Other columns are
    ignored, and empty input returns no rows. Null and empty texts produce only `end_id`, a null
    source is treated as its own source, and long texts span as many sequences as needed. Every row
    is packed, even with a null or duplicate `doc_id`. Within a source, documents are ordered by a
    hash of id and text. When an unlisted source is exhausted, its capacity goes to the other
    unlisted sources first.
    """
    if min(length, quantum) < 1 or (weights and min(weights.values()) <= 0):
        raise ValueError("The length, the quantum and all weights must be positive.")
    tokenize = partial(
        _tokenize, encoder=tokenizer.on_workers(docs.sparkSession), end_id=end_id
    )
    input_df = docs.select(
        col("doc_id").cast("bigint"), "source", document_key_columns()[1], "text"
    )
    schema = (
        "doc_id bigint, source string, doc_hash bigint, doc_tokens bigint, ids binary"
    )
    tokenized_df = write_scratch_table(input_df.mapInArrow(tokenize, schema))

    tokenized_df = tokenized_df.withColumn(
        "queue", xxhash64(isnull("source"), "source")
    )
    n_slices = least(floor(col("size") / slice_tokens) + 1, lit(_MAX_SLICES))
    queued_df = add_running_aggregates(
        salted_left_join(
            tokenized_df,
            _build_source_queues(tokenized_df, weights or {}),
            "queue",
            "doc_hash",
        ),
        ["queue"],
        ["doc_hash", "doc_id"],
        floor((col("doc_hash") / 2.0**64 + 0.5) * n_slices),
        before={"place": (F.sum, col("doc_tokens"))},
    )
    split_chunks = partial(_split_into_chunks, length=length, quantum=quantum)
    return queued_df.fillna({"place": 0}).mapInArrow(split_chunks, _CHUNKS_SCHEMA)


def assemble_sequences(
    chunks_df: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, padded `ids` and the `offsets` of its chunks."""
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * length, lit(padding_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_source_queues(
    tokenized_df: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Return each source's `queue`, `size` and ancestor nodes, flattened into the `forks` array.

    Each source in `weights` gets a branch of the top-level chain. All others share one more branch.
    """
    listed_weights = [float(weight) for weight in weights.values()]
    weight = (
        get(lit([*listed_weights, min(listed_weights)]), "branch")
        if weights
        else col("size")
    )
    queues_df = write_scratch_table(
        tokenized_df.groupBy("queue", _source_index(list(weights)).alias("branch"))
        .agg(F.sum("doc_tokens").alias("size"))
        .withColumn("weight", weight)
    )
    branches = sorted(queues_df.groupBy("branch").sum("size", "weight").collect())
    chain = build_scheduler_chain(
        [row[1] for row in branches], [row[2] for row in branches]
    )
    chain_paths = [[] for _ in range(len(weights) + 1)]
    for row, nodes in zip(branches, chain, strict=True):
        chain_paths[row.branch] = [value for node in nodes for value in node]
    chain_paths = from_json(lit(json.dumps(chain_paths)), "array<array<bigint>>")

    nodes = concat(get(chain_paths, "branch"), coalesce("forks", array()))
    trie_df = _build_scheduler_trie(queues_df.filter(col("branch") == len(weights)))
    return queues_df.join(trie_df, "queue", "left").select(
        "queue", "size", nodes.alias("forks")
    )


def _build_scheduler_trie(queues_df: DataFrame) -> DataFrame:
    """Return each queue's ancestor nodes in a binary trie keyed by the queue hash."""
    prefix = call_function("shiftrightunsigned", col("queue"), 63 - col("depth"))
    edges_df = queues_df.withColumn(
        "depth", explode(sequence(lit(0), lit(63)))
    ).withColumns({"path": shiftrightunsigned(prefix, 1), "side": prefix.bitwiseAND(1)})

    def sum_branch(side: int, col_name: str) -> Column:
        return F.sum(when(col("side") == side, col(col_name)))

    share = F.round(
        sum_branch(0, "weight") / F.sum("weight") * _FIXED_POINT_SCALE
    ).cast("bigint")
    nodes_df = (
        edges_df.groupBy("depth", "path")
        .agg(
            share.alias("share"),
            sum_branch(0, "size").alias("a"),
            sum_branch(1, "size").alias("b"),
        )
        .dropna()
    )
    node = struct("depth", array("share", "a", "b", "side").alias("numbers"))
    return (
        skew_safe_join(edges_df, nodes_df, ["depth", "path"])
        .groupBy("queue")
        .agg(flatten(sort_array(collect_list(node))["numbers"]).alias("forks"))
    )


def _source_index(sources: list[str | None]) -> Column:
    """Return the index of the row's source in `sources`, or `len(sources)` if it is unlisted."""
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return (
        when(isnull("source"), sources.index(None) if None in sources else len(sources))
        .when(position > 0, position.cast("int") - 1)
        .otherwise(len(sources))
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        ids, offsets = encoder().encode(batch["text"])
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        with_counts = batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("ids", from_byte_buffers(ids, offsets))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], length: int, quantum: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "ids", BATCH_BYTES // 2):
        queues, positions, sizes = (
            batch[c].to_numpy() for c in ("queue", "place", "doc_tokens")
        )
        breaks = 1 + np.flatnonzero(
            (np.diff(queues) != 0) | (np.diff(positions) != sizes[:-1])
        )
        for start, end in zip([0, *breaks], [*breaks, len(batch)], strict=True):
            node_values = np.reshape(
                batch["forks"][start].as_py(), (-1, len(SchedulerNode._fields))
            )
            scheduler = DeficitRoundRobin(
                list(map(SchedulerNode._make, node_values.tolist())), length, quantum
            )
            yield _split_consecutive_documents(batch[start:end], scheduler)


def _split_consecutive_documents(
    docs: pa.RecordBatch, scheduler: DeficitRoundRobin
) -> pa.RecordBatch:
    """Split consecutive documents from one queue at the start of each scheduling round."""
    doc_starts = docs["place"].to_numpy()
    start = doc_starts[0]
    end = doc_starts[-1] + docs["doc_tokens"][-1].as_py()
    sequence_ids, round_starts, offsets = scheduler.turns(start, end)
    chunk_starts = np.union1d(doc_starts, np.maximum(round_starts, start))
    doc_idx, round_idx = (
        np.searchsorted(bounds, chunk_starts, "right") - 1
        for bounds in (doc_starts, round_starts)
    )
    data, _ = to_byte_buffers(docs["ids"])
    ids = data.view(f"<u{len(data) // (end - start)}").astype("<u4")
    columns = {
        name: docs[name].take(doc_idx) for name in ("doc_id", "source", "doc_tokens")
    } | {
        "start": chunk_starts - doc_starts[doc_idx],
        "length": np.diff(chunk_starts, append=end),
        "sequence_id": sequence_ids[round_idx],
        "offset": offsets[round_idx] + chunk_starts - round_starts[round_idx],
        "ids": from_byte_buffers(ids, np.append(chunk_starts, end) - start),
    }
    return pa.record_batch(columns)
