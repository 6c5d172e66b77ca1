"""Near-duplicate document detection using SimHash fingerprints and tiled exact comparison.

Distinct fingerprints are grouped into tiles that each have a single popcount. Two tiles are compared
pairwise by Hamming distance (XOR and popcount), unless their popcounts already differ by more than
the radius. To avoid quadratic growth with corpus size, tiles are built within shards: fingerprints
within radius r agree on at least one of any r + 1 disjoint bit masks, so sharding by each mask in
turn misses no matching pair. Skewed shards are split again in the same way, using different masks.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pisolake.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    wrap_with_document_key,
    skew_safe_join,
    text_or_empty,
)
from pisolake.scaling.graphs import connected_components
from pisolake.sources.scratch import write_scratch_table

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_SIZE = 1024

_SEED = 42
_FINGERPRINT_BITS = 64
_TILES_PER_SHARD = 8
# A shard larger than _SKEW_THRESHOLD times the target size is split again, up to _MAX_SPLITS times.
_MAX_SPLITS = 4
_SKEW_THRESHOLD = 8
_SHINGLE_BATCH_SIZE = 2**15
_EDGE_BATCH_SIZE = 2**19

_CELL_KEY = ["shard", "ones"]


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle. A null text or one without words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(values, pa.int64())

    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `radius`.

    Returns one row per input row with `doc_id`, `fingerprint`, `component_id` (the group's minimum
    id) and `group_size` (its row count). Other columns are ignored, and empty input yields no rows.
    Null and empty texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows each get a result. A null `doc_id` is the minimum only if its group
    has no other id. `tile_size` bounds memory usage and does not affect the result.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, tile_size)
    return groups.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum `doc_id` is kept, with ties broken by a hash of the text. Among rows
    with the same id and text, the choice is arbitrary.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, TILE_SIZE)
    canonical_keys = write_scratch_table(
        groups.select("first.*").select(DOCUMENT_KEY).distinct()
    )
    distinct_docs = wrap_with_document_key(docs).dropDuplicates(DOCUMENT_KEY)
    return distinct_docs.join(canonical_keys, DOCUMENT_KEY, "semi").select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`src`, `dst`) between the distinct values of `fingerprint`.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"radius must be between 0 and {_FINGERPRINT_BITS - 1}.")
    sharded = assign_shards(fingerprints, radius, _TILES_PER_SHARD * tile_size)
    with_popcount = sharded.withColumn("ones", bit_count("fingerprint"))
    # Scale the tile count with the cell size, so tiles stay near `tile_size` even in skewed cells.
    tile_counts = write_scratch_table(
        with_popcount.groupBy(*_CELL_KEY).agg(
            ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiles = write_scratch_table(
        with_popcount.join(tile_counts, _CELL_KEY)
        .groupBy(*_CELL_KEY, pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    probe_tiles = (
        tiles.toDF("shard", "own_ones", "own_tile", "visitors")
        .withColumn("ones", explode(sequence("own_ones", col("own_ones") + radius)))
        .join(tile_counts, _CELL_KEY)
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter("ones > own_ones OR tile >= own_tile")
    )
    tile_pairs = probe_tiles.join(tiles, [*_CELL_KEY, "tile"]).select(
        "visitors", "members"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "src bigint, dst bigint"
    )


def assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Assign each `fingerprint` to a few shards, so that any two within `radius` share a shard."""
    pending = fingerprints.withColumns(
        {"shard": lit(0), "count": lit(fingerprints.count())}
    )
    finalized = []
    for split in range(_MAX_SPLITS + 1):
        n_buckets = ceil(col("count") / shard_size)
        masked = (
            col("fingerprint").bitwiseAND(mask)
            for mask in _random_bit_masks(radius + 1, split)
        )
        buckets = array(*(pmod(xxhash64(bits), n_buckets) for bits in masked))
        assigned = pending.select("fingerprint", "shard", posexplode(buckets)).select(
            "fingerprint", xxhash64("shard", "pos", "col").alias("shard")
        )
        shard_counts = assigned.groupBy("shard").count()
        skewed_shards = write_scratch_table(
            shard_counts.filter(col("count") > _SKEW_THRESHOLD * shard_size)
        )
        if split == _MAX_SPLITS or skewed_shards.isEmpty():
            break
        finalized.append(assigned.join(skewed_shards, "shard", "anti"))
        pending = write_scratch_table(assigned.join(skewed_shards, "shard"))
    return reduce(DataFrame.unionByName, finalized, assigned)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's `fingerprint`, its group's canonical document (`first`) and `group_size`."""
    fingerprint_col = simhash_fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = write_scratch_table(
        docs.select(*document_key_columns(), "doc_id", fingerprint_col)
    )
    distinct_fingerprints = write_scratch_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, radius, tile_size)
    )
    members = write_scratch_table(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    ).withColumn("component", coalesce("component", "fingerprint"))
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("group_size")
    )
    labels = skew_safe_join(
        members.select("fingerprint", "component"), groups, ["component"]
    )
    return doc_fingerprints.join(labels, "fingerprint")


def _random_bit_masks(count: int, seed: int) -> list[int]:
    """Randomly partition the bits into `count` evenly sized masks, as signed integers."""
    bits = random.Random(seed).sample(
        [*(1 << bit for bit in range(_FINGERPRINT_BITS - 1)), -(2**63)],
        _FINGERPRINT_BITS,
    )
    return [sum(bits[index::count]) for index in range(count)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges, buffer_size = [], 0
    for batch in batches:
        for pair in zip(batch["visitors"], batch["members"], strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            edges.append(
                np.stack([left[matches // len(right)], right[matches % len(right)]])
            )
            buffer_size += len(matches) + 1
            if buffer_size >= _EDGE_BATCH_SIZE:
                yield _reduce_to_star_edges(np.hstack(edges))
                edges, buffer_size = [], 0
    if edges:
        yield _reduce_to_star_edges(np.hstack(edges))


def _reduce_to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to the minimum node of its component."""
    nodes, endpoints = np.unique(edges.view(np.int64).ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )
