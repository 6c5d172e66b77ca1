"""Exact Jaccard similarity self-join using grouped prefix filtering (Bouros et al., 2012).

1. Deduplicate the texts and convert each to a shingle set with a prefix; see `shingle_sets`.
2. Group sets by prefix and size, since every filter gives the same result within such a group.
3. Keep the group pairs whose prefixes share a shingle early enough to reach the required overlap.
4. Verify the members of each candidate pair by computing their exact overlap.

Group pairs are never shuffled. Each group is assigned to the cluster (the `circle` column) of its
best candidate group, and each cluster is split into tiles of bounded size. Clusters are paired
using the loosest bounds of their groups, and a task runs steps 3 and 4 on a pair of tiles. When
only connected components are needed, members that match their cluster's leader are not compared
with each other, so a text with a million near duplicates costs only a million comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    arrow_udf,
    bool_and,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pisolake.llm.batches import lengths_to_offsets, concat_ranges
from pisolake.llm.corpus import skew_safe_join, salted_left_join, text_or_empty
from pisolake.llm.shingle_sets import (
    materialize_text_blocks,
    build_shingle_sets,
    unpack,
)
from pisolake.scaling.graphs import connected_components
from pisolake.scaling.heavy_keys import is_heavy_key, salted_lookup
from pisolake.sources.scratch import write_scratch_table

# Fixed overhead in bytes per member, which bounds a tile's row count as well as its size.
_MEMBER_BYTES = 2048
# Clusters that share a shingle are paired in buckets of about this size.
_CLUSTERS_PER_BUCKET = 256
_EDGES_SCHEMA = "src bigint, dst bigint, overlap bigint, union_size bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts match if their Jaccard similarity is at least `min_percent`.

    Each shingle has `shingle_words` words. Words are split on ASCII whitespace, and only A to Z
    are lower-cased. `tile_bytes` bounds memory use and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    tile_bytes: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be from 1 to 100."
            )


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with its connected component in the similarity graph.

    Returns `doc_id`, `n_shingles` and `component_id`, the minimum id in the component, with one row
    per input row and none for empty input. Other columns are ignored. Texts are never truncated,
    and the `min_percent` threshold is inclusive. A text shorter than one shingle is treated as a
    single shingle. Null, empty and blank texts never match. Ids may be duplicated or null, and
    `component_id` is null only if every id in the component is null.
    """
    texts, shingle_sets = _build_texts_and_shingle_sets(docs, config)
    components = connected_components(
        _find_similarity_edges(shingle_sets, config, every_link=False)
    )
    labelled = write_scratch_table(
        texts.select("node", "digest", "first_id")
        .join(shingle_sets.select("node", "size").hint("merge"), "node")
        .join(components.hint("merge"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("least_id"))
    component_lookup = skew_safe_join(labelled, min_ids, ["component"]).select(
        "digest", "size", "least_id"
    )
    component_id = when(col("size") > 0, col("least_id")).otherwise(col("doc_id"))
    return skew_safe_join(
        _hash_documents(docs).drop("text"), component_lookup, ["digest"]
    ).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts, with its `overlap` and `union_size`.

    Each text is identified by the minimum id among its exact duplicates, and `doc_id` is the
    smaller id of the pair, nulls first. Edge cases are handled as in `find_similarity_components`.
    Prefer that function where possible, since n near duplicates produce O(n^2) pairs.
    """
    texts, shingle_sets = _build_texts_and_shingle_sets(docs, config)
    edges = _find_similarity_edges(shingle_sets, config, every_link=True)
    id_lookup = texts.select("node", "first_id")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            id_lookup.toDF(endpoint, f"{endpoint}_id").hint("merge"), endpoint
        )
    ids = sort_array(array("src_id", "dst_id"))
    return edges.select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), "overlap", "union_size"
    )


def _hash_documents(docs: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary")
    digest = unhex(sha2(text, 256)).substr(1, 16)
    return docs.select(
        col("doc_id").cast("bigint"), digest.alias("digest"), text.alias("text")
    )


def _build_texts_and_shingle_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    by_digest = _hash_documents(docs).groupBy("digest")
    texts = materialize_text_blocks(
        by_digest.agg(F.min("doc_id").alias("first_id"), first("text").alias("text"))
    )
    return texts, build_shingle_sets(texts, config.shingle_words, config.min_percent)


def _find_similarity_edges(
    shingle_sets: DataFrame, config: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return all verified edges if `every_link`, otherwise enough to preserve the components."""
    members = _assign_clusters(
        shingle_sets.filter(F.size("prefix") > 0), config, every_link
    )
    cluster_id = col("circle")
    member_bytes = length("shared") + _MEMBER_BYTES
    tile_counts = members.groupBy(cluster_id).agg(
        ceil(F.sum(member_bytes) / config.tile_bytes).alias("tiles")
    )
    members = salted_left_join(members, tile_counts, "circle", "node")
    member_struct = struct(
        "node", "group", "size", "prefix", "reaches", "shared", "settled"
    )
    tiles = write_scratch_table(
        members.groupBy(cluster_id, pmod(xxhash64("node"), "tiles").alias("tile")).agg(
            collect_list(member_struct).alias("members")
        )
    )

    pairs = _find_candidate_cluster_pairs(members)
    for side in ("left", "right"):
        tile_ids = sequence(lit(0), col(f"{side}_tiles") - 1)
        pairs = pairs.withColumn(f"{side}_tile", explode(tile_ids))
    # Join the larger cluster last, so its tiles are shuffled once however many pairs they are in.
    for side in ("left", "right"):
        join_keys = [f"{side}_circle", f"{side}_tile"]
        pairs = pairs.join(tiles.toDF(*join_keys, side).hint("merge"), join_keys)
    compare = partial(
        _compare_tiles, min_percent=config.min_percent, every_link=every_link
    )
    edges = (
        pairs.filter("left_circle != right_circle OR left_tile <= right_tile")
        .select("left", "right")
        .mapInArrow(compare, _EDGES_SCHEMA)
    )
    return edges.union(
        members.filter("settled").select("node", "leader", "overlap", "union_size")
    )


def _assign_clusters(
    shingle_sets: DataFrame, config: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Assign each shingle set a `group`, a `leader` and a cluster id (`circle`).

    Unless `every_link` is set, sets that match their leader are marked `settled` and placed in a
    separate cluster.
    """
    min_percent = config.min_percent
    size = col("size")

    def max_match_size(_: Column, position: Column) -> Column:
        """Return the largest set size this set can match if they share no earlier shingle."""
        remaining = (length("shared") / 8).cast("bigint") - position
        return (
            call_function("div", remaining * (100 + min_percent), lit(min_percent))
            - size
        )

    group_key = sha2(array_prepend("prefix", size).cast("string"), 256).substr(1, 32)
    shingle_sets = write_scratch_table(shingle_sets.withColumn("identity", group_key))
    shingle_sets = shingle_sets.withColumn(
        "reaches", transform("prefix", max_match_size)
    )
    group_aggs = (first(name).alias(name) for name in ("size", "prefix", "reaches"))
    groups = write_scratch_table(
        shingle_sets.groupBy("identity").agg(F.min("node").alias("group"), *group_aggs)
    )

    postings = _build_postings(groups, "identity", "group")
    leader_priority = struct(
        (col("reach") / size).alias("slack"), "group", "size", "reach"
    )
    leaders = postings.groupBy("shingle").agg(F.max(leader_priority).alias("best"))
    is_candidate = (size <= col("best.reach")) & (col("best.size") <= col("reach"))
    group_leaders = (
        skew_safe_join(postings, leaders, ["shingle"])
        .groupBy("identity", "group")
        .agg(
            coalesce(F.max(when(is_candidate, col("best")))["group"], "group").alias(
                "leader"
            )
        )
    )

    members = salted_left_join(shingle_sets, group_leaders, "identity", "node")
    leader_sets = shingle_sets.select("node", "size", "shared").toDF(
        "leader", "its_size", "its_shared"
    )
    overlap = col("overlap")
    union_size = size + col("its_size") - col("overlap")
    linked_to_leader = (overlap * 100 >= union_size * min_percent) & lit(not every_link)
    return write_scratch_table(
        salted_lookup(
            members, leader_sets, "leader", is_heavy_key(members, "leader"), "node"
        )
        .withColumn(
            "overlap", arrow_udf(_intersection_sizes, "bigint")("shared", "its_shared")
        )
        .withColumns({"union_size": union_size, "settled": linked_to_leader})
        .withColumn("circle", col("leader") * 2 + col("settled").cast("int"))
        .drop("identity", "its_size", "its_shared")
    )


def _build_postings(shingle_sets: DataFrame, *extra_columns: str) -> DataFrame:
    entries = inline(arrays_zip("prefix", "reaches")).alias("shingle", "reach")
    return shingle_sets.select(*extra_columns, "size", entries)


def _find_candidate_cluster_pairs(members: DataFrame) -> DataFrame:
    """Return cluster pairs that may contain candidate groups, with fewer tiles on the left."""
    bounds = write_scratch_table(
        _build_postings(members, "circle", "tiles", "settled")
        .groupBy("shingle", "tiles", "circle", "settled")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    candidate_shingles = (
        bounds.groupBy("shingle")
        .agg(count("*").alias("circles"), bool_and("settled").alias("all_settled"))
        .filter("circles > 1 OR NOT all_settled")
        .select("shingle", ceil(col("circles") / _CLUSTERS_PER_BUCKET).alias("shares"))
    )
    bounds = skew_safe_join(bounds, candidate_shingles, ["shingle"])
    entry = struct("tiles", "circle", "settled", "size", "reach")
    hash_bucket = pmod(xxhash64("circle"), "shares").alias("share")
    all_buckets = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    # For the smaller set of a pair, the maximum match size (`reach`) must be at least its own size.
    smaller = bounds.filter("reach >= size").select(
        "shingle", all_buckets, entry.alias("a")
    )
    larger = bounds.select("shingle", hash_bucket, entry.alias("b"))
    return (
        smaller.join(larger.hint("merge"), ["shingle", "share"])
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .filter("a.circle != b.circle OR NOT a.settled")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .select("a.circle", "a.tiles", "b.circle", "b.tiles")
        .toDF("left_circle", "left_tiles", "right_circle", "right_tiles")
        .distinct()
    )


class _Tile:
    """The members of one tile, with an inverted index of their group prefixes sorted by shingle."""

    def __init__(self, members: pa.StructArray):
        self.nodes, groups, self.sizes = (
            members.field(name).to_numpy() for name in ("node", "group", "size")
        )
        self.settled = members.field("settled")[0].as_py()
        self.shared, self.offsets = unpack(members.field("shared"))
        _, first_indices, self.groups = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.group_sizes = self.sizes[first_indices]
        prefixes, max_sizes = (
            members.field(name).take(first_indices) for name in ("prefix", "reaches")
        )
        group_indices = np.repeat(
            np.arange(len(first_indices)), prefixes.value_lengths()
        )
        postings = np.stack([prefixes.flatten(), group_indices, max_sizes.flatten()])
        self.shingles, self._owners, self._reaches = postings[
            :, np.argsort(postings[0])
        ]

    def holders(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the groups whose prefix contains each shingle, with their maximum match sizes."""
        starts, ends = (
            np.searchsorted(self.shingles, shingles, side) for side in ("left", "right")
        )
        for span in map(slice, starts, ends):
            yield self._owners[span], self._reaches[span]


def _filter_groups(left: _Tile, right: _Tile) -> np.ndarray:
    """Return a mask of the group pairs that pass the prefix, length and positional filters."""
    mask = np.zeros((len(left.group_sizes), len(right.group_sizes)), bool)
    common = np.intersect1d(left.shingles, right.shingles)
    postings = zip(left.holders(common), right.holders(common), strict=True)
    for (left_groups, left_max_sizes), (right_groups, right_max_sizes) in postings:
        within_left_bound = right.group_sizes[right_groups] <= left_max_sizes[:, None]
        mask[np.ix_(left_groups, right_groups)] |= within_left_bound & (
            left.group_sizes[left_groups, None] <= right_max_sizes
        )
    return mask


def _verify_members(
    left: _Tile, right: _Tile, min_percent: int, every_link: bool
) -> Iterator[np.ndarray]:
    """Expand candidate group pairs to members, and yield the verified edges per left member."""
    candidates = _filter_groups(left, right)[np.ix_(left.groups, right.groups)]
    # Members with the same label are known to be connected.
    labels = np.concatenate(
        [np.where(tile.settled, tile.nodes[0], tile.nodes) for tile in (left, right)]
    )
    right_labels = labels[len(left.nodes) :]
    if left.nodes.min() == right.nodes.min():
        candidates &= left.nodes[:, None] < right.nodes
    vocabulary, codes = np.unique(
        np.append(left.shared, right.shared), return_inverse=True
    )
    right_codes = codes[len(left.shared) :]
    right_lengths = np.diff(right.offsets)

    for left_index in np.flatnonzero(candidates.any(axis=1)):
        right_indices = np.flatnonzero(
            candidates[left_index] & (right_labels != labels[left_index])
        )
        if not len(right_indices):
            continue
        in_left = np.zeros(len(vocabulary), bool)
        in_left[codes[left.offsets[left_index] : left.offsets[left_index + 1]]] = True
        hits = in_left[
            right_codes[
                concat_ranges(
                    right.offsets[right_indices], right_lengths[right_indices]
                )
            ]
        ]
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(right_lengths[right_indices])[:-1], dtype=np.int64
        )
        union_sizes = left.sizes[left_index] + right.sizes[right_indices] - overlaps
        matches = np.flatnonzero(100 * overlaps >= min_percent * union_sizes)
        if not every_link:
            merged_labels, first_indices = np.unique(
                right_labels[right_indices[matches]], return_index=True
            )
            labels[np.isin(labels, merged_labels)], matches = (
                labels[left_index],
                matches[first_indices],
            )
        sources = np.full(len(right_indices), left.nodes[left_index])
        yield np.stack([sources, right.nodes[right_indices], overlaps, union_sizes])[
            :, matches
        ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int, every_link: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"], strict=True):
            left, right = (_Tile(members.values) for members in pair)
            if edges := list(_verify_members(left, right, min_percent, every_link)):
                columns = list(np.hstack(edges))
                yield pa.record_batch(columns, ["src", "dst", "overlap", "union_size"])


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    sides = (
        np.split(shingles, offsets[1:-1])
        for shingles, offsets in map(unpack, (left, right))
    )
    intersections = (
        np.intersect1d(*pair, assume_unique=True) for pair in zip(*sides, strict=True)
    )
    return pa.array(map(len, intersections), pa.int64())
