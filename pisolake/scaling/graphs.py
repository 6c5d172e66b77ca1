"""Distances and connected components in a number of iterations logarithmic in path length."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from pisolake.scaling.blocks import BLOCK_ROWS, search_blocks
from pisolake.sources.scratch import write_scratch_table

# Apply path doubling only while the hop count stays within this multiple of the edge count.
MAX_HOP_GROWTH = 4


def compute_hop_distances(
    sources: DataFrame, edges: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the shortest hop count from any source `node` along directed edges (`src`, `dst`).

    Returns `node` and `depth` for each reachable node. Components within one block are resolved in
    a single pass; only those that cross a block boundary are processed iteratively.
    """
    depths, sources, edges = search_blocks(sources, edges, block_rows)
    return (
        depths
        if sources.isEmpty()
        else depths.union(_compute_distances_by_doubling(sources, edges))
    )


def find_reachable_pairs(
    sources: DataFrame, edges: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Pair each `source` with itself and every `node` reachable from it along directed edges.

    As in `compute_hop_distances`, only components that span blocks are processed iteratively.
    """
    local_pairs, sources, edges = search_blocks(sources, edges, block_rows, apart=True)
    cross_block_pairs = (
        [] if sources.isEmpty() else _find_pairs_by_doubling(sources, edges)
    )
    return reduce(DataFrame.union, cross_block_pairs, local_pairs.drop("depth"))


def _find_pairs_by_doubling(
    sources: DataFrame, edges: DataFrame
) -> Iterator[DataFrame]:
    """Yield the reachable pairs of sources as they converge, excluding them from later iterations.

    Each iteration extends the pairs along edges and hops, then self-joins the hops through nodes
    with out-degree one. Along a chain, hops double in length and shrink in number until none
    remain, at which point they are reset to the original edges.
    """
    pairs = sources.select(col("node").alias("source"), "node")
    hops = edges
    while not pairs.isEmpty():
        next_pairs = pairs.join(edges.union(hops).toDF("node", "next"), "node").drop(
            "node"
        )
        extended = write_scratch_table(
            pairs.withColumn("is_new", lit(False))
            .union(next_pairs.withColumn("is_new", lit(True)))
            .groupBy("source", "node")
            .agg(bool_and("is_new").alias("is_new"))
        )
        active_sources = write_scratch_table(
            extended.filter("is_new").select("source").distinct()
        )
        yield extended.drop("is_new").join(active_sources, "source", "left_anti")
        pairs = extended.drop("is_new").join(active_sources, "source", "left_semi")
        out_degrees = hops.groupBy("src").agg(
            F.min("dst").alias("next"), count("*").alias("ways")
        )
        doubled_hops = hops.join(
            out_degrees.filter("ways = 1").withColumnRenamed("src", "dst"), "dst"
        )
        hops = write_scratch_table(doubled_hops.selectExpr("src", "next AS dst"))
        hops = edges if hops.isEmpty() else hops


def _compute_distances_by_doubling(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend known distances by equal-length hops, self-joining the hops to double their length.

    A chain of a million nodes takes twenty iterations. When many paths intersect and doubling
    would produce too many hops, the hop length stays unchanged.
    """
    # A known depth is stored as a path with a null `src`, so one join extends depths and hops.
    is_depth = isnull("src")
    initial_depths = sources.select(col("node").alias("dst"), lit(0).alias("length"))
    hops = edges.select("src", "dst", lit(1).alias("length"))
    paths = _materialize_shortest_paths(
        hops.unionByName(initial_depths, allowMissingColumns=True)
    )
    stats = _collect_path_stats(paths)
    frontier_depth = 0
    hop_length = 1
    max_hops = MAX_HOP_GROWTH * (stats.hops or 0)
    # All nodes up to the frontier depth are known, so an empty frontier means the search is done.
    while stats.deepest == frontier_depth:
        depths = paths.filter(is_depth)
        frontier_depth = frontier_depth + hop_length
        if stats.hop_pairs <= max_hops:
            paths = _materialize_shortest_paths(
                depths.union(_extend_paths(paths, paths))
            )
            hop_length = 2 * hop_length
        else:
            # Prune hops into visited nodes: they are redundant, and without them doubling may resume.
            hops = paths.join(depths, "dst", "left_anti")
            paths = _materialize_shortest_paths(
                depths.union(_extend_paths(depths, paths)).unionByName(hops)
            )
        stats = _collect_path_stats(paths)
    return paths.filter(is_depth).select(
        col("dst").alias("node"), col("length").alias("depth")
    )


def _extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
    joined = paths.toDF("src", "via", "first").join(
        hops.toDF("via", "dst", "second"), "via"
    )
    return joined.select("src", "dst", (col("first") + col("second")).alias("length"))


def _materialize_shortest_paths(paths: DataFrame) -> DataFrame:
    return write_scratch_table(
        paths.groupBy("src", "dst").agg(F.min("length").alias("length"))
    )


def _collect_path_stats(paths: DataFrame) -> Row:
    """Return the maximum depth (`deepest`), hop count (`hops`) and self-join size (`hop_pairs`)."""
    is_hop = isnotnull("src")
    is_dst = col("end") == 1
    return (
        paths.select("*", posexplode(array("src", "dst")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.max(when(~is_hop, col("length"))).alias("depth"),
            count_if(is_hop & is_dst).alias("arriving"),
            count_if(is_hop & ~is_dst).cast("double").alias("leaving"),
        )
        .agg(
            F.max("depth").alias("deepest"),
            F.sum("arriving").alias("hops"),
            F.sum(col("arriving") * col("leaving")).alias("hop_pairs"),
        )
        .first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected edges (`src`, `dst`), label each `node` with its `component`'s minimum node.

    The minimum nodes themselves are omitted. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), in which
    the number of edges never grows.
    """
    links = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("component")
    )
    links = write_scratch_table(links)
    while not _is_star_forest(links):
        links = write_scratch_table(_small_star(_large_star(links)))
    return links.distinct()


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "component")
    joined = links.join(min_neighbours, "component", "left")
    return joined.select("node", coalesce("least", "component").alias("component"))


def _small_star(links: DataFrame) -> DataFrame:
    """Relink each node and its smaller neighbours to the minimum among them."""
    is_min_neighbour = col("component") == col("least")
    node_to_relink = when(is_min_neighbour, col("node")).otherwise(col("component"))
    joined = links.join(_find_min_neighbours(links), "node")
    return joined.select(
        node_to_relink.alias("node"), col("least").alias("component")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has one label, treating nodes used as labels as self-labelled."""
    labels = links.select(
        explode(array("node", "component")).alias("node"), "component"
    )
    conflict_flags = labels.groupBy("node").agg(
        (F.min("component") < F.max("component")).alias("torn")
    )
    return conflict_flags.filter("torn").isEmpty()
