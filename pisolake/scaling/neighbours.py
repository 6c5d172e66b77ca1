"""Three-dimensional k-nearest-neighbour search within groups of any size.

A group's points are sorted along a Z-order curve and split into tiles of bounded size. Each point's
own tile is searched first, and the distance to the k-th neighbour becomes its search radius. Every
other tile whose bounding box is within that radius is then searched, so the result is exact
regardless of group size.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)

from pisolake.scaling.ordering import add_global_row_number
from pisolake.sources.scratch import write_scratch_table

# Pickle the search functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_SIZE = 8192

_AXES = ("x", "y", "z")
# The Z-order curve covers this range on each axis in 2**21 steps. Points outside it are clamped.
_CURVE_RANGE = (-8.0, 24.0)
_CURVE_STEPS = 2**21
# Shifts and masks that insert two zero bits after each of an integer's 21 bits.
_BIT_INTERLEAVE_STEPS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)
_QUERY_BATCH_SIZE = 64
# A group's tile bounding boxes form a hierarchy, with 2**4 child boxes per parent.
_NESTING_BITS = 4
_NEIGHBOUR_SCHEMA = "group string, id bigint, neighbour bigint, distance double"


def find_nearest_neighbours(
    points: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the `k` nearest neighbours of each point (`group`, `id`, `x`, `y`, `z`) in its group.

    Returns `group`, `id`, `rank`, `neighbour` and the Euclidean `distance`. A point has fewer than
    `k` rows only if its group has fewer than `k` other points. Groups are strings and ids are
    unique bigints.
    """
    if not 0 < k < tile_size // 2:
        raise ValueError("k must be positive and less than half the tile size.")
    sort_cols = ["group", "curve", *_AXES, "id"]
    numbered_df = add_global_row_number(_add_z_order(points), sort_cols, "position")
    group_stats_df = write_scratch_table(
        numbered_df.groupBy("group").agg(
            F.min("position").alias("first"), count("*").alias("size")
        )
    )
    # Split each group into equal-sized tiles so that no tile has too few points.
    group_start = col("first")
    group_size = col("size")
    tile_id = floor(
        (col("position") - group_start) * ceil(group_size / tile_size) / group_size
    )
    tiled_df = numbered_df.join(group_stats_df, "group").select(
        "group", tile_id.alias("tile"), "position", "id", *_AXES
    )
    pairs_df = tiled_df.groupBy("group", "tile").applyInArrow(
        lambda tile: _search_tile(tile, k), _NEIGHBOUR_SCHEMA
    )

    max_tile_id = (
        (group_stats_df.agg(F.max(group_size)).first()[0] or 1) - 1
    ) // tile_size
    if max_tile_id:
        pairs_df = write_scratch_table(pairs_df)
        radii_df = pairs_df.groupBy("id").agg(F.max("distance").alias("reach"))
        queries_df = _find_candidate_tiles(tiled_df, radii_df, max_tile_id)
        pairs_df = pairs_df.union(
            _search_candidate_tiles(tiled_df, queries_df, k, tile_size)
        )
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    ranked_df = pairs_df.select(
        "group", "id", rank.alias("rank"), "neighbour", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


def _find_candidate_tiles(
    tiled_df: DataFrame, radii_df: DataFrame, max_tile_id: int
) -> DataFrame:
    """Traverse the box hierarchy to pair each point with every other `tile` in its search radius."""
    bounds = {
        f"{axis}_{agg_fn.__name__}": (axis, agg_fn)
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    }
    boxes_df = write_scratch_table(
        tiled_df.groupBy("group", "tile").agg(
            *(agg_fn(axis).alias(name) for name, (axis, agg_fn) in bounds.items())
        )
    )
    axis_distances = (
        expr(f"greatest({axis}_min - {axis}, {axis} - {axis}_max, 0)") for axis in _AXES
    )
    within_radius = sqrt(sum(dist * dist for dist in axis_distances)) < col("reach")

    queries_df = tiled_df.join(radii_df, "id").withColumn("box", lit(0))
    for shift in reversed(range(0, max_tile_id.bit_length(), _NESTING_BITS)):
        level_df = boxes_df.groupBy(
            "group",
            shiftright("tile", shift + _NESTING_BITS).alias("box"),
            shiftright("tile", shift).alias("inner"),
        ).agg(*(agg_fn(name).alias(name) for name, (_, agg_fn) in bounds.items()))
        matched_df = queries_df.join(
            write_scratch_table(level_df), ["group", "box"]
        ).filter(within_radius)
        queries_df = matched_df.withColumn("box", col("inner")).select(
            queries_df.columns
        )
    cross_tile_df = queries_df.filter(col("box") != col("tile")).withColumn(
        "tile", col("box")
    )
    return write_scratch_table(cross_tile_df.select(*tiled_df.columns, "reach"))


def _search_candidate_tiles(
    tiled_df: DataFrame, queries_df: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Search candidate tiles, salting hot tiles to cap each task at about `tile_size` queries."""
    tile_keys = ["group", "tile"]
    salt_counts_df = write_scratch_table(
        queries_df.groupBy(tile_keys).agg(ceil(count("*") / tile_size).alias("copies"))
    )
    all_salts = explode(sequence(lit(0), col("copies") - 1))
    replicated_df = tiled_df.join(salt_counts_df, tile_keys).withColumn(
        "copy", all_salts
    )
    salted_df = queries_df.join(salt_counts_df, tile_keys).withColumn(
        "copy", pmod(xxhash64("id"), "copies")
    )
    grouped = salted_df.unionByName(replicated_df, allowMissingColumns=True).groupBy(
        *tile_keys, "copy"
    )
    return grouped.applyInArrow(
        lambda table: _search_cross_tile_queries(table, k), _NEIGHBOUR_SCHEMA
    )


def _add_z_order(points: DataFrame) -> DataFrame:
    low, high = _CURVE_RANGE
    cell_cols = [f"cell_{axis}" for axis in _AXES]

    def quantize_axis(axis: str) -> Column:
        cell_index = floor((col(axis) - low) * (_CURVE_STEPS / (high - low)))
        return greatest(least(cell_index, lit(_CURVE_STEPS - 1)), lit(0))

    points = points.withColumns(
        dict(zip(cell_cols, map(quantize_axis, _AXES), strict=True))
    )
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        points = points.withColumns(
            {name: expr(f"({name} | {name} << {shift}) & {mask}") for name in cell_cols}
        )
    return points.withColumn("curve", expr("cell_x | cell_y << 1 | cell_z << 2")).drop(
        *cell_cols
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Search within a tile, using the neighbours in each Z-order batch to bound the search box."""
    tile = tile.sort_by("position")
    points = _stack_coordinates(tile)
    all_indices = np.arange(len(tile))
    results = []
    for batch in np.array_split(
        all_indices, max(1, len(tile) // max(_QUERY_BATCH_SIZE, k + 1))
    ):
        _, _, distances = _find_k_nearest(points, batch, batch, k)
        radii = distances.reshape(len(batch), -1).max(axis=1, initial=0)
        results.append(
            _find_k_nearest(
                points,
                batch,
                _filter_by_bounding_box(points, batch, radii, all_indices),
                k,
            )
        )
    return _build_neighbour_pairs(tile, results)


def _search_cross_tile_queries(table: pa.Table, k: int) -> pa.Table:
    table = table.sort_by("position")
    points = _stack_coordinates(table)
    radii = table["reach"].to_numpy()
    candidates = np.flatnonzero(np.isnan(radii))
    queries = np.flatnonzero(~np.isnan(radii))
    results = []
    for batch in np.array_split(queries, max(1, len(queries) // _QUERY_BATCH_SIZE)):
        nearest = _find_k_nearest(
            points,
            batch,
            _filter_by_bounding_box(points, batch, radii[batch], candidates),
            k,
        )
        within_radius = nearest[2] < radii[nearest[0]]
        results.append([column[within_radius] for column in nearest])
    return _build_neighbour_pairs(table, results)


def _stack_coordinates(table: pa.Table) -> np.ndarray:
    return np.stack([table[axis].to_numpy() for axis in _AXES])


def _filter_by_bounding_box(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the candidates inside the bounding box that covers every query's search radius."""
    low = (points[:, queries] - radii).min(axis=1, keepdims=True, initial=np.inf) - 1e-9
    high = (points[:, queries] + radii).max(
        axis=1, keepdims=True, initial=-np.inf
    ) + 1e-9
    return candidates[((points >= low) & (points <= high)).all(axis=0)[candidates]]


def _find_k_nearest(
    points: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, neighbour, distance) arrays for the k nearest candidates, excluding self."""
    sq_distances = sum((axis[queries, None] - axis[candidates]) ** 2 for axis in points)
    sq_distances[queries[:, None] == candidates] = np.inf
    top_k = (
        np.argpartition(sq_distances, k, axis=1)[:, :k]
        if len(candidates) > k
        else sq_distances.argsort()
    )
    rows, columns = np.nonzero(np.take_along_axis(sq_distances, top_k, axis=1) < np.inf)
    nearest = top_k[rows, columns]
    return queries[rows], candidates[nearest], np.sqrt(sq_distances[rows, nearest])


def _build_neighbour_pairs(table: pa.Table, results: list) -> pa.Table:
    queries, neighbours, distances = map(np.concatenate, zip(*results, strict=True))
    pairs = table.select(["group", "id"]).take(queries)
    pairs = pairs.append_column("neighbour", table["id"].take(neighbours))
    return pairs.append_column("distance", pa.array(distances))
