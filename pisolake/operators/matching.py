"""Fuzzy matching for duplicate adverts, similar homes and misspelled town names."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    log,
    min_by,
    overlay,
    sequence,
    struct,
)

from pisolake.operators.listings import priced_homes
from pisolake.operators.scoring import add_town_keys
from pisolake.scaling.graphs import connected_components
from pisolake.scaling.neighbours import find_nearest_neighbours
from pisolake.sources.scratch import checkpoint

# Duplicate adverts match on these columns, differ in area by at most 2 square metres, and differ in
# price by at most 1/20 of the lower price.
ADDRESS_COLUMNS = ("town_key", "nombre", "planta", "habitaciones")
AREA_TOLERANCE = 2
PRICE_TOLERANCE_PARTS = 20
MAX_EDIT_DISTANCE = 2

# A price band is slightly narrower than the tolerance, so a match is at most two bands away.
_BAND_WIDTH = 0.99 * math.log1p(1 / PRICE_TOLERANCE_PARTS)
_BAND_RADIUS = 2
# Neighbouring cells are joined within square blocks of this many area values and price bands.
_BLOCK_SIDE = 16


def find_duplicate_groups(listings: DataFrame) -> DataFrame:
    """Group transitively matching adverts, using each group's smallest `p_id` as its id.

    Adverts with the same address, area and price band all match each other, so each such cell is
    reduced to a single node before any shuffle. A cell has a fixed number of neighbouring cells,
    which keeps the graph linear in size even if one address accounts for most of the table.
    """
    cell_cols = [*ADDRESS_COLUMNS, "metros", "band"]
    homes = (
        priced_homes(listings)
        .filter((col("nombre") != "") & isnotnull("planta") & isnotnull("habitaciones"))
        .withColumn("band", floor(log("precio") / _BAND_WIDTH))
    )
    cells = checkpoint(
        homes.groupBy(*cell_cols).agg(
            F.min("p_id").alias("node"),
            F.min("precio").cast("bigint").alias("lowest"),
            F.max("precio").cast("bigint").alias("highest"),
            count("*").alias("adverts"),
        )
    )
    labelled = cells.join(
        connected_components(_build_cell_edges(cells)), "node", "left"
    )
    grouped = labelled.select(
        *cell_cols, "adverts", coalesce("component", "node").alias("group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(F.sum("adverts").alias("group_size"))
    duplicate_cells = grouped.join(
        group_sizes.filter(col("group_size") > 1), "group_id"
    )
    return homes.join(duplicate_cells, cell_cols).select(
        "p_id", "group_id", "group_size"
    )


def _build_cell_edges(cells: DataFrame) -> DataFrame:
    """Build edges between cells that contain matching adverts.

    One side of the self-join assigns each cell to its own block. The other replicates it to every
    block within the match radius.
    """
    area = col("metros").cast("bigint")
    band = col("band")

    def explode_nearby_blocks(value: Column, radius: int) -> Column:
        first, last = (
            floor((value + offset) / _BLOCK_SIDE) for offset in (-radius, radius)
        )
        return explode(sequence(first, last))

    def assign_blocks(alias: str, area_radius: int, band_radius: int) -> DataFrame:
        cell_struct = struct("node", area.alias("area"), "lowest", "highest").alias(
            alias
        )
        return (
            cells.withColumn("area_block", explode_nearby_blocks(area, area_radius))
            .withColumn("band_block", explode_nearby_blocks(band, band_radius))
            .select(*ADDRESS_COLUMNS, "area_block", "band_block", cell_struct)
        )

    # Compare the two cells' closest prices. Ranges in the same band may overlap, which is a match.
    lower = least("a.highest", "b.highest")
    upper = greatest("a.lowest", "b.lowest")
    is_match = (
        (col("a.node") < col("b.node"))
        & (F.abs(col("a.area") - col("b.area")) <= AREA_TOLERANCE)
        & ((upper - lower) * PRICE_TOLERANCE_PARTS <= lower)
    )
    return (
        assign_blocks("a", 0, 0)
        .join(
            assign_blocks("b", AREA_TOLERANCE, _BAND_RADIUS),
            [*ADDRESS_COLUMNS, "area_block", "band_block"],
        )
        .filter(is_match)
        .select(col("a.node").alias("src"), col("b.node").alias("dst"))
    )


def find_similar_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each home, find `k` others in the same town with a similar price, area and room count.

    Prices and areas are compared as ratios; one room is weighted like a difference of about 28%.
    """
    points = (
        priced_homes(listings)
        .filter(isnotnull("habitaciones"))
        .select(
            col("town_key").alias("group"),
            col("p_id").alias("id"),
            log("precio").alias("x"),
            log("metros").alias("y"),
            (col("habitaciones") / 4).alias("z"),
        )
    )
    return find_nearest_neighbours(points, k).select(
        col("id").alias("p_id"),
        col("rank").alias("similar_rank"),
        col("group").alias("town_key"),
        col("neighbour").alias("similar_id"),
        "distance",
    )


def find_rent_rate_gaps(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Find town keys with no rent rate and suggest the closest key in `rates` as a correction.

    Two keys within two edits of each other become equal once at most two characters are deleted
    from each, so candidates are found with an equi-join on those deletion variants.
    """
    spelling_counts = (
        listings.filter(isnotnull("poblacion")).groupBy("poblacion").count()
    )
    unmatched = (
        add_town_keys(spelling_counts)
        .groupBy("town_key")
        .agg(
            F.sum("count").alias("listings"),
            min_by("poblacion", struct(-col("count"), "poblacion")).alias("spelling"),
        )
        .join(rates, "town_key", "left_anti")
    )
    unmatched = checkpoint(unmatched)
    rate_keys = rates.select(col("town_key").alias("suggested_key"))
    max_key_length = rate_keys.agg(F.max(length("suggested_key"))).scalar()
    candidates = unmatched.filter(
        length("town_key") <= max_key_length + MAX_EDIT_DISTANCE
    )
    suggestions = (
        _generate_deletion_variants(candidates, "town_key")
        .join(_generate_deletion_variants(rate_keys, "suggested_key"), "form")
        .withColumn("edits", levenshtein("town_key", "suggested_key"))
        .filter(col("edits") <= MAX_EDIT_DISTANCE)
        .groupBy("town_key")
        .agg(F.min(struct("edits", "suggested_key")).alias("best"))
    )
    with_suggestions = unmatched.join(suggestions, "town_key", "left")
    return with_suggestions.select(
        *unmatched.columns, "best.suggested_key", "best.edits"
    )


def _generate_deletion_variants(df: DataFrame, key_col: str) -> DataFrame:
    """Expand each key into every `form` produced by deleting up to `MAX_EDIT_DISTANCE` characters."""
    variants = df.select(key_col, col(key_col).alias("form"), lit(1).alias("at"))
    for _ in range(MAX_EDIT_DISTANCE):
        # Deletions are applied left to right, and deleting past the end is a no-op.
        positions = explode(sequence("at", length("form") + 1))
        variants = variants.withColumn("at", positions)
        variants = variants.withColumn("form", overlay("form", lit(""), "at", 1))
    return variants.drop("at")
