"""Datasets for the dashboard charts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_if,
    floor,
    grouping_id,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pisolake.operators.listings import (
    add_price_per_m2,
    filter_towns,
    is_priced,
    add_month_label,
)
from pisolake.operators.scoring import add_town_keys
from pisolake.scaling.ordering import add_global_row_number
from pisolake.sources.scratch import write_scratch_table

# Towns available in the dashboard.
DASHBOARD_TOWNS = ("Mataró", "Granollers", "Cabrera de Mar")
HISTOGRAM_BINS = 30


def add_series_position(listings: DataFrame) -> DataFrame:
    """Add `series_pos`, a 0-based row number ordered by each listing's last crawl time."""
    return add_global_row_number(
        listings, [asc_nulls_last("fecha_crawl"), "p_id"], "series_pos"
    )


def build_price_per_m2_series(
    listings: DataFrame, towns: Iterable[str] = DASHBOARD_TOWNS
) -> DataFrame:
    """Return one point per listing in `towns`. Positions span all towns, so they have gaps."""
    numbered = add_series_position(
        listings.select("p_id", "fecha_crawl", "poblacion", "precio", "metros")
    )
    points = add_month_label(add_price_per_m2(filter_towns(numbered, towns)))
    return points.select("p_id", "poblacion", "series_pos", "month_label", "precio_m2")


def sum_prices_by_town(listings: DataFrame) -> DataFrame:
    """Sum asking prices by unnormalized town name, giving the height of each stacked bar."""
    return listings.groupBy("poblacion").agg(
        count("*").alias("listings"),
        count("precio").alias("priced"),
        F.sum("precio").alias("total_price"),
    )


def compute_histogram(
    df: DataFrame, column: str, keys: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows in equal-width bins between each group's minimum and maximum value.

    Rows with a null value or key are excluded, and empty bins are omitted.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    value = col(column)
    min_value = col("axis.low")
    value_range = col("axis.width")
    values = df.select(*keys, column).filter(value.isNotNull())
    range_aggs = (
        F.min(value).alias("low"),
        (F.max(value) - F.min(value)).alias("width"),
    )
    group_ranges = values.groupBy(*keys).agg(struct(*keys, *range_aggs).alias("axis"))
    bin_index = zeroifnull(floor(try_divide((value - min_value) * bins, value_range)))
    # Grouping by `axis` instead of the join keys lets Spark split skewed join partitions.
    return (
        values.join(write_scratch_table(group_ranges), list(keys))
        .groupBy("axis", least(bin_index + 1, lit(bins)).cast("int").alias("bin"))
        .agg(count("*").alias("listings"))
        .select(
            *(f"axis.{key}" for key in keys),
            "bin",
            (min_value + value_range * (col("bin") - 1) / bins).alias("bin_from"),
            (min_value + value_range * col("bin") / bins).alias("bin_to"),
            "listings",
        )
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value of a column, with each value's share of the non-null rows."""
    total = df.agg(count(column)).scalar()
    counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("listings"))
    )
    return counts.withColumn("share", col("listings") / total)


def build_market_rollup(listings: DataFrame) -> DataFrame:
    """Roll up inventory and prices by town, month and rooms; `depth` counts the grouping columns."""
    dimensions = ["town_key", "month_label", "habitaciones"]
    # Pre-aggregate at the finest grain so the rollup doesn't expand each listing into four rows.
    pre_aggregated = (
        add_month_label(add_town_keys(listings))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("all_homes"),
            count_if(is_priced()).alias("priced_homes"),
            F.sum(when(is_priced(), col("precio"))).alias("euros"),
            F.sum(when(is_priced(), col("metros"))).alias("area"),
        )
    )
    rollup = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("all_homes").alias("listings"),
        F.sum("priced_homes").alias("priced"),
        try_divide(F.sum("euros"), F.sum("priced_homes")).alias("mean_price"),
        try_divide(F.sum("euros"), F.sum("area")).alias("price_m2"),
    )
    return rollup.select(
        "depth", *dimensions, "listings", "priced", "mean_price", "price_m2"
    )
