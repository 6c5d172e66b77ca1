"""Compare each home's price per square metre with other homes in the same town."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pisolake.functions.adverts import DEFAULT_STATUS
from pisolake.operators.listings import priced_homes, stored_status
from pisolake.scaling.ordering import add_running_aggregates
from pisolake.scaling.quantiles import compute_medians, compute_order_statistics
from pisolake.sources.scratch import write_scratch_table

MIN_HOMES_FOR_QUARTILES = 8
OUTLIER_FENCE = 1.5

# Use decimals when subtracting running totals: with doubles, one extreme price would cause
# catastrophic cancellation.
_DECIMAL_TYPE = "decimal(38, 16)"
_AREAS_PER_SLICE = 4096


def value_by_comparables(listings: DataFrame) -> DataFrame:
    """Value each home from all others with the same town and room count and an area within 10%.

    Homes are aggregated per distinct area. The sum over an area range is then the difference of two
    running totals, which avoids a pairwise self-join.
    """
    keys = ["town_key", "habitaciones"]
    homes = priced_homes(listings).filter(isnotnull("habitaciones"))
    area = col("metros").cast("bigint")
    side = col("side")
    area_totals = homes.groupBy(*keys, "metros").agg(
        count("*").alias("homes"), F.sum("precio").alias("euros")
    )
    # Explode each area into three points: lower bound (-1), the area itself (0), upper bound (1).
    range_points = area_totals.withColumn("side", explode(lit([-1, 0, 1]))).withColumn(
        "position", area + side * floor(area / 10)
    )
    same_area_sum = when(side == 0, (col("euros") / area).cast(_DECIMAL_TYPE))
    running_totals = add_running_aggregates(
        range_points,
        keys,
        ["position", "side"],
        floor(col("position") / _AREAS_PER_SLICE),
        before={
            "homes_below": (F.sum, when(side == 0, col("homes"))),
            "total_below": (F.sum, same_area_sum),
        },
    )
    prefix_sum = col("total_below")
    range_totals = running_totals.groupBy(*keys, "metros", "euros").agg(
        (F.sum(side * col("homes_below")) - 1).alias("comparables"),
        F.sum(
            when(side > 0, prefix_sum)
            .when(side < 0, -prefix_sum)
            .otherwise(-same_area_sum)
        )
        .cast("double")
        .alias("other_sizes"),
    )
    same_area_sum_excl_self = (col("euros") - col("precio")) / area
    mean = try_divide(col("other_sizes") + same_area_sum_excl_self, "comparables")
    return (
        homes.join(range_totals, [*keys, "metros"])
        .select(
            "p_id",
            "town_key",
            "comparables",
            mean.alias("comparable_m2"),
            "metros",
            "precio",
        )
        .withColumn("estimated_value", col("comparable_m2") * area)
        .withColumn("price_ratio", try_divide("precio", "estimated_value"))
        .drop("metros", "precio")
    )


def find_price_outliers(listings: DataFrame) -> DataFrame:
    """Find homes whose price per square metre is outside Tukey's fences for their town."""
    homes = priced_homes(listings).select("p_id", "town_key", "precio_m2")
    value, q1, q3 = map(col, ("precio_m2", "q1", "q3"))
    ranks = {"q1": lambda size: ceil(size / 4), "q3": lambda size: ceil(size * 3 / 4)}
    town_stats = compute_order_statistics(homes, ["town_key"], value, ranks)
    quartiles = write_scratch_table(
        town_stats.filter(col("size") >= MIN_HOMES_FOR_QUARTILES)
    )
    iqr_margin = (q3 - q1) * OUTLIER_FENCE
    side = when(value < q1 - iqr_margin, "low").when(value > q3 + iqr_margin, "high")
    outliers = homes.join(quartiles, "town_key").filter(side.isNotNull())
    return outliers.select(*homes.columns, q1, q3, side.alias("side"))


def compute_status_discounts(listings: DataFrame) -> DataFrame:
    """Compare each status's median price per square metre with the town's unencumbered homes."""
    keys = ["town_key", "estatus"]
    homes = priced_homes(listings).withColumn("estatus", stored_status())
    is_baseline = col("estatus") == DEFAULT_STATUS
    town_window = Window.partitionBy("town_key")
    baseline = F.max(when(is_baseline, struct("listings", "median_m2"))).over(
        town_window
    )
    return (
        compute_medians(homes, keys, col("precio_m2"))
        .withColumnsRenamed({"size": "listings", "median": "median_m2"})
        .withColumn("free", baseline)
        .filter(~is_baseline)
        .withColumns(
            {
                "free_listings": zeroifnull("free.listings"),
                "free_median_m2": col("free.median_m2"),
                "price_ratio": try_divide("median_m2", "free.median_m2"),
            }
        )
        .drop("free")
    )
