"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from pisolake.functions.dates import month_label
from pisolake.operators.calculator import filter_id_lookups
from pisolake.operators.cleansing import derive_listing_ids
from pisolake.operators.listings import priced_homes
from pisolake.scaling.rows import filter_without_pushdown

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# HyperLogLog with 2**13 registers has a standard error of about 1.2%.
_DISTINCT_PRECISION = 13
# A frequent-items sketch of this size has a count error below 0.03% of its input rows.
_TRACKED_LISTINGS = 10_000
_COUNT_ERROR = 0.0005
_SKETCH_SHARDS = 64


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of price per square metre in each town."""
    quantiles = percentile_approx("precio_m2", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))
    ]
    by_town = priced_homes(listings).groupBy("town_key")
    return by_town.agg(count("*").alias("listings"), *quantile_cols)


def estimate_distinct_listings(cards: DataFrame) -> DataFrame:
    """Estimate distinct listings per search and month, merging the HLL sketches for totals."""
    scopes = lit(["search_month", "search", "month", "all"])
    return (
        filter_without_pushdown(derive_listing_ids(cards), isnotnull("p_id"))
        .groupBy("municipio_id", month_label(col("fetched_at")).alias("month_label"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("p_id", _DISTINCT_PRECISION).alias("ids"),
        )
        .cube("municipio_id", "month_label")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("rows").alias("card_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("listings"),
        )
        .select("scope", "municipio_id", "month_label", "card_rows", "listings")
    )


def find_most_requested(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all listings with at least `min_share` of lookups; some just below may be included.

    Listings are sharded by id, so that no single task merges the sketches of the whole cluster.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError(
            f"The sketch can't tell shares of {2 * _COUNT_ERROR} or less from none."
        )
    threshold = min_share - _COUNT_ERROR
    top_k = call_function(
        "approx_top_k", col("p_id"), lit(int(2 / threshold)), lit(_TRACKED_LISTINGS)
    )
    return (
        filter_id_lookups(requests)
        .groupBy(pmod(xxhash64("p_id"), _SKETCH_SHARDS))
        .agg(top_k.alias("frequent"), count("*").alias("rows"))
        .agg(
            flatten(collect_list("frequent")).alias("frequent"),
            F.sum("rows").alias("total"),
        )
        .select(inline("frequent").alias("p_id", "lookups"), "total")
        .filter(col("lookups") >= col("total") * threshold)
    )
