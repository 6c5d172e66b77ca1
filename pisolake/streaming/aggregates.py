"""Aggregations used by the streaming jobs.

Structured Streaming doesn't support distinct counts, so they are computed in two steps. The stream
first builds bitmaps with one bit per card or request, which is idempotent under redelivery and
allows partial aggregation before the shuffle. The set bits are then recounted for the dates
affected by each batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    date_add,
    date_sub,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    to_date,
    when,
)

from pisolake.operators.calculator import filter_id_lookups
from pisolake.operators.cleansing import card_verdicts, get_valid_observations
from pisolake.operators.listings import (
    DEFAULT_CRITERIA,
    ScreeningCriteria,
    screen_listings,
)
from pisolake.operators.scoring import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    add_town_keys,
    score_homes,
)
from pisolake.scaling.probes import filter_by_keys
from pisolake.scaling.rows import get_earliest_records
from pisolake.sources.scratch import checkpoint
from pisolake.sources.tables import DEAL_ALERTS, OBSERVATION_ORDER

WINDOW_DAYS = 7


def find_first_deals(
    cards: DataFrame,
    rent_rates: DataFrame,
    criteria: ScreeningCriteria = DEFAULT_CRITERIA,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each listing's first observation that meets the criteria with positive cash flow."""
    attribute_cols = ["poblacion", "precio", "metros", "habitaciones", "planta"]
    observations = get_valid_observations(
        cards, ["p_id", *OBSERVATION_ORDER, *attribute_cols]
    )
    deals = (
        score_homes(screen_listings(observations, criteria), rent_rates, assumptions)
        .filter(col("c_flow") > 0)
        .select(*DEAL_ALERTS.columns, "page_url", "card_pos")
    )
    return get_earliest_records(deals, ["p_id"], OBSERVATION_ORDER).select(
        DEAL_ALERTS.columns
    )


def unstored(deals: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the deals in a batch whose `p_id` is not in the stored listings."""
    deals = checkpoint(deals)
    existing_ids = filter_by_keys(listings.select("p_id"), deals.select("p_id"))
    return deals.join(existing_ids.hint("merge"), "p_id", "left_anti")


def aggregate_price_levels(cards: DataFrame) -> DataFrame:
    """Return each listing's peak and latest asking price, with their difference as `cut`."""
    prices = get_valid_observations(
        cards, ["p_id", *OBSERVATION_ORDER, "precio"], col("precio") > 0
    )
    levels = prices.groupBy("p_id").agg(
        F.max("precio").alias("peak_price"),
        F.max(struct(*OBSERVATION_ORDER, "precio")).alias("last"),
    )
    price_cut = col("peak_price") - col("last.precio")
    return levels.select(
        "p_id",
        "peak_price",
        col("last.precio").alias("current_price"),
        price_cut.alias("cut"),
        (price_cut / col("peak_price")).alias("cut_share"),
        col("last.fetched_at").alias("last_seen_at"),
    )


def aggregate_fetch_verdicts(cards: DataFrame) -> DataFrame:
    """Build bitmaps of the `accepted` and `refused` card positions in each fetch."""
    (block, bit), is_accepted = _bitmap_block_and_bit("card_pos"), isnull(
        "reject_reason"
    )
    return (
        card_verdicts(cards)
        .groupBy("municipio_id", "page_url", "fetched_at", block)
        .agg(
            bit_or(when(is_accepted, bit).otherwise(0)).alias("accepted"),
            bit_or(when(is_accepted, 0).otherwise(bit)).alias("refused"),
        )
        .withColumn("fetch_date", to_date("fetched_at"))
    )


def daily_activity(verdicts: DataFrame, changed: DataFrame) -> DataFrame:
    """Count distinct fetches, cards and rejections per search for each date in `changed`."""
    accepted_count, rejected_count = (
        F.sum(bit_count(mask)) for mask in ("accepted", "refused")
    )
    return (
        verdicts.filter(
            col("fetch_date").isin(_collect_window_dates(changed, "fetch_date", 0, 0))
        )
        .groupBy("municipio_id", "fetch_date")
        .agg(
            count_distinct("page_url", "fetched_at").alias("fetches"),
            (accepted_count + rejected_count).alias("cards"),
            accepted_count.alias("accepted"),
            rejected_count.alias("refused"),
        )
    )


def aggregate_daily_lookups(requests: DataFrame) -> DataFrame:
    """Build bitmaps of request IDs per listing and day in the `requests` column."""
    block, bit = _bitmap_block_and_bit("request_id")
    day = to_date("requested_at").alias("lookup_date")
    return (
        filter_id_lookups(requests)
        .groupBy("p_id", day, block)
        .agg(bit_or(bit).alias("requests"))
    )


def demand_windows(
    lookups: DataFrame, changed: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count requests and distinct listings per town in sliding windows affected by `changed`."""
    day = col("lookup_date")
    window_start = col("window_start")
    max_offset = WINDOW_DAYS - 1
    # Pre-aggregate to one row per listing and day so that popular listings don't skew the join.
    daily_counts = checkpoint(
        lookups.filter(
            day.isin(
                _collect_window_dates(changed, "lookup_date", max_offset, max_offset)
            )
        )
        .groupBy("p_id", day)
        .agg(F.sum(bit_count("requests")).alias("requests"))
    )
    listing_towns = filter_by_keys(
        listings.select("p_id", "poblacion").dropna(), daily_counts.select("p_id")
    )
    return (
        daily_counts.join(add_town_keys(listing_towns).hint("merge"), "p_id")
        .withColumn("window_start", explode(sequence(date_sub(day, max_offset), day)))
        .filter(
            window_start.isin(
                _collect_window_dates(changed, "lookup_date", max_offset, 0)
            )
        )
        .groupBy("town_key", window_start)
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("p_id").alias("listings"),
        )
    )


def _bitmap_block_and_bit(col_name: str) -> tuple[Column, Column]:
    """Map an integer column to its 64-bit bitmap `block` index and its bit mask in that block."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(col_name, 64).cast("int")
    )
    return shiftright(col(col_name).cast("bigint"), 6).alias("block"), bit


def _collect_window_dates(
    df: DataFrame, date_col: str, days_before: int, days_after: int
) -> list[date]:
    """Collect the distinct dates around each row's date, as literals for partition pruning."""
    dates = explode(
        sequence(date_sub(date_col, days_before), date_add(date_col, days_after))
    )
    return [
        row[0]
        for row in df.select(date_col).distinct().select(dates).distinct().collect()
    ]
