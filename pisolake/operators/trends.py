"""Daily and monthly inventory and price trends by town.

Rows are reduced to daily or monthly grain before any window function, so window partition size is
bounded by the date range, regardless of how often a listing or town was crawled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from pisolake.functions.dates import month_label, month_start
from pisolake.operators.cleansing import get_valid_observations
from pisolake.operators.listings import add_price_per_m2, is_priced
from pisolake.operators.scoring import add_town_keys
from pisolake.scaling.quantiles import compute_medians
from pisolake.scaling.rows import get_latest_records
from pisolake.sources.scratch import checkpoint
from pisolake.sources.tables import OBSERVATION_ORDER

# Weight of the prior (the overall change rate), in listing-days of exposure.
_PRIOR_LISTING_DAYS = 100


def compute_market_turnover(cards: DataFrame) -> DataFrame:
    """Count the new, retained and removed listings for each search and visit date."""
    visit_keys = ["municipio_id", "visit_date"]
    listing_window = Window.partitionBy("municipio_id", "p_id").orderBy("visit_date")
    search_window = Window.partitionBy("municipio_id").orderBy("visit_date")
    # `seen_before` is never after the previous visit, so only the latest cohort can be retained.
    retained = when(
        col("newest.seen_before") == col("previous_date"), col("newest.count")
    )
    return (
        get_valid_observations(cards, ["municipio_id", "p_id", "fetched_at"])
        .select("municipio_id", "p_id", to_date("fetched_at").alias("visit_date"))
        .distinct()
        .withColumn("seen_before", lag("visit_date").over(listing_window))
        .groupBy(*visit_keys, "seen_before")
        .count()
        .groupBy(*visit_keys)
        .agg(
            F.sum("count").alias("listings"),
            F.max(struct("seen_before", "count")).alias("newest"),
        )
        .withColumns(
            {
                "previous_date": lag("visit_date").over(search_window),
                "listings_before": lag("listings", default=0).over(search_window),
            }
        )
        .withColumn("stayed", zeroifnull(retained))
        .select(
            *visit_keys,
            "previous_date",
            "listings",
            (col("listings") - col("stayed")).alias("arrived"),
            "stayed",
            (col("listings_before") - col("stayed")).alias("departed"),
        )
    )


def estimate_recrawl_backlog(turnover: DataFrame) -> DataFrame:
    """Estimate how many listings were added to or removed from each search since its last visit.

    Elapsed time is measured up to the latest visit of any search. Each search's change rate per
    listing-day is smoothed towards the overall rate, so searches with only one or two visits still
    get an estimate.
    """
    is_revisit = isnotnull("previous_date")
    previous_count = col("stayed") + col("departed")
    search_stats = checkpoint(
        turnover.groupBy("municipio_id").agg(
            count("*").alias("visits"),
            F.max("visit_date").alias("last_visit"),
            max_by("listings", "visit_date").alias("listings"),
            F.sum(when(is_revisit, col("arrived") + col("departed"))).alias("changes"),
            F.sum(previous_count * datediff("visit_date", "previous_date")).alias(
                "exposure"
            ),
        )
    )
    overall_stats = search_stats.agg(
        struct(
            F.max("last_visit").alias("today"),
            try_divide(F.sum("changes"), F.sum("exposure")).alias("rate"),
        )
    ).scalar()
    changes = zeroifnull("changes") + col("overall.rate") * _PRIOR_LISTING_DAYS
    daily_rate = (
        col("listings") * changes / (zeroifnull("exposure") + _PRIOR_LISTING_DAYS)
    )
    idle_days = datediff("overall.today", "last_visit")
    return search_stats.withColumn("overall", overall_stats).select(
        "municipio_id",
        "visits",
        "last_visit",
        "listings",
        idle_days.alias("idle_days"),
        daily_rate.alias("changes_per_day"),
        (daily_rate * idle_days).alias("expected_changes"),
    )


def compute_daily_inventory(spans: DataFrame) -> DataFrame:
    """Count active listings per town and day, including days between crawls.

    Each listing generates three events, regardless of how long it stays listed.
    """

    def make_event(day: Column, entered: int, last_day: int) -> Column:
        return struct(
            day.alias("day"),
            lit(entered).alias("entered"),
            lit(last_day).alias("last_day"),
        )

    events = array(
        make_event(col("first_seen"), 1, 0),
        make_event(col("last_seen"), 0, 1),
        make_event(date_add("last_seen", 1), 0, 0),
    )
    window = Window.partitionBy("town_key").orderBy("day")
    inventory = F.sum(col("entered") - col("last_day")).over(window) + col("last_day")
    is_event_day = col("market_date") == col("day")
    return (
        spans.select("town_key", inline(events))
        .groupBy("town_key", "day")
        .agg(F.sum("entered").alias("entered"), F.sum("last_day").alias("last_day"))
        .withColumns(
            {"listings": inventory, "until": date_sub(lead("day").over(window), 1)}
        )
        .filter(col("listings") > 0)
        .withColumn("market_date", explode(sequence("day", "until")))
        .select(
            "town_key",
            "market_date",
            "listings",
            when(is_event_day, col("entered")).otherwise(0).alias("entered"),
            when(is_event_day, col("last_day")).otherwise(0).alias("last_day"),
        )
    )


def compute_monthly_medians(cards: DataFrame) -> DataFrame:
    """Compute the mean and exact median price per square metre by town and `month`.

    Each listing is counted once per month.
    """
    keys = ["town_key", "month"]
    value = col("precio_m2")
    homes = add_price_per_m2(
        get_latest_monthly_observations(cards, ["precio", "metros"], is_priced())
    )
    return compute_medians(
        checkpoint(homes.select(*keys, value)), keys, value, total=value
    ).select(
        *keys,
        col("size").alias("listings"),
        (col("total") / col("size")).alias("mean_m2"),
        col("median").alias("median_m2"),
    )


def compute_monthly_town_prices(cards: DataFrame) -> DataFrame:
    """Compute each town's monthly price per square metre and month-over-month median ratio."""
    previous_median = _previous_month_value(
        "median_m2", Window.partitionBy("town_key").orderBy("month")
    )
    return compute_monthly_medians(cards).select(
        "town_key",
        month_label(col("month")).alias("month_label"),
        "listings",
        "mean_m2",
        "median_m2",
        (col("median_m2") / previous_median).alias("ratio_to_previous"),
    )


def compute_same_listing_price_index(cards: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per town from same-listing price changes.

    The index is therefore unaffected by changes in the mix of listed homes.
    """
    previous_price = _previous_month_value(
        "precio", Window.partitionBy("p_id").orderBy("month")
    )
    cumulative_window = Window.partitionBy("town_key").orderBy("month")
    return (
        get_latest_monthly_observations(cards, ["precio"], col("precio") > 0)
        .withColumn("log_ratio", log(col("precio") / previous_price))
        .filter(isnotnull("log_ratio"))
        .groupBy("town_key", "month")
        .agg(count("*").alias("pairs"), avg("log_ratio").alias("log_link"))
        .select(
            "town_key",
            month_label(col("month")).alias("month_label"),
            "pairs",
            exp("log_link").alias("monthly_link"),
            (exp(F.sum("log_link").over(cumulative_window)) * 100).alias("price_index"),
        )
    )


def get_latest_monthly_observations(
    cards: DataFrame, columns: list[str], condition: Column
) -> DataFrame:
    """Return the latest observation matching `condition` for each listing and `month`."""
    observations = get_valid_observations(
        cards, ["p_id", *OBSERVATION_ORDER, "poblacion", *columns], condition
    )
    with_month = observations.withColumn("month", month_start(col("fetched_at")))
    return add_town_keys(
        get_latest_records(with_month, ["p_id", "month"], OBSERVATION_ORDER)
    )


def _previous_month_value(column_name: str, window: WindowSpec) -> Column:
    """Return the value for the previous calendar month, or null if that month has no row."""
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return when(is_consecutive, lag(column_name).over(window))
