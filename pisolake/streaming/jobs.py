"""Streaming job entry points. Each job processes the available files and then stops.

`lake` is the root directory of the tables. `arrivals` is the landing path for new files and
defaults to the lake's source table. Rerun a job with the same `output` to resume from its
checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pisolake.operators.listings import DEFAULT_CRITERIA, ScreeningCriteria
from pisolake.operators.merging import BY_SIGHTING
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions
from pisolake.sources import tables
from pisolake.sources.files import stream_files
from pisolake.sources.lake import Lake
from pisolake.sources.loading import load_pages
from pisolake.sources.tables import Table
from pisolake.streaming import aggregates
from pisolake.streaming.runner import (
    process_available_batches,
    upsert_stream,
    upsert_stream_with_summary,
)


def ingest_pages_stream(
    spark: SparkSession,
    lake: str,
    *,
    arrivals: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert listings from incoming result pages and return the listings table.

    Each batch writes only changed listings. Every row records its source observation, so a
    late-arriving page never overwrites newer data, even within the same second.
    """
    store = Lake(spark, lake, output)
    source_path = arrivals or store.feed(tables.RESULT_PAGES)
    pages = stream_files(
        spark, tables.RAW_RESULT_PAGES, source_path, file_format, files_per_batch
    )
    process_available_batches(
        pages, store, "ingest_pages", partial(load_pages, store, recency=BY_SIGHTING)
    )
    return store.read_or_empty(tables.LISTINGS)


def stream_deal_alerts(
    spark: SparkSession,
    lake: str,
    *,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    criteria: ScreeningCriteria = DEFAULT_CRITERIA,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Flag new listings in incoming cards that meet the criteria and have positive cash flow."""
    store = Lake(spark, lake, output)
    cards = _read_input_stream(store, tables.CARDS, arrivals, files_per_batch)
    deals = aggregates.find_first_deals(
        cards, store.read(tables.RENT_RATES), criteria, assumptions
    )
    filter_new_deals = partial(
        aggregates.unstored, listings=store.read(tables.LISTINGS)
    )
    return upsert_stream(store, tables.DEAL_ALERTS, deals, filter_new_deals)


def stream_price_cuts(
    spark: SparkSession,
    lake: str,
    *,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track every listing's price and return the listings currently priced below their peak."""
    store = Lake(spark, lake, output)
    levels = aggregates.aggregate_price_levels(
        _read_input_stream(store, tables.CARDS, arrivals, files_per_batch)
    )
    return upsert_stream(store, tables.PRICE_LEVELS, levels).filter(col("cut") > 0)


def stream_daily_activity(
    spark: SparkSession,
    lake: str,
    *,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count pages, cards and rejections per search and day, ignoring redelivered duplicates."""
    store = Lake(spark, lake, output)
    verdicts = aggregates.aggregate_fetch_verdicts(
        _read_input_stream(store, tables.CARDS, arrivals, files_per_batch)
    )
    return upsert_stream_with_summary(
        store,
        tables.FETCH_VERDICTS,
        verdicts,
        tables.DAILY_ACTIVITY,
        aggregates.daily_activity,
    )


def stream_calculator_demand(
    spark: SparkSession,
    lake: str,
    *,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track buyer interest per town as calculator lookups in sliding seven-day windows."""
    store = Lake(spark, lake, output)
    requests = _read_input_stream(
        store, tables.CALCULATOR_REQUESTS, arrivals, files_per_batch
    )
    lookups = aggregates.aggregate_daily_lookups(requests)
    summarize_demand = partial(
        aggregates.demand_windows, listings=store.read(tables.LISTINGS)
    )
    return upsert_stream_with_summary(
        store, tables.DAILY_LOOKUPS, lookups, tables.CALCULATOR_DEMAND, summarize_demand
    )


def _read_input_stream(
    store: Lake, table: Table, path: str | None, files_per_batch: int | None
) -> DataFrame:
    return stream_files(
        store.spark, table, path or store.feed(table), None, files_per_batch
    )
