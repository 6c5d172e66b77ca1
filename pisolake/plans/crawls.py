"""Jobs that audit crawl runs from their page archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pisolake.functions.urls import PORTAL_HOST
from pisolake.operators import crawling, registry, withdrawals
from pisolake.operators.extraction import extract_next_links, parse_result_pages
from pisolake.plans.towns import active_seeds
from pisolake.sources import tables
from pisolake.sources.files import read_files, repartition_small_scan
from pisolake.sources.lake import Lake
from pisolake.sources.scratch import checkpoint, write_scratch_table


def next_page_frontier(
    spark: SparkSession, lake: str, *, domains: tuple[str, ...] = (PORTAL_HOST,)
) -> DataFrame:
    """Find each run's discovered but unfetched next-page links, from which a crawl can resume."""
    return crawling.find_crawl_frontier(
        extract_next_links(_read_result_pages(spark, lake)), domains
    )


def reachable_pages(
    spark: SparkSession, lake: str, *, domains: tuple[str, ...] = (PORTAL_HOST,)
) -> DataFrame:
    """Find the archived pages reachable from the active searches in each run, with their depth."""
    links = checkpoint(extract_next_links(_read_result_pages(spark, lake)))
    return crawling.find_reachable_pages(active_seeds(spark, lake), links, domains)


def crawl_run_report(spark: SparkSession, lake: str) -> DataFrame:
    """Build a per-run health report to spot blocked pages, markup changes and rising rejections."""
    return crawling.build_crawl_run_report(
        parse_result_pages(_read_result_pages(spark, lake))
    )


def seed_coverage(spark: SparkSession, lake: str) -> DataFrame:
    """Report how many runs missed each active search and when it was last fetched."""
    pages = Lake(spark, lake).read(tables.RESULT_PAGES)
    return crawling.compute_seed_coverage(active_seeds(spark, lake), pages)


def retire_withdrawn_listings(
    spark: SparkSession,
    lake: str,
    *,
    registry_lake: str | None = None,
    archive: str | None = None,
    domains: tuple[str, ...] = (PORTAL_HOST,),
    output: str | None = None,
) -> DataFrame:
    """Publish withdrawn and remaining listings as separate tables.

    The source listings table is not modified. The town registry and the Parquet page `archive`
    default to those in `lake`. Returns the availability status of each listing.
    """
    store = Lake(spark, lake, output)
    towns = Lake(spark, registry_lake or lake, output)
    seeds = registry.get_active_seeds(
        towns.read(tables.ACTIVATIONS), towns.read(tables.TOWNS)
    )
    pages = read_files(
        spark, tables.RESULT_PAGES, archive or store.feed(tables.RESULT_PAGES)
    )
    parsed = write_scratch_table(
        parse_result_pages(repartition_small_scan(pages, tables.RESULT_PAGES))
    )
    classified = write_scratch_table(
        withdrawals.classify_listing_availability(
            store.read(tables.LISTINGS), seeds, parsed, domains
        )
    )
    is_withdrawn = col("availability") == withdrawals.WITHDRAWN
    store.commit(
        {
            tables.WITHDRAWN_LISTINGS: classified.filter(is_withdrawn),
            tables.REMAINING_LISTINGS: classified.filter(~is_withdrawn),
        }
    )
    return classified.select(
        "p_id", "last_seen_at", "searches", "availability", "withdrawn_at"
    )


def _read_result_pages(spark: SparkSession, lake: str) -> DataFrame:
    return Lake(spark, lake).read_spread(tables.RESULT_PAGES)
