"""Crawl run diagnostics: page reachability, crawl frontier, run metrics and seed coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from pisolake.functions.urls import PORTAL_HOST, matches_any_domain
from pisolake.operators.cleansing import check_cards
from pisolake.operators.extraction import explode_cards
from pisolake.scaling.graphs import compute_hop_distances
from pisolake.sources.tables import OBSERVATION_ORDER

_REJECT_REASONS = ("no_id", "walk_up", "out_of_range", "too_long")


def find_crawl_frontier(
    parsed_pages: DataFrame, domains: Sequence[str] = (PORTAL_HOST,)
) -> DataFrame:
    """Return each run's unfetched on-site next-page links, with their referring page counts.

    Each page emits both its own URL and its next URL, so the archive is parsed only once.
    """
    url_references = array(
        struct(col("url").alias("next_url"), lit(None).cast("string").alias("source")),
        struct(_allowed_link(domains).alias("next_url"), col("url").alias("source")),
    )
    return (
        parsed_pages.select("crawl_id", inline(url_references))
        .filter(isnotnull("next_url"))
        .groupBy("crawl_id", "next_url")
        .agg(
            count_distinct("source").alias("linked_from"),
            bool_or(isnull("source")).alias("fetched"),
        )
        .filter(~col("fetched"))
        .drop("fetched")
    )


def find_reachable_pages(
    seeds: DataFrame, parsed_pages: DataFrame, domains: Sequence[str] = (PORTAL_HOST,)
) -> DataFrame:
    """Return each run's pages reachable from a seed `url` via next links, with minimum `depth`.

    Traversal stops at pages the run did not fetch. `parsed_pages` is read several times.
    """
    pages = parsed_pages.select("crawl_id", "url")
    sources = pages.join(seeds, "url", "left_semi").select(
        page_node("url").alias("node")
    )
    reachable = compute_hop_distances(
        sources, build_page_edges(parsed_pages, domains)
    ).select("node.*", "depth")
    return reachable.join(pages, ["crawl_id", "url"], "left_semi")


def build_page_edges(parsed_pages: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Build `src` to `dst` edges from the on-site next-page links within each run."""
    return parsed_pages.filter(isnotnull(_allowed_link(domains))).select(
        page_node("url").alias("src"), page_node("next_url").alias("dst")
    )


def page_node(url_column: str) -> Column:
    """Return the (`crawl_id`, `url`) struct that identifies a page in the link graph."""
    return struct("crawl_id", col(url_column).alias("url"))


def build_crawl_run_report(parsed_pages: DataFrame) -> DataFrame:
    """Count each run's fetches, cards by validation result, and valid cards missing price or area."""
    is_card = isnotnull("card_pos")
    is_accepted = col("verdict") == "accepted"
    cards = check_cards(explode_cards(parsed_pages, keep_empty_pages=True)).select(
        "crawl_id",
        *OBSERVATION_ORDER,
        "p_id",
        "precio",
        "metros",
        when(is_card, coalesce("reject_reason", lit("accepted"))).alias("verdict"),
    )
    verdict_counts = [
        count_if(col("verdict") == verdict).alias(verdict)
        for verdict in (*_REJECT_REASONS, "accepted")
    ]
    return (
        cards.distinct()
        .groupBy("crawl_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count_if(zeroifnull("card_pos") == 0).alias("fetches"),
            count_if(~is_card).alias("empty_fetches"),
            count("card_pos").alias("cards"),
            *verdict_counts,
            count_distinct(when(is_accepted, col("p_id"))).alias("listings"),
            count_if(is_accepted & isnull("precio")).alias("no_price"),
            count_if(is_accepted & isnull("metros")).alias("no_area"),
        )
    )


def compute_seed_coverage(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the runs that fetched or missed each active seed URL, and add its last fetch time."""
    total_runs = pages.agg(count_distinct("crawl_id")).scalar()
    fetch_stats = pages.groupBy("url").agg(
        count_distinct("crawl_id").alias("runs"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    seed_urls = seeds.select("municipio_id", "url").distinct()
    return seed_urls.join(fetch_stats, "url", "left").select(
        "municipio_id",
        "url",
        zeroifnull("runs").alias("runs_fetched"),
        (total_runs - zeroifnull("runs")).alias("runs_missed"),
        "last_fetched_at",
    )


def _allowed_link(domains: Sequence[str]) -> Column:
    return when(matches_any_domain(col("next_url"), domains), col("next_url"))
