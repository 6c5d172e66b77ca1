"""Detect stored listings that have been withdrawn from the portal.

A listing missing from a crawl may be on a page that wasn't fetched. Absence is only confirmed by a
complete visit to a search, in which every page had cards and every next-page link was fetched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    size,
    struct,
    when,
    zeroifnull,
)

from pisolake.functions.urls import PORTAL_HOST
from pisolake.operators.cleansing import derive_listing_ids
from pisolake.operators.crawling import build_page_edges, page_node
from pisolake.operators.extraction import explode_cards
from pisolake.scaling.graphs import find_reachable_pairs
from pisolake.scaling.heavy_keys import is_heavy_key, salted_lookup
from pisolake.sources.scratch import write_scratch_table

WITHDRAWN = "withdrawn"


def classify_listing_availability(
    listings: DataFrame,
    seeds: DataFrame,
    parsed_pages: DataFrame,
    domains: Sequence[str] = (PORTAL_HOST,),
) -> DataFrame:
    """Add each listing's `last_seen_at`, `availability` and number of `searches` it appeared in.

    A listing is `unchecked` if it never appeared in an active search. It is `withdrawn` if every
    search it appeared in has had a complete visit without it since `last_seen_at`; `withdrawn_at`
    is when that first held for all of them. Otherwise it is `listed`.

    `parsed_pages` is read several times.
    """
    cards = derive_listing_ids(explode_cards(parsed_pages)).filter(isnotnull("p_id"))
    page_listings = cards.select(page_node("page_url").alias("node"), "p_id")
    visit_pages = _find_visit_pages(seeds, parsed_pages, domains)

    # A search has one visit per run, so these arrays grow with the number of days, not listings.
    listing_runs = write_scratch_table(
        visit_pages.join(page_listings, "node")
        .groupBy(col("source.url").alias("search"), "p_id")
        .agg(collect_set("source.crawl_id").alias("runs"))
    )
    with_visits = salted_lookup(
        listing_runs,
        _find_complete_visits(visit_pages, parsed_pages),
        "search",
        is_heavy_key(listing_runs, "search"),
        "p_id",
    )
    observations = listings.select("p_id", "fecha_crawl").union(
        cards.select("p_id", "fetched_at")
    )
    last_seen = write_scratch_table(
        observations.groupBy("p_id").agg(F.max("fecha_crawl").alias("last_seen_at"))
    )
    later_visits = F.filter("visits", lambda visit: visit["at"] > col("last_seen_at"))
    absences = F.filter(
        later_visits, lambda visit: ~array_contains("runs", visit["run"])
    )
    withdrawal_status = (
        salted_lookup(
            with_visits, last_seen, "p_id", is_heavy_key(listing_runs, "p_id"), "search"
        )
        .select("p_id", array_min(absences["at"]).alias("missed_at"))
        .groupBy("p_id")
        .agg(
            count("*").alias("searches"),
            when(count("missed_at") == count("*"), F.max("missed_at")).alias(
                "withdrawn_at"
            ),
        )
    )
    availability = (
        when(isnull("searches"), "unchecked")
        .when(isnull("withdrawn_at"), "listed")
        .otherwise(WITHDRAWN)
    )
    return (
        listings.join(last_seen, "p_id", "left")
        .join(withdrawal_status, "p_id", "left")
        .withColumns({"availability": availability, "searches": zeroifnull("searches")})
    )


def _find_visit_pages(
    seeds: DataFrame, parsed_pages: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Find every page (`node`), fetched or not, reachable from a fetched seed page (`source`)."""
    seed_nodes = parsed_pages.join(seeds, "url", "left_semi").select(
        page_node("url").alias("node")
    )
    return find_reachable_pairs(seed_nodes, build_page_edges(parsed_pages, domains))


def _find_complete_visits(visit_pages: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Collect the complete `visits` of each `search`, with their `run` and timestamp."""
    pages = parsed_pages.groupBy(page_node("url").alias("node")).agg(
        bool_or(size("cards") > 0).alias("has_cards"), F.min("fetched_at").alias("at")
    )
    return (
        visit_pages.join(write_scratch_table(pages), "node", "left")
        .groupBy("source")
        .agg(
            bool_and(col("has_cards").eqNullSafe(True)).alias("is_complete"),
            F.min(when(col("node") == col("source"), col("at"))).alias("at"),
        )
        .filter("is_complete")
        .groupBy(col("source.url").alias("search"))
        .agg(
            collect_list(struct(col("source.crawl_id").alias("run"), "at")).alias(
                "visits"
            )
        )
    )
