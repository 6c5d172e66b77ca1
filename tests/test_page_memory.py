"""Tests that Python worker memory stays bounded regardless of how many pages a task parses.

All pages are synthetic.
"""

import sys

import pytest

from pisolake.operators import markup
from pisolake.plans import cards, crawls
from pisolake.sources import tables
from pisolake.streaming import jobs
from tests.comparison import assert_same_rows
from tests.samples import SITE_URL, make_card, make_listing, make_result_page

SEARCH_URL = f"{SITE_URL}/venta/mataro/"
IDS = range(1, 11)
COPIES = 2_000
# A parsed page consists of about a hundred Python objects.
MAX_OBJECTS = 500 * 100


@pytest.fixture
def crowded_lake(make_lake):
    """Create a lake with many duplicates of one fetch, all processed by a single task."""
    return make_lake(
        {
            tables.TOWNS: [{"id": 1, "url": SEARCH_URL}],
            tables.ACTIVATIONS: [{"id": 1, "municipio_id": 1}],
            tables.RESULT_PAGES: [
                make_result_page(SEARCH_URL, [make_card(p_id) for p_id in IDS])
            ]
            * COPIES,
            tables.LISTINGS: [make_listing(1)],
        }
    )


@pytest.fixture
def assert_parsed_once_in_small_batches(spark, monkeypatch):
    """Return a check that each page was parsed once, within the MAX_OBJECTS allocation limit."""
    parse_count = spark.sparkContext.accumulator(0)
    over_limit_count = spark.sparkContext.accumulator(0)
    original_read_page = markup.read_result_page
    baseline = {}

    def read_page_with_metrics(url, html):
        allocated = sys.getallocatedblocks()
        parse_count.add(1)
        over_limit_count.add(
            int(allocated - baseline.setdefault("objects", allocated) > MAX_OBJECTS)
        )
        return original_read_page(url, html)

    def assert_counts():
        assert (parse_count.value, over_limit_count.value) == (COPIES, 0)

    monkeypatch.setattr(markup, "read_result_page", read_page_with_metrics)
    return assert_counts


def test_retire_withdrawn_listings(
    spark, crowded_lake, assert_parsed_once_in_small_batches
):
    result = crawls.retire_withdrawn_listings(spark, crowded_lake)
    assert_same_rows(
        result.select("p_id", "searches", "availability"), [(1, 1, "listed")]
    )
    assert_parsed_once_in_small_batches()


def test_extract_cards(spark, crowded_lake, assert_parsed_once_in_small_batches):
    counts_df = cards.extract_cards(spark, crowded_lake).groupBy("card_pos").count()
    assert_same_rows(counts_df, [(position, COPIES) for position in range(len(IDS))])
    assert_parsed_once_in_small_batches()


def test_ingest_pages_stream(spark, crowded_lake, assert_parsed_once_in_small_batches):
    listings_df = jobs.ingest_pages_stream(spark, crowded_lake)
    assert_same_rows(listings_df.select("p_id"), [(p_id,) for p_id in IDS])
    assert_parsed_once_in_small_batches()
