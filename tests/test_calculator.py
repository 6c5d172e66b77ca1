"""Tests for the detail page jobs against a brute-force reference implementation."""

import pyarrow as pa

from pisolake.plans import investing, timeline
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    RATES,
    make_detail_page,
    read_distinct_fetches,
    listing_url,
    read_rows,
)


def score_pages_with_sql(lake):
    """Score each distinct fetch of a valid URL with the reference SQL for stored listings."""
    fetches = read_distinct_fetches(lake, tables.DETAIL_PAGES)
    valid_pages = [
        page for page in fetches if brute_force.parse_listing_id(page["url"])
    ]
    details = [brute_force.details_of(page) for page in valid_pages]
    listings = [
        dict(
            p_id=index,
            precio=row["precio"],
            metros=row["metros"],
            poblacion=row["town_key"],
        )
        for index, row in enumerate(details)
    ]
    scores = run_sql(
        "score_listings", lake, propiedades=pa.Table.from_pylist(listings)
    ).sort_by("p_id")
    return [
        row | score | {"p_id": brute_force.parse_listing_id(row["url"])}
        for row, score in zip(details, scores.to_pylist(), strict=True)
    ]


def test_score_detail_pages(spark, lake, tmp_path):
    result = investing.score_detail_pages(spark, lake, output=str(tmp_path))
    assert_same_rows(
        result,
        [tuple(map(row.get, result.columns)) for row in score_pages_with_sql(lake)],
    )
    invalid_rows = {
        (*page.values(), "invalid_url")
        for page in read_rows(lake, tables.DETAIL_PAGES)
        if brute_force.parse_listing_id(page["url"]) is None
    }
    assert_same_rows(
        Lake(spark, str(tmp_path)).read(tables.REFUSED_DETAIL_PAGES), invalid_rows
    )


def test_amounts_overflowing_64_bits_are_null(spark, make_lake):
    page = make_detail_page(
        listing_url(100_000_001), price=str(2**63 - 1), area=str(2**62)
    )
    lake = make_lake({tables.DETAIL_PAGES: [page], tables.RENT_RATES: RATES})
    row = investing.score_detail_pages(spark, lake).first()
    assert (row.total_compra, row.a_aportar, row.alquiler, row.r_bruta) == (None,) * 4
    assert (row.hipoteca, row.score_status) == (int(0.8 * 2**63), "ok")


def test_answer_calculator_requests(spark, lake):
    listings_by_id = {row["p_id"]: row for row in read_rows(lake, tables.LISTINGS)}
    for score in run_sql("score_listings", lake).to_pylist():
        listings_by_id[score["p_id"]] |= score
    pages = sorted(score_pages_with_sql(lake), key=lambda page: page["fetched_at"])

    def resolve_request(request):
        if request["http_method"] == "GET":
            error_code = "missing_id" if request["p_id"] is None else "not_found"
            return listings_by_id.get(request["p_id"], error_code)
        if request["http_method"] != "POST":
            return "bad_method"
        if brute_force.parse_listing_id(request["url"]) is None:
            return "invalid_url"
        prior_fetches = [
            page
            for page in pages
            if page["url"] == request["url"]
            and page["fetched_at"] <= request["requested_at"]
        ]
        return prior_fetches[-1] if prior_fetches else "not_fetched"

    result = investing.answer_calculator_requests(spark, lake)
    expected = set()
    listing_columns = result.columns[2:]
    for request in read_rows(lake, tables.CALCULATOR_REQUESTS):
        response = resolve_request(request)
        outcome, listing = (
            (response, {}) if isinstance(response, str) else ("found", response)
        )
        expected.add(
            (request["request_id"], outcome, *map(listing.get, listing_columns))
        )
    assert_same_rows(result, expected)


def test_reconcile_detail_prices(spark, lake):
    sort_keys = [(name, "ascending") for name in tables.OBSERVATION_ORDER]
    observations = run_sql("accepted_observations", lake).sort_by(sort_keys).to_pylist()
    expected = []
    for page in score_pages_with_sql(lake):
        price_history = [
            (card["fetched_at"], card["precio"])
            for card in observations
            if card["p_id"] == page["p_id"] and card["fetched_at"] <= page["fetched_at"]
        ]
        observed_at, card_price = price_history[-1] if price_history else (None, None)
        if card_price is None or page["precio"] is None:
            outcome = "unknown" if price_history else "no_card"
        else:
            outcome = "same" if card_price == page["precio"] else "differs"
        page_values = (page["url"], page["fetched_at"], page["p_id"], page["precio"])
        expected.append((*page_values, observed_at, card_price, outcome))
    assert_same_rows(timeline.reconcile_detail_prices(spark, lake), expected)
