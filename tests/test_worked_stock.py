"""Test reports on stored listings and the registry against hand-calculated results."""

from datetime import datetime, timedelta

from pisolake.operators.scoring import Assumptions
from pisolake.plans import crawls, investing, market, site, towns
from pisolake.sources import tables
from tests.comparison import assert_same_rows
from tests.samples import (
    RATES,
    SITE_URL,
    START_TIME,
    make_detail_page,
    make_listing,
    listing_url,
    make_result_page,
)

DAY = timedelta(days=1)
PREMIA = "Premià de Mar"
# At a rent of 12 EUR/m2, gross yield = 144 * area / price and monthly cash flow = 12 * area - price / 200 - 100.
SIMPLE_ASSUMPTIONS = Assumptions(
    itp=0,
    reforma=0,
    notaria=0,
    tasacion=0,
    ibi=400,
    financiado=60,
    plazo=10,
    intereses_anuales=0,
)


def make_home_listing(p_id, precio, metros, poblacion=PREMIA, **overrides):
    return make_listing(
        p_id, precio=precio, metros=metros, poblacion=poblacion, **overrides
    )


def make_listings_lake(make_lake, listings, **rows_by_table):
    extra_tables = {getattr(tables, name): rows for name, rows in rows_by_table.items()}
    return make_lake(
        {tables.LISTINGS: listings, tables.RENT_RATES: RATES, **extra_tables}
    )


def make_calculator_request(request_id, http_method, **params):
    return {
        "request_id": request_id,
        "requested_at": START_TIME,
        "http_method": http_method,
        **params,
    }


def test_active_seeds_and_seed_coverage(spark, make_lake):
    town_rows = [
        {"id": n, "url": url, "spider_name": "x"} for n, url in enumerate("abc")
    ]
    activation_values = [(10, 0, "one"), (11, 0, "two"), (12, 1, "one")]
    pages = [
        *[make_result_page("a")] * 2,
        make_result_page("a", html=None, fetched_at=START_TIME + DAY),
        make_result_page("c", crawl_id="second"),
        make_result_page("b/", crawl_id="third"),
    ]
    activations = [
        dict(zip(tables.ACTIVATIONS.columns, row)) for row in activation_values
    ]
    lake = make_listings_lake(
        make_lake, [], TOWNS=town_rows, ACTIVATIONS=activations, RESULT_PAGES=pages
    )
    expected_seeds = [(10, 0, "one", "a"), (11, 0, "two", "a"), (12, 1, "one", "b")]
    assert_same_rows(towns.active_seeds(spark, lake), expected_seeds)
    expected_coverage = [(0, "a", 1, 2, START_TIME + DAY), (1, "b", 0, 3, None)]
    assert_same_rows(crawls.seed_coverage(spark, lake), expected_coverage)


def test_screen_listings_filter_boundaries(spark, make_lake):
    listings = [
        make_listing(
            1, precio=120_000, habitaciones=2, planta=1, poblacion="PREMIÁ DE MAR"
        ),
        make_listing(2, precio=-5, metros=None, estatus="Ocupado"),
        make_listing(3, precio=120_001),
        make_listing(4, habitaciones=1),
        make_listing(5, planta=0),
        make_listing(6, poblacion="Alella"),
        *(
            make_listing(7 + n, **{column: None})
            for n, column in enumerate(["precio", "planta", "poblacion"])
        ),
    ]
    shortlist_df = investing.screen_listings(
        spark, make_listings_lake(make_lake, listings)
    )["p_id", "town_key"]
    assert_same_rows(shortlist_df, [(1, "premiademar"), (2, "mataro")])


def test_investment_report_truncates_payments_and_rounds_half_to_even(spark, make_lake):
    listings = [
        make_home_listing(1, 100_100, 50),
        make_home_listing(2, 100_300, 50),
        make_home_listing(3, 0, 50),
        make_home_listing(4, None, 50),
    ]
    report_df = investing.investment_report(
        spark, make_listings_lake(make_lake, listings), assumptions=SIMPLE_ASSUMPTIONS
    )
    expected = [
        (1, 600, 60_060, 40_040, 0.0, 500, 0, 500, 0, 7.2, 6.0, -0.0, 15.0),
        (2, 600, 60_180, 40_120, 0.0, 501, 0, 501, -2, 7.2, 6.0, -0.0, 15.0),
        (3, 600, 0, 0, 0.0, 0, 0, 0, 500, None, None, None, None),
    ]
    assert_same_rows(report_df.drop("nombre", "url"), expected)


def test_stress_summary(spark, make_lake):
    prices = [80_000, 100_000, 100_200, 140_000, None]
    listings = [make_home_listing(n, price, 50) for n, price in enumerate(prices)]
    scenarios = [
        {"scenario_id": "as is"},
        {"scenario_id": "gift", "p_compra": 0},
        {"scenario_id": "no term", "plazo": 0},
    ]
    lake = make_listings_lake(
        make_lake, [*listings, make_home_listing(9, 1, 1, None)], SCENARIOS=scenarios
    )
    expected = [
        ("as is", "premiademar", 4, 2, 201, -0.5),
        ("gift", "premiademar", 5, 0, 0, 500.0),
    ]
    assert_same_rows(
        investing.scenario_stress_summary(spark, lake, assumptions=SIMPLE_ASSUMPTIONS),
        expected,
    )


def test_score_detail_scenarios(spark, make_lake, tmp_path):
    url = listing_url(100_000_001)
    pages = [
        *[make_detail_page(url, area="50", place=PREMIA)] * 2,
        make_detail_page(url, html=None, fetched_at=START_TIME + DAY),
        make_detail_page(f"{SITE_URL}/inmueble/7/"),
    ]
    scenarios = [
        {"scenario_id": "as is"},
        {"scenario_id": "own", "p_compra": 60_000, "alquiler": 0},
    ]
    lake = make_listings_lake(make_lake, [], DETAIL_PAGES=pages, SCENARIOS=scenarios)
    scored_df = investing.score_detail_scenarios(
        spark, lake, assumptions=SIMPLE_ASSUMPTIONS, output=str(tmp_path)
    )
    expected = [
        (START_TIME, "as is", 100_000, 100_000, 600, 500, 0, 7.2),
        (START_TIME, "own", 100_000, 60_000, 0, 300, -400, 0.0),
        (START_TIME + DAY, "as is", None, None, None, None, None, None),
        (START_TIME + DAY, "own", None, 60_000, 0, 300, -400, 0.0),
    ]
    metric_columns = ("precio", "p_compra", "alquiler", "cuota", "c_flow", "r_bruta")
    assert_same_rows(
        scored_df.select("fetched_at", "scenario_id", *metric_columns), expected
    )
    assert dict(scored_df.dtypes)["precio"] == "bigint"
    assert (tmp_path / f"{tables.REFUSED_DETAIL_PAGES.name}.versions").exists()


def test_export_scenario_inputs_applies_overrides(spark, make_lake):
    listings = [
        make_home_listing(1, 99_999, 50, nombre='a "b",\nc'),
        make_home_listing(2, None, None, nombre="", url=None),
    ]
    overrides = {
        "p_compra": -15,
        "alquiler": 0,
        "reforma": 0,
        "financiado": 110.0,
        "plazo": 0,
    }
    scenarios = [{"scenario_id": "as is"}, {"scenario_id": "own", **overrides}]
    costs = (1000, 0, 0, 200, 450, 0, 400, 400, 0)
    expected = [
        (
            1,
            "as is",
            'a "b",\nc',
            listing_url(1),
            99_999,
            9999,
            6000,
            *costs,
            600,
            0.8,
            30,
            0.025,
        ),
        (1, "own", 'a "b",\nc', listing_url(1), -15, -1, 0, *costs, 0, 1.1, 0, 0.025),
        (2, "own", "", None, -15, -1, 0, *costs, 0, 1.1, 0, 0.025),
    ]
    lake = make_listings_lake(make_lake, listings, SCENARIOS=scenarios)
    assert_same_rows(investing.export_scenario_inputs(spark, lake), expected)


def test_url_validation_and_lookup_by_id(spark, make_lake):
    valid_url = listing_url("012345678")
    invalid_urls = [
        None,
        "",
        valid_url[:-1],
        f"{valid_url}\n",
        f" {valid_url}",
        valid_url.upper(),
        listing_url(1),
    ]
    urls = [valid_url, f"{valid_url}foto?x=1", *invalid_urls]
    requests = [
        make_calculator_request(n, "POST", url=url, p_id=2)
        for n, url in enumerate(urls)
    ]
    requests += [
        make_calculator_request(20 + n, "GET", p_id=p_id)
        for n, p_id in enumerate([1, 1, 9, None])
    ]
    requests += [requests[0], make_calculator_request(30, "post", url=valid_url)]
    lake = make_listings_lake(
        make_lake, [make_listing(1), make_listing(2)], CALCULATOR_REQUESTS=requests
    )
    expected_validation = [
        (n, url, n < 2, 12_345_678 if n < 2 else None) for n, url in enumerate(urls)
    ]
    assert_same_rows(investing.validate_listing_urls(spark, lake), expected_validation)
    expected_listings = [(1, "Calle mayor, 3", 100_000, 70, "Mataró", listing_url(1))]
    assert_same_rows(investing.lookup_listings(spark, lake), expected_listings)
    assert [
        row.p_id for row in investing.lookup_listings(spark, lake, ids=(2, 9)).collect()
    ] == [2]


def test_top_deals_frontier_and_yield_summary(spark, make_lake):
    listings = [
        make_home_listing(1, 72_000, 50),
        make_home_listing(2, 72_000, 50, estatus=None),
        make_home_listing(3, 72_000, 40),
        make_home_listing(4, 96_000, 80, estatus="Subasta"),
        make_home_listing(5, 120_000, 100),
        make_home_listing(6, 7_200, 5),
        make_home_listing(7, None, 50),
        make_home_listing(8, 50_000, 50, "Unrated"),
        make_home_listing(9, 50_000, 50, None),
    ]
    lake = make_listings_lake(make_lake, listings)
    deals_df = investing.top_deals_per_town(
        spark, lake, per_town=3, assumptions=SIMPLE_ASSUMPTIONS
    )
    expected_deals = [(1, 5, 0.12, 500.0), (2, 1, 0.1, 140.0), (3, 2, 0.1, 140.0)]
    assert_same_rows(deals_df["deal_rank", "p_id", "r_bruta", "c_flow"], expected_deals)
    frontier_df = investing.price_yield_frontier(
        spark, lake, assumptions=SIMPLE_ASSUMPTIONS
    )
    assert_same_rows(frontier_df["p_id", "r_bruta"], [(1, 0.1), (2, 0.1), (4, 0.12)])
    expected_summary = [
        ("premiademar", 7, 6, 0.1, 1 / 12, 5 / 6),
        ("unrated", 1, 0, None, None, None),
    ]
    assert_same_rows(
        investing.town_yield_summary(spark, lake, assumptions=SIMPLE_ASSUMPTIONS),
        expected_summary,
    )


def test_max_offer_price_uses_truncated_loan_amount(spark, make_lake):
    listings = [
        make_home_listing(1, 110_000, 50),
        make_home_listing(2, None, 50),
        make_home_listing(3, 1, 8),
        make_home_listing(4, 1, None),
    ]
    offers_df = investing.max_offer_price(
        spark, make_listings_lake(make_lake, listings), assumptions=SIMPLE_ASSUMPTIONS
    )
    expected = [(1, 110_000, 600, 100_001, -9999), (2, None, 600, 100_001, None)]
    assert_same_rows(offers_df, [*expected, (3, 1, 96, None, None)])


def test_latest_listings_page_count_and_price_per_m2_series(spark, make_lake):
    listings = [
        make_home_listing(1, 300, 2, "Mataró"),
        make_home_listing(2, None, 2, "Granollers"),
        make_home_listing(3, 300, 0, "Mataró"),
        make_home_listing(
            4, 300, 3, "Mataro", fecha_crawl=datetime(2024, 12, 31, 23, 59, 59)
        ),
        make_home_listing(5, -300, 4, "Cabrera de Mar", fecha_crawl=None),
    ]
    lake = make_listings_lake(make_lake, listings)
    assert [row.p_id for row in site.newest_listings(spark, lake, cap=3).collect()] == [
        5,
        3,
        2,
    ]
    assert [site.page_count(spark, lake, page_size=n).first() for n in (4, 5)] == [
        (5, 2),
        (5, 1),
    ]
    expected_prices_per_m2 = [
        (1, "2025-01", 150.0),
        (2, "2025-01", None),
        (4, "2024-12", 100.0),
        (5, None, -75.0),
    ]
    assert_same_rows(
        site.price_per_m2(spark, lake)["p_id", "month_label", "precio_m2"],
        expected_prices_per_m2,
    )
    expected_series = [
        (1, "Mataró", 1, "2025-01", 150.0),
        (2, "Granollers", 2, "2025-01", None),
        (5, "Cabrera de Mar", 4, None, -75.0),
    ]
    assert_same_rows(site.price_per_m2_series(spark, lake), expected_series)


def test_totals_and_histograms(spark, make_lake):
    int32_max = 2**31 - 1
    listings = [
        *(
            make_home_listing(n, price, 1, "A", habitaciones=0)
            for n, price in enumerate([0, 9, 10, 300])
        ),
        *(make_home_listing(n, int32_max, 1, "", habitaciones=None) for n in (4, 5)),
        make_home_listing(6, None, 1, None, habitaciones=-1),
    ]
    lake = make_listings_lake(make_lake, listings)
    expected_totals = [("A", 4, 4, 319), ("", 2, 2, 2 * int32_max), (None, 1, 0, None)]
    assert_same_rows(site.price_by_town(spark, lake), expected_totals)
    expected_bins = [
        ("A", 1, 0.0, 10.0, 2),
        ("A", 2, 10.0, 20.0, 1),
        ("A", 30, 290.0, 300.0, 1),
    ]
    expected_bins.append(("", 1, float(int32_max), float(int32_max), 2))
    assert_same_rows(site.price_per_m2_histogram(spark, lake), expected_bins)
    assert_same_rows(site.rooms_histogram(spark, lake), [(0, 4, 0.8), (-1, 1, 0.2)])


def test_rollup_distinguishes_null_keys_from_subtotals(spark, make_lake):
    null_key_listing = make_home_listing(
        3, 0, 10, None, fecha_crawl=None, habitaciones=None
    )
    lake = make_listings_lake(
        make_lake,
        [
            make_home_listing(1, 100, 10, "Á"),
            make_home_listing(2, 500, 20, "a", habitaciones=2),
            null_key_listing,
        ],
    )
    expected = [
        (0, None, None, None, 3, 2, 300.0, 20.0),
        (1, "a", None, None, 2, 2, 300.0, 20.0),
        (2, "a", "2025-01", None, 2, 2, 300.0, 20.0),
        (3, "a", "2025-01", 3, 1, 1, 100.0, 10.0),
        (3, "a", "2025-01", 2, 1, 1, 500.0, 25.0),
        *((depth, None, None, None, 1, 0, None, None) for depth in (1, 2, 3)),
    ]
    assert_same_rows(site.market_rollup(spark, lake), expected)


def test_comparable_matching_can_be_asymmetric(spark, make_lake):
    listings = [
        make_home_listing(1, 3000, 100),
        make_home_listing(2, 900, 90),
        make_home_listing(3, 3300, 110),
        make_home_listing(4, 0, 100),
    ]
    listings += [
        make_home_listing(5, 1, 100, habitaciones=2),
        make_home_listing(6, 1, 100, habitaciones=None),
    ]
    expected = [
        (1, 2, 20.0, 2000.0, 1.5),
        (2, 0, None, None, None),
        (3, 1, 30.0, 3300.0, 1.0),
        (5, 0, None, None, None),
    ]
    valuations_df = market.comparable_valuation(
        spark, make_listings_lake(make_lake, listings)
    )
    assert_same_rows(valuations_df.drop("town_key"), expected)


def test_outliers_are_strictly_outside_iqr_fences(spark, make_lake):
    middle_prices = [100, 100, 110, 110, 120]
    prices_by_town = {
        "a": [70, *middle_prices, 150, 151],
        "b": [69, *middle_prices, 120, 120],
        "few": [1, *middle_prices, 999],
    }
    listing_values = [
        (town, price)
        for town, prices in prices_by_town.items()
        for price in [*prices, None, 0]
    ]
    lake = make_listings_lake(
        make_lake,
        [
            make_home_listing(n, price, 1, town)
            for n, (town, price) in enumerate(listing_values)
        ],
    )
    expected = [
        (7, "a", 151.0, 100.0, 120.0, "high"),
        (10, "b", 69.0, 100.0, 120.0, "low"),
    ]
    assert_same_rows(market.price_outliers(spark, lake), expected)


def test_status_discounts(spark, make_lake):
    listing_values = [
        ("a", "", 100),
        ("a", None, 300),
        ("a", "", 0),
        ("b", "Subasta", 70),
    ]
    listing_values += [("a", "Ocupado", price) for price in (50, 50, 999)]
    listings = [
        make_home_listing(n, price, 1, town, estatus=status)
        for n, (town, status, price) in enumerate(listing_values)
    ]
    expected = [
        ("a", "Ocupado", 3, 50.0, 2, 200.0, 0.25),
        ("b", "Subasta", 1, 70.0, 0, None, None),
    ]
    assert_same_rows(
        market.status_discounts(spark, make_listings_lake(make_lake, listings)),
        expected,
    )
