"""Jobs that score properties as buy-to-let investments."""

from pyspark.sql import DataFrame, SparkSession

from pisolake.functions.urls import PORTAL_HOST
from pisolake.operators import (
    calculator,
    deals,
    financing,
    listings,
    matching,
    scenarios,
    scoring,
)
from pisolake.operators.listings import DEFAULT_CRITERIA, ScreeningCriteria
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions
from pisolake.sources import tables
from pisolake.sources.exports import MAX_SPREADSHEET_ROWS, export_files
from pisolake.sources.files import read_files
from pisolake.sources.lake import Lake


def screen_listings(
    spark: SparkSession, lake: str, *, criteria: ScreeningCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Shortlist listings in the target towns that meet the price, area and floor criteria."""
    return listings.screen_listings(
        Lake(spark, lake).read(tables.LISTINGS), criteria
    ).select(
        "p_id",
        "town_key",
        "nombre",
        "poblacion",
        "precio",
        "metros",
        "habitaciones",
        "planta",
        "estatus",
        "url",
    )


def estimate_rents(spark: SparkSession, lake: str) -> DataFrame:
    """Return each listing's town key and monthly rent, estimated from the town's rent rate."""
    rent_estimates = scoring.estimate_rents(
        *_read_listings_and_rates(Lake(spark, lake))
    )
    return rent_estimates.select("p_id", "town_key", "rent_m2", "alquiler")


def score_listings(
    spark: SparkSession,
    lake: str,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Publish costs, rent, mortgage, yields and cash returns for every stored listing."""
    store = Lake(spark, lake, output)
    return store.publish(
        tables.SCORED_LISTINGS, _score_stored_listings(store, assumptions)
    )


def investment_report(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build the calculator report for every scorable listing, with values rounded for display."""
    return scoring.build_investment_report(
        _score_stored_listings(Lake(spark, lake), assumptions), assumptions
    )


def export_calculator_inputs(
    spark: SparkSession,
    lake: str,
    *,
    folder: str | None = None,
    file_format: str = "csv",
    rows_per_file: int = MAX_SPREADSHEET_ROWS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Export every scorable listing's calculator inputs as flat files for a spreadsheet.

    Files go to a dedicated `folder`, by default exports/calculator_inputs_<format> under the output
    path. Each file fits in one sheet, and a rerun atomically replaces the previous export.
    """
    store = Lake(spark, lake, output)
    inputs = scoring.build_calculator_inputs(
        *_read_listings_and_rates(store), assumptions
    )
    return _export(
        store, tables.CALCULATOR_INPUTS, inputs, folder, file_format, rows_per_file
    )


def export_scenario_inputs(
    spark: SparkSession,
    lake: str,
    *,
    scenario_files: str | None = None,
    folder: str | None = None,
    file_format: str = "csv",
    rows_per_file: int = MAX_SPREADSHEET_ROWS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Export calculator inputs per listing and scenario, including price and rent overrides.

    Scenarios are read from the lake unless Parquet `scenario_files` are given. Files go to `folder`,
    by default exports/scenario_inputs_<format> under the output path, and a rerun replaces them.
    """
    store = Lake(spark, lake, output)
    scenarios_df = read_files(
        spark, tables.SCENARIOS, scenario_files or store.feed(tables.SCENARIOS)
    )
    inputs = scenarios.build_scenario_inputs(
        *_read_listings_and_rates(store), scenarios_df, assumptions
    )
    return _export(
        store, tables.SCENARIO_INPUTS, inputs, folder, file_format, rows_per_file
    )


def score_scenarios(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Score every listing under every what-if scenario, with `assumptions` as the defaults."""
    return _score_stored_scenarios(Lake(spark, lake), assumptions).drop("town_key")


def scenario_stress_summary(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Summarize the count and monthly losses of loss-making listings by scenario and town."""
    return scenarios.summarize_stress_scenarios(
        _score_stored_scenarios(Lake(spark, lake), assumptions)
    )


def validate_listing_urls(
    spark: SparkSession, lake: str, *, host: str = PORTAL_HOST
) -> DataFrame:
    """Check whether each URL submitted to the calculator points to a listing on the portal."""
    requests = Lake(spark, lake).read(tables.CALCULATOR_REQUESTS)
    return calculator.validate_listing_urls(requests, host)


def lookup_listings(
    spark: SparkSession, lake: str, *, ids: tuple[int, ...] = ()
) -> DataFrame:
    """Look up stored listings by ID, defaulting to all IDs in the calculator requests."""
    store = Lake(spark, lake)
    requested_ids = ids or calculator.filter_id_lookups(
        store.read(tables.CALCULATOR_REQUESTS)
    )
    return listings.lookup_listings(store.read(tables.LISTINGS), requested_ids)


def score_detail_pages(
    spark: SparkSession,
    lake: str,
    *,
    host: str = PORTAL_HOST,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Score properties directly from their detail pages, quarantining pages with invalid URLs."""
    store = Lake(spark, lake, output)
    return calculator.score_detail_pages(
        *_load_detail_pages_and_rates(store, host), assumptions, host
    )


def score_detail_scenarios(
    spark: SparkSession,
    lake: str,
    *,
    host: str = PORTAL_HOST,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Score each detail page under every scenario, whether or not its listing is stored."""
    store = Lake(spark, lake, output)
    (pages, rates), scenarios_df = _load_detail_pages_and_rates(
        store, host
    ), store.read(tables.SCENARIOS)
    return calculator.score_detail_scenarios(
        pages, rates, scenarios_df, assumptions, host
    )


def answer_calculator_requests(
    spark: SparkSession,
    lake: str,
    *,
    host: str = PORTAL_HOST,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Resolve each calculator request by ID or URL and return its scores or a failure reason."""
    store = Lake(spark, lake)
    return calculator.answer_requests(
        store.read(tables.CALCULATOR_REQUESTS),
        store.read(tables.LISTINGS),
        store.read_spread(tables.DETAIL_PAGES),
        store.read(tables.RENT_RATES),
        assumptions,
        host,
    )


def top_deals_per_town(
    spark: SparkSession,
    lake: str,
    *,
    per_town: int = 10,
    criteria: ScreeningCriteria = DEFAULT_CRITERIA,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the highest-yielding vacant properties on the shortlist in each target town."""
    return deals.get_top_deals(
        _score_stored_listings(Lake(spark, lake), assumptions), per_town, criteria
    )


def select_portfolio(
    spark: SparkSession,
    lake: str,
    *,
    budget: int = 1_000_000,
    tolerance: float = 0.01,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Select the properties that maximize monthly cash flow within a cash `budget` in euros.

    At most one listing per duplicate group is selected, and the total is within the relative
    `tolerance` of the optimum. Every property must require a positive cash investment.
    """
    store = Lake(spark, lake)
    duplicates = matching.find_duplicate_groups(store.read(tables.LISTINGS))
    return deals.select_portfolio(
        _score_stored_listings(store, assumptions), duplicates, budget, tolerance
    )


def price_yield_frontier(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the listings on each town's Pareto frontier of price and gross yield."""
    return deals.compute_price_yield_frontier(
        _score_stored_listings(Lake(spark, lake), assumptions)
    )


def town_yield_summary(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Summarize each town's median yields and share of listings whose rent covers their costs."""
    return deals.summarize_town_yields(
        _score_stored_listings(Lake(spark, lake), assumptions)
    )


def max_offer_price(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the highest offer price for each listing that keeps cash flow non-negative."""
    rent_estimates = scoring.estimate_rents(
        *_read_listings_and_rates(Lake(spark, lake))
    )
    return financing.compute_max_offer_price(rent_estimates, assumptions)


def amortization_schedule(
    spark: SparkSession,
    lake: str,
    *,
    criteria: ScreeningCriteria = DEFAULT_CRITERIA,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute annual interest, principal and outstanding balance for each shortlisted listing."""
    shortlist = listings.screen_listings(
        Lake(spark, lake).read(tables.LISTINGS), criteria
    )
    return financing.build_amortization_schedule(shortlist, assumptions)


def investment_irr(
    spark: SparkSession,
    lake: str,
    *,
    years_held: int = 10,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the internal rate of return of buying, letting and selling each property at cost."""
    scored = _score_stored_listings(Lake(spark, lake), assumptions)
    return financing.compute_investment_irr(scored, years_held, assumptions)


def break_even_interest(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the mortgage rate at which each listing's rent equals its payment and running costs."""
    return financing.compute_break_even_interest(
        _score_stored_listings(Lake(spark, lake), assumptions), assumptions
    )


def _read_listings_and_rates(store: Lake) -> tuple[DataFrame, DataFrame]:
    return store.read(tables.LISTINGS), store.read(tables.RENT_RATES)


def _load_detail_pages_and_rates(store: Lake, host: str) -> tuple[DataFrame, DataFrame]:
    """Read detail pages and rent rates, and write pages with invalid URLs to a quarantine table."""
    invalid_pages = calculator.find_invalid_detail_pages(
        store.read(tables.DETAIL_PAGES), host
    )
    store.commit({tables.REFUSED_DETAIL_PAGES: invalid_pages})
    return store.read_spread(tables.DETAIL_PAGES), store.read(tables.RENT_RATES)


def _export(
    store: Lake,
    table: tables.Table,
    df: DataFrame,
    folder: str | None,
    file_format: str,
    rows_per_file: int,
) -> DataFrame:
    folder = folder or f"{store.output}/exports/{table.name}_{file_format}"
    return export_files(df, table, folder, file_format, rows_per_file)


def _score_stored_listings(store: Lake, assumptions: Assumptions) -> DataFrame:
    return scoring.score_homes(*_read_listings_and_rates(store), assumptions)


def _score_stored_scenarios(store: Lake, assumptions: Assumptions) -> DataFrame:
    scenarios_df = store.read(tables.SCENARIOS)
    return scenarios.score_scenarios(
        *_read_listings_and_rates(store), scenarios_df, assumptions
    )
