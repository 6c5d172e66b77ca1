"""Answer investment calculator requests from stored listings or fetched detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from pisolake.functions.urls import PORTAL_HOST, extract_detail_page_id
from pisolake.operators.extraction import extract_details
from pisolake.operators.scenarios import score_scenarios
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions, score_homes
from pisolake.scaling.heavy_keys import is_heavy_key, salted_lookup
from pisolake.scaling.ordering import as_of_join
from pisolake.sources.scratch import write_scratch_table
from pisolake.sources.tables import SCORED_LISTINGS

# A request specifies either a stored listing ID or a detail page URL.
BY_ID, BY_URL = "GET", "POST"

_HOME_COLUMNS = ("nombre", "precio", "metros", "poblacion")
_SCORE_COLUMNS = (
    "town_key",
    "alquiler",
    "r_bruta",
    "r_neta",
    "c_flow",
    "c_oncash",
    "roce",
)


def filter_id_lookups(requests: DataFrame) -> DataFrame:
    """Return the requests that look up a listing by ID."""
    return requests.filter((col("http_method") == BY_ID) & isnotnull("p_id"))


def validate_listing_urls(requests: DataFrame, host: str = PORTAL_HOST) -> DataFrame:
    """Flag whether each submitted URL is a portal detail page and extract its listing ID."""
    submitted = requests.filter(col("http_method") == BY_URL).select(
        "request_id", "url"
    )
    listing_id = extract_detail_page_id(col("url"), host)
    return submitted.distinct().withColumns(
        {"is_valid": listing_id.isNotNull(), "listing_id": listing_id}
    )


def find_invalid_detail_pages(pages: DataFrame, host: str = PORTAL_HOST) -> DataFrame:
    """Return the distinct fetched pages whose URL is not a valid listing URL."""
    invalid = pages.filter(isnull(extract_detail_page_id(col("url"), host)))
    return invalid.distinct().withColumn("reject_reason", lit("invalid_url"))


def extract_detail_homes(pages: DataFrame, host: str = PORTAL_HOST) -> DataFrame:
    """Extract the home from each detail page with a valid URL, using `town_key` as `poblacion`."""
    listing_id = extract_detail_page_id(col("url"), host)
    details = extract_details(pages.filter(listing_id.isNotNull()))
    return details.withColumn("p_id", listing_id).withColumnRenamed(
        "town_key", "poblacion"
    )


def score_detail_pages(
    pages: DataFrame,
    rates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    host: str = PORTAL_HOST,
) -> DataFrame:
    """Score the home in each distinct detail page fetch, without storing it."""
    scored = score_homes(
        extract_detail_homes(pages, host).distinct(), rates, assumptions
    )
    return scored.select(
        "url", "fetched_at", "p_id", "nombre", *SCORED_LISTINGS.columns[1:]
    )


def score_detail_scenarios(
    pages: DataFrame,
    rates: DataFrame,
    scenarios: DataFrame,
    defaults: Assumptions = DEFAULT_ASSUMPTIONS,
    host: str = PORTAL_HOST,
) -> DataFrame:
    """Score the home in each distinct detail page fetch under every what-if scenario."""
    passthrough_columns = (
        "url",
        "fetched_at",
        "scenario_id",
        "p_id",
        "nombre",
        "precio",
        "metros",
        "town_key",
    )
    homes = extract_detail_homes(pages, host).distinct()
    return score_scenarios(homes, rates, scenarios, defaults, passthrough_columns)


def answer_requests(
    requests: DataFrame,
    listings: DataFrame,
    pages: DataFrame,
    rates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    host: str = PORTAL_HOST,
) -> DataFrame:
    """Return one response per request: the scored home if `found`, else only the failure reason.

    URL requests use the latest page fetched as of the request time. Only requested pages are
    parsed.
    """
    method = col("http_method")
    id_responses = _answer_id_requests(requests.filter(method == BY_ID), listings)
    url_requests = requests.filter(method == BY_URL)
    requested_pages = pages.join(
        write_scratch_table(url_requests.select("url").distinct()), "url", "left_semi"
    )
    url_responses = _answer_url_requests(
        url_requests, extract_detail_homes(requested_pages, host), host
    )
    unsupported = requests.filter(~method.isin(BY_ID, BY_URL)).select(
        "request_id", lit("bad_method").alias("outcome")
    )
    responses = id_responses.unionByName(url_responses).unionByName(
        unsupported.distinct(), allowMissingColumns=True
    )
    return score_homes(responses, rates, assumptions).select(
        "request_id",
        "outcome",
        "nombre",
        "precio",
        "metros",
        "url",
        *_SCORE_COLUMNS,
        when(col("outcome") == "found", col("score_status")).alias("score_status"),
    )


def _answer_id_requests(requests: DataFrame, listings: DataFrame) -> DataFrame:
    homes = listings.select("p_id", struct(*_HOME_COLUMNS, "url").alias("home"))
    outcome = (
        when(isnull("p_id"), "missing_id")
        .when(isnull("home"), "not_found")
        .otherwise("found")
    )
    lookups = requests.select("request_id", "p_id")
    joined = salted_lookup(
        lookups.distinct(), homes, "p_id", is_heavy_key(lookups, "p_id"), "request_id"
    )
    return joined.select("request_id", outcome.alias("outcome"), "home.*")


def _answer_url_requests(requests: DataFrame, homes: DataFrame, host: str) -> DataFrame:
    joined = as_of_join(
        requests.select("request_id", "url", "requested_at").distinct(),
        homes.select("url", "fetched_at", *_HOME_COLUMNS),
        key="url",
        at="requested_at",
        order=["fetched_at"],
        name="home",
    )
    outcome = (
        when(isnotnull("home"), "found")
        .when(isnull(extract_detail_page_id(col("url"), host)), "invalid_url")
        .otherwise("not_fetched")
    )
    return joined.select(
        "request_id",
        outcome.alias("outcome"),
        *(f"home.{name}" for name in _HOME_COLUMNS),
        when(isnotnull("home"), col("url")).alias("url"),
    )
