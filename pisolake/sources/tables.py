"""Data lake table definitions: schemas, keys and column constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Reading with its explicit schema avoids a schema inference scan.

    In a source table, rows with the same `key` are redelivered duplicates. In a job-maintained
    table the key is unique. New rows are validated against `required`, `int32` and `max_lengths`.
    Output files are partitioned by `partition_by` and sorted by `sort_by` to enable data skipping
    on those columns, and have Bloom filters on the `probed_by` columns.
    Rows of an `append_only` table are never updated, so its files are never rewritten.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    file_format: str = "parquet"
    required: tuple[str, ...] = ()
    int32: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    probed_by: tuple[str, ...] = ()
    append_only: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def stored_as(self, file_format: str) -> "Table":
        """Return this table in the given file format, suffixing its name if the format differs."""
        if file_format == self.file_format:
            return self
        return replace(self, name=f"{self.name}_{file_format}", file_format=file_format)


# Ordering columns for listing observations. Together they also form a card's key.
OBSERVATION_ORDER = ("fetched_at", "page_url", "card_pos")

_OBSERVATION_SCHEMA = "page_url string, fetched_at timestamp_ntz, card_pos int"
_CARD_SCHEMA = (
    f"{_OBSERVATION_SCHEMA}, href string, title string, price_text string, details array<string>, "
    "description string, crawl_id string, municipio_id bigint"
)
_LISTING_VALUES_SCHEMA = (
    "nombre string, fecha_crawl timestamp_ntz, precio int, metros int, habitaciones int, "
    "planta int, ascensor int, poblacion string, url string, descripcion string, estatus string"
)
_LISTING_SCHEMA = f"p_id bigint, {_LISTING_VALUES_SCHEMA}"

# Source tables populated by the crawler, the site and analysts.

RESULT_PAGES = Table(
    "result_pages",
    "url string, html string, fetched_at timestamp_ntz, crawl_id string",
    key=("url", "fetched_at"),
)
# Result pages at ingestion. Spark stores malformed JSON lines in `_corrupt_record`.
RAW_RESULT_PAGES = replace(
    RESULT_PAGES, schema=f"{RESULT_PAGES.schema}, _corrupt_record string"
)
DETAIL_PAGES = Table(
    "detail_pages",
    "url string, html string, fetched_at timestamp_ntz",
    key=("url", "fetched_at"),
)
CARDS = Table("cards", _CARD_SCHEMA, key=OBSERVATION_ORDER)
TOWN_REQUESTS = Table(
    "town_requests", "seq bigint, nombre string, url string", key=("seq",)
)
ACTIVATION_REQUESTS = Table(
    "activation_requests", "municipio_id bigint, spider_name string"
)
DISCOVERED_URLS = Table("discovered_urls", "url string")
CALCULATOR_REQUESTS = Table(
    "calculator_requests",
    "request_id bigint, requested_at timestamp_ntz, http_method string, p_id bigint, url string",
    key=("request_id",),
)
STATUS_CHECKS = Table(
    "status_checks",
    "check_id bigint, p_id bigint, checked_at timestamp_ntz, finding string",
    key=("check_id",),
)
RENT_RATES = Table("rent_rates", "town_key string, rent_m2 double", key=("town_key",))
SCENARIOS = Table(
    "scenarios",
    "scenario_id string, p_compra bigint, reforma bigint, notaria bigint, registro bigint, "
    "agencia bigint, tasacion bigint, ibi bigint, basuras bigint, comunidad bigint, "
    "seguros bigint, alquiler bigint, plazo bigint, financiado double, intereses_anuales double",
    key=("scenario_id",),
)

# Tables maintained by the jobs.

LISTINGS = Table(
    "propiedades",
    _LISTING_SCHEMA,
    key=("p_id",),
    required=("p_id",),
    int32=("p_id", "precio", "metros", "habitaciones", "planta"),
    max_lengths={
        "nombre": 255,
        "poblacion": 255,
        "url": 255,
        "descripcion": 4000,
        "estatus": 255,
    },
    sort_by=("poblacion", "fecha_crawl"),
    probed_by=("p_id",),
)
# Listings with each row's originating observation, which is null for rows from the source table.
LISTINGS_WITH_LINEAGE = replace(
    LISTINGS, schema=f"{_LISTING_SCHEMA}, {_OBSERVATION_SCHEMA}"
)
# The schema written by merges. The digest allows change detection without reading the full row.
MERGED_LISTINGS = replace(
    LISTINGS, schema=f"{LISTINGS_WITH_LINEAGE.schema}, digest bigint"
)
TOWNS = Table(
    "municipios",
    "id bigint, nombre string, url string, spider_name string, created_at timestamp_ntz",
    key=("id",),
    required=("url", "spider_name"),
    max_lengths={"nombre": 255, "url": 500, "spider_name": 100},
)
ACTIVATIONS = Table(
    "start_urls",
    "id bigint, municipio_id bigint, spider_name string, created_at timestamp_ntz",
    key=("id",),
    required=("municipio_id", "spider_name"),
    max_lengths={"spider_name": 100},
)

# Quarantine tables: full rejected records with their rejection reason.

REFUSED_CARDS = Table(
    "refused_cards",
    f"{_CARD_SCHEMA}, p_id bigint, reject_reason string",
    key=OBSERVATION_ORDER,
)
REFUSED_PAGES = Table(
    "refused_pages",
    f"digest string, {RESULT_PAGES.schema}, source_line string, reject_reason string",
    key=("digest",),
)
REFUSED_DETAIL_PAGES = Table(
    "refused_detail_pages", f"{DETAIL_PAGES.schema}, reject_reason string"
)
REFUSED_TOWN_REQUESTS = Table(
    "refused_town_requests", f"{TOWN_REQUESTS.schema}, reject_reason string"
)
REFUSED_ACTIVATIONS = Table(
    "refused_activation_requests", f"{ACTIVATION_REQUESTS.schema}, reject_reason string"
)
REFUSED_URLS = Table(
    "refused_discovered_urls", f"{DISCOVERED_URLS.schema}, reject_reason string"
)

# Batch job outputs.

OBSERVATIONS = Table(
    "observations",
    f"{_OBSERVATION_SCHEMA}, crawl_id string, municipio_id bigint, {_LISTING_SCHEMA}",
    key=OBSERVATION_ORDER,
    sort_by=("fetched_at",),
)
LISTING_HISTORY = Table(
    "listing_history",
    "p_id bigint, version_no int, precio int, estatus string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, observations bigint",
    key=("p_id", "version_no"),
    sort_by=("p_id", "version_no"),
)
CHANGE_FEED = Table(
    "listing_changes",
    "run_date date, p_id bigint, change_type string, changed_columns array<string>, "
    f"{_LISTING_VALUES_SCHEMA}",
    key=("run_date", "p_id"),
    partition_by=("run_date",),
    sort_by=("p_id",),
    append_only=True,
)
WITHDRAWN_LISTINGS = replace(LISTINGS, name="withdrawn_listings")
REMAINING_LISTINGS = replace(LISTINGS, name="remaining_listings")
SCORED_LISTINGS = Table(
    "scored_listings",
    "p_id bigint, precio int, metros int, town_key string, itp bigint, total_compra bigint, "
    "total_gastos bigint, alquiler bigint, hipoteca bigint, a_aportar bigint, cuota double, "
    "cuota_intereses double, cuota_amortizacion double, r_bruta double, r_neta double, "
    "c_flow double, c_oncash double, roce double, score_status string",
    key=("p_id",),
)
_CALCULATOR_INPUTS_SCHEMA = (
    "nombre string, url string, p_compra bigint, itp bigint, reforma bigint, notaria bigint, "
    "registro bigint, agencia bigint, tasacion bigint, ibi bigint, basuras bigint, "
    "comunidad bigint, seguros bigint, otros_gastos bigint, alquiler bigint, financiado double, "
    "plazo bigint, intereses_anuales double"
)
CALCULATOR_INPUTS = Table(
    "calculator_inputs", f"p_id bigint, {_CALCULATOR_INPUTS_SCHEMA}", key=("p_id",)
)
SCENARIO_INPUTS = Table(
    "scenario_inputs",
    f"p_id bigint, scenario_id string, {_CALCULATOR_INPUTS_SCHEMA}",
    key=("p_id", "scenario_id"),
)
BOARD = Table(
    "board",
    "board_rank int, page int, p_id bigint, nombre string, fecha_crawl timestamp_ntz, precio int, "
    "metros int, poblacion string, url string, estatus string, price_label string, "
    "yield_pct double, total_listings bigint, total_pages bigint",
    key=("p_id",),
)

# Streaming job outputs.

DEAL_ALERTS = Table(
    "deal_alerts",
    "p_id bigint, fetched_at timestamp_ntz, town_key string, precio int, metros int, "
    "r_bruta double, c_flow double",
    key=("p_id",),
)
PRICE_LEVELS = Table(
    "price_levels",
    "p_id bigint, peak_price int, current_price int, cut int, cut_share double, "
    "last_seen_at timestamp_ntz",
    key=("p_id",),
)
FETCH_VERDICTS = Table(
    "fetch_verdicts",
    "municipio_id bigint, page_url string, fetched_at timestamp_ntz, block bigint, "
    "fetch_date date, accepted bigint, refused bigint",
    key=("fetch_date", "municipio_id", "page_url", "fetched_at", "block"),
    partition_by=("fetch_date",),
)
DAILY_ACTIVITY = Table(
    "daily_activity",
    "municipio_id bigint, fetch_date date, fetches bigint, cards bigint, accepted bigint, "
    "refused bigint",
    key=("municipio_id", "fetch_date"),
)
DAILY_LOOKUPS = Table(
    "daily_lookups",
    "p_id bigint, lookup_date date, block bigint, requests bigint",
    key=("p_id", "lookup_date", "block"),
    partition_by=("lookup_date",),
)
CALCULATOR_DEMAND = Table(
    "calculator_demand",
    "town_key string, window_start date, requests bigint, listings bigint",
    key=("town_key", "window_start"),
)
