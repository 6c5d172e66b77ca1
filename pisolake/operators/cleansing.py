"""Convert raw cards into typed, validated listing observations.

Every step only adds columns, so the steps work in both batch and streaming queries, need no
shuffle, and are pruned by Spark when their output is unused.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    when,
    zeroifnull,
)

from pisolake.functions import adverts
from pisolake.functions.dates import truncate_to_seconds
from pisolake.functions.text import strip
from pisolake.functions.urls import (
    extract_last_segment_id,
    extract_second_last_segment_id,
)
from pisolake.operators.validation import refused, find_constraint_violation
from pisolake.scaling.rows import filter_without_pushdown
from pisolake.sources.tables import LISTINGS, REFUSED_CARDS, OBSERVATION_ORDER

# Homes above this floor are not worth storing unless the building has a lift.
MAX_WALK_UP_FLOOR = 3

_NUMERIC_COLUMNS = ("precio", "metros", "habitaciones", "planta")
# These raw fields only cause a rejection by exceeding a limit, which takes at least this many bytes.
_LENGTH_CHECK_THRESHOLDS = {
    "title": min(LISTINGS.max_lengths["nombre"], LISTINGS.max_lengths["poblacion"]),
    "description": LISTINGS.max_lengths["descripcion"],
    "price_text": len(str(2**31)),
}


def derive_listing_ids(cards: DataFrame) -> DataFrame:
    """Add `url`, the listing's `p_id`, and `alt_p_id` for links with a query string after the ID."""
    href = col("href")
    return cards.withColumns(
        {
            "url": href,
            "p_id": extract_last_segment_id(href),
            "alt_p_id": extract_second_last_segment_id(href),
        }
    )


def split_titles(cards: DataFrame) -> DataFrame:
    """Split the title into the town (`poblacion`) and `raw_name`, and add the cleaned `nombre`."""
    title = coalesce("title", lit(""))
    suffix = col("_suffix")
    town = nullif(strip(adverts.strip_separator(suffix)), lit(""))
    parts = {
        "raw_name": strip(left(title, length(title) - length(suffix))),
        "poblacion": coalesce(town, lit(adverts.UNKNOWN_TOWN)),
    }
    return (
        cards.withColumn("_suffix", adverts.extract_town_suffix(title))
        .withColumns(parts)
        .withColumn("nombre", adverts.display_name(col("raw_name")))
        .drop("_suffix")
    )


def parse_figures(cards: DataFrame) -> DataFrame:
    """Parse price, area, rooms, floor and lift. Numeric fields stay bigint until validated."""
    details, notes = col("details"), col("_notes")
    parsed_columns = {
        "precio": adverts.price(col("price_text")),
        "metros": adverts.extract_area(details),
        "habitaciones": adverts.extract_rooms(details),
        "planta": adverts.extract_floor(notes),
        "ascensor": adverts.extract_lift_flag(notes),
    }
    with_notes = cards.withColumn("_notes", adverts.extract_building_notes(details))
    return with_notes.withColumns(parsed_columns).drop("_notes")


def classify_status(cards: DataFrame) -> DataFrame:
    """Add the cleaned `descripcion` and the `estatus` derived from it."""
    return (
        cards.withColumn("descripcion", adverts.clean_description(col("description")))
        .withColumn("estatus", lower("descripcion"))
        .withColumn("estatus", adverts.status(col("estatus")))
    )


def infer_lifts(cards: DataFrame) -> DataFrame:
    """Add `lift`: 1 with a lift, 0 without, and 2 if the advert does not specify."""
    return cards.withColumn(
        "lift", adverts.extract_lift_status(col("details"), col("description"))
    )


def normalize_cards(cards: DataFrame) -> DataFrame:
    """Add all columns of the listings table to raw cards."""
    return (
        cards.transform(derive_listing_ids)
        .transform(split_titles)
        .transform(parse_figures)
        .transform(classify_status)
        .withColumn("fecha_crawl", truncate_to_seconds(col("fetched_at")))
    )


def is_walk_up(floor: Column, lift: Column) -> Column:
    """Check whether a home is above `MAX_WALK_UP_FLOOR` with no lift. Null inputs count as 0."""
    return (zeroifnull(floor) > MAX_WALK_UP_FLOOR) & (
        zeroifnull(lift) == adverts.NO_LIFT
    )


def check_cards(cards: DataFrame) -> DataFrame:
    """Normalize cards and add `reject_reason`, which is null for valid cards."""
    values = {name: col(name) for name in (*LISTINGS.int32, "poblacion", "url")}
    # Only long raw text can exceed the length limit once cleaned, so jobs that don't use these two
    # columns only clean the few long values.
    for name, raw, clean in (
        ("nombre", col("raw_name"), adverts.display_name),
        ("descripcion", col("description"), adverts.clean_description),
    ):
        values[name] = when(octet_length(raw) >= LISTINGS.max_lengths[name], clean(raw))
    validated = normalize_cards(cards).withColumn(
        "reject_reason", _reject_reason(values)
    )
    return validated.withColumns(
        {name: col(name).try_cast("int") for name in _NUMERIC_COLUMNS}
    )


def card_verdicts(cards: DataFrame) -> DataFrame:
    """Return each card's `municipio_id`, observation ordering columns and `reject_reason`.

    For jobs that need no cleaned values. Text too short to exceed a limit is nulled, not parsed.
    """
    long_text_columns = {
        name: when(octet_length(name) >= min_bytes, col(name))
        for name, min_bytes in _LENGTH_CHECK_THRESHOLDS.items()
    }
    validated = check_cards(cards.withColumns(long_text_columns))
    return validated.select("municipio_id", *OBSERVATION_ORDER, "reject_reason")


def get_valid_observations(
    cards: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Select `columns` from the valid cards that satisfy `condition`.

    Redelivered cards are not deduplicated, because that requires a shuffle and most aggregates are
    unaffected. Call `distinct` on the result if duplicates would be counted. `cards` may also be
    published observations, which are not cleaned again.
    """
    if "href" not in cards.columns:
        return (cards if condition is None else cards.filter(condition)).select(
            *columns
        )
    predicate = isnull("reject_reason")
    if condition is not None:
        predicate &= condition
    return filter_without_pushdown(check_cards(cards), predicate).select(*columns)


def get_rejected_cards(cards: DataFrame) -> DataFrame:
    """Return the distinct rejected cards with all raw fields and their `reject_reason`."""
    return refused(check_cards(cards)).select(REFUSED_CARDS.columns).distinct()


def audit_listings(listings: DataFrame) -> DataFrame:
    """Return the stored listings that fail the current card validation rules."""
    reason = _reject_reason({name: col(name) for name in LISTINGS.columns})
    return refused(listings.withColumn("reject_reason", reason))


def _reject_reason(values: Mapping[str, Column]) -> Column:
    return (
        when(isnull("p_id"), "no_id")
        .when(is_walk_up(col("planta"), col("ascensor")), "walk_up")
        .otherwise(find_constraint_violation(LISTINGS, values))
    )
