"""Filters and derived columns shared by the reports on stored listings."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from pisolake.functions.adverts import DEFAULT_STATUS
from pisolake.functions.dates import month_label
from pisolake.operators.scoring import add_town_keys

# Prices and areas below these thresholds are placeholders rather than real offers.
MIN_PLAUSIBLE_PRICE = 10_000
MIN_PLAUSIBLE_AREA = 10


@dataclass(frozen=True)
class ScreeningCriteria:
    """Criteria a home must meet to be shortlisted. Towns are identified by `town_key`."""

    town_keys: tuple[str, ...] = (
        "mataro",
        "premiademar",
        "granollers",
        "argentona",
        "santpoldemar",
        "canetdemar",
        "caldesdestrac",
        "arenysdemar",
    )
    max_price: int = 120_000
    min_rooms: int = 2
    min_floor: int = 1

    def are_met(self) -> Column:
        return (
            col("town_key").isin(*self.town_keys)
            & (col("precio") <= self.max_price)
            & (col("habitaciones") >= self.min_rooms)
            & (col("planta") >= self.min_floor)
        )


DEFAULT_CRITERIA = ScreeningCriteria()


def screen_listings(
    listings: DataFrame, criteria: ScreeningCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Add `town_key` and keep listings that meet the criteria. Null values fail any criterion."""
    return add_town_keys(listings).filter(criteria.are_met())


def filter_towns(listings: DataFrame, towns: Iterable[str]) -> DataFrame:
    """Keep listings whose `poblacion` exactly matches one of the given towns."""
    return listings.filter(col("poblacion").isin(list(towns)))


def lookup_listings(listings: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Return the calculator's input columns for each given `p_id`. Unknown ids are ignored."""
    projected = listings.select(
        "p_id", "nombre", "precio", "metros", "poblacion", "url"
    )
    if isinstance(ids, DataFrame):
        return projected.join(ids.select("p_id").distinct(), "p_id", "left_semi")
    return projected.filter(col("p_id").isin(list(ids)))


def add_month_label(listings: DataFrame) -> DataFrame:
    """Add `month_label`, the month in which a listing was last seen."""
    return listings.withColumn("month_label", month_label(col("fecha_crawl")))


def add_price_per_m2(listings: DataFrame) -> DataFrame:
    """Keep listings with a positive area and add `precio_m2`, which is null without a price."""
    with_area = listings.filter(col("metros") > 0)
    return with_area.withColumn("precio_m2", try_divide("precio", "metros"))


def is_priced() -> Column:
    """Return whether both price and area are positive."""
    return (col("precio") > 0) & (col("metros") > 0)


def stored_status() -> Column:
    """Return a listing's `estatus`, defaulting to vacant when null."""
    return coalesce("estatus", lit(DEFAULT_STATUS))


def priced_homes(listings: DataFrame) -> DataFrame:
    """Keep listings with a town and a positive price and area, adding `town_key` and `precio_m2`."""
    return add_town_keys(
        add_price_per_m2(listings.filter(is_priced() & isnotnull("poblacion")))
    )
