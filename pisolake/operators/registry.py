"""Maintain the registry of town searches and their per-spider activations."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
    zeroifnull,
)

from pisolake.operators.validation import filter_accepted, enforce_schema, refused
from pisolake.scaling.ordering import add_global_row_number
from pisolake.sources.tables import ACTIVATIONS, TOWNS

# The spider that scrapes listings, and the one that discovers town searches.
LISTING_SPIDER = "propiedades"
DISCOVERY_SPIDER = "municipios"


class UpdateResult(NamedTuple):
    """The full registry table after an update, and the rejected requests."""

    table: DataFrame
    refused: DataFrame


def assign_ids(
    existing: DataFrame,
    new_rows: DataFrame,
    key_cols: list[str],
    now: datetime | None = None,
) -> DataFrame:
    """Assign new rows a `created_at` and sequential ids after the maximum, ordered by `key_cols`."""
    created_at = (
        localtimestamp() if now is None else lit(now.isoformat()).cast("timestamp_ntz")
    )
    first_id = existing.agg(zeroifnull(F.max("id")) + 1).scalar()
    numbered = add_global_row_number(
        new_rows.withColumn("created_at", created_at), key_cols, "id"
    )
    return numbered.withColumn("id", col("id") + first_id)


def upsert_towns(
    towns: DataFrame, requests: DataFrame, now: datetime | None = None
) -> UpdateResult:
    """Upsert town searches by URL, applying the latest valid request and preserving existing ids.

    `outcome` records whether each search was `inserted`, `updated` or `kept`.
    """
    validated = enforce_schema(requests, TOWNS)
    latest_requests = (
        filter_accepted(validated)
        .groupBy("url")
        .agg(F.max(struct("seq", "nombre")).alias("request"))
    )
    is_updated = isnotnull("request")
    existing = towns.join(latest_requests, "url", "left").withColumns(
        {
            "nombre": when(is_updated, col("request.nombre")).otherwise(col("nombre")),
            "outcome": when(is_updated, "updated").otherwise("kept"),
        }
    )
    new_towns = latest_requests.join(towns, "url", "left_anti").select(
        "url",
        "request.nombre",
        lit(LISTING_SPIDER).alias("spider_name"),
        lit("inserted").alias("outcome"),
    )
    inserted = assign_ids(towns, new_towns, ["url"], now)
    return UpdateResult(
        existing.select(*TOWNS.columns, "outcome").unionByName(inserted),
        refused(validated),
    )


def register_urls(
    towns: DataFrame,
    urls: DataFrame,
    spider_name: str = DISCOVERY_SPIDER,
    now: datetime | None = None,
) -> UpdateResult:
    """Insert new search URLs without a name, flagged `is_new`. Existing rows are unchanged."""
    candidates = urls.select("url", lit(spider_name).alias("spider_name")).distinct()
    validated = enforce_schema(candidates, TOWNS)
    return UpdateResult(
        _insert_missing(towns, filter_accepted(validated), ["url"], now),
        refused(validated),
    )


def activate_towns(
    activations: DataFrame,
    towns: DataFrame,
    requests: DataFrame,
    now: datetime | None = None,
) -> UpdateResult:
    """Insert each new (town, spider) pair once, flagged `is_new`. Reject unregistered towns."""
    spider_name = coalesce("spider_name", lit(LISTING_SPIDER)).alias("spider_name")
    pairs = requests.select("municipio_id", spider_name).distinct()
    reject_reason = when(isnull("id"), "unknown_town").otherwise(col("reject_reason"))
    validated = (
        enforce_schema(pairs, ACTIVATIONS)
        .join(towns.select("id"), col("municipio_id") == col("id"), "left")
        .withColumn("reject_reason", reject_reason)
        .drop("id")
    )
    table = _insert_missing(
        activations, filter_accepted(validated), ["municipio_id", "spider_name"], now
    )
    return UpdateResult(table, refused(validated))


def delete_towns(
    towns: DataFrame, activations: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the towns and activations that remain after a cascading delete of the towns in `ids`."""
    ids_to_delete = ids.select(col("id").alias("doomed_id"))
    return (
        towns.join(ids_to_delete, col("id") == col("doomed_id"), "left_anti"),
        activations.join(
            ids_to_delete, col("municipio_id") == col("doomed_id"), "left_anti"
        ),
    )


def get_active_seeds(activations: DataFrame, towns: DataFrame) -> DataFrame:
    """Return the seed URL for each activation. A town active for two spiders appears twice."""
    urls = towns.select(col("id").alias("municipio_id"), "url")
    return activations.join(urls, "municipio_id").select(
        col("id").alias("start_url_id"), "municipio_id", "spider_name", "url"
    )


def _insert_missing(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: list[str],
    now: datetime | None,
) -> DataFrame:
    inserted = assign_ids(
        existing, candidates.join(existing, key_cols, "left_anti"), key_cols, now
    )
    return existing.withColumn("is_new", lit(False)).unionByName(
        inserted.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
