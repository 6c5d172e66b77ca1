"""Jobs that maintain the registry of town searches and their activations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from pisolake.operators import registry
from pisolake.sources import tables
from pisolake.sources.lake import Lake


def upsert_towns(
    spark: SparkSession, lake: str, *, output: str | None = None
) -> DataFrame:
    """Upsert searches from add and rename requests, and return the registry with each outcome."""
    store = Lake(spark, lake, output)
    towns, rejected = registry.upsert_towns(
        store.read_or_empty(tables.TOWNS), store.read(tables.TOWN_REQUESTS)
    )
    store.commit({tables.TOWNS: towns, tables.REFUSED_TOWN_REQUESTS: rejected})
    return towns


def register_discovered_urls(
    spark: SparkSession,
    lake: str,
    *,
    spider_name: str = registry.DISCOVERY_SPIDER,
    output: str | None = None,
) -> DataFrame:
    """Register the search URLs discovered by a spider, leaving existing entries unchanged."""
    store = Lake(spark, lake, output)
    towns, rejected = registry.register_urls(
        store.read_or_empty(tables.TOWNS),
        store.read(tables.DISCOVERED_URLS),
        spider_name,
    )
    store.commit({tables.TOWNS: towns, tables.REFUSED_URLS: rejected})
    return towns


def activate_towns(
    spark: SparkSession, lake: str, *, output: str | None = None
) -> DataFrame:
    """Apply requests to activate a search for a spider, and return all activations."""
    store = Lake(spark, lake, output)
    activations, rejected = registry.activate_towns(
        store.read_or_empty(tables.ACTIVATIONS),
        store.read(tables.TOWNS),
        store.read(tables.ACTIVATION_REQUESTS),
    )
    store.commit(
        {tables.ACTIVATIONS: activations, tables.REFUSED_ACTIVATIONS: rejected}
    )
    return activations


def delete_towns(
    spark: SparkSession,
    lake: str,
    *,
    ids_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Delete searches and their activations in one commit, and return both tables' remaining rows.

    `ids_path` is a Parquet table with an `id` column. If it is omitted, the searches that were
    discovered but never named are deleted.
    """
    store = Lake(spark, lake, output)
    towns = store.read(tables.TOWNS)
    ids = spark.read.parquet(ids_path) if ids_path else towns.filter(isnull("nombre"))
    towns, activations = registry.delete_towns(
        towns, store.read(tables.ACTIVATIONS), ids
    )
    store.commit({tables.TOWNS: towns, tables.ACTIVATIONS: activations})

    def read_remaining(table: tables.Table, town_id_col: str) -> DataFrame:
        table_name = lit(table.name).alias("table_name")
        town_id = col(town_id_col).alias("municipio_id")
        return store.read(table).select(table_name, "id", town_id, "spider_name")

    return read_remaining(tables.TOWNS, "id").unionByName(
        read_remaining(tables.ACTIVATIONS, "municipio_id")
    )


def active_seeds(spark: SparkSession, lake: str) -> DataFrame:
    """Return the seed URLs for a crawl, one per activation."""
    store = Lake(spark, lake)
    return registry.get_active_seeds(
        store.read(tables.ACTIVATIONS), store.read(tables.TOWNS)
    )
