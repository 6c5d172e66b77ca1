"""The single ingestion path from pages and cards to the listings table, for batch and streaming."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pisolake.operators import extraction, merging, validation
from pisolake.sources import tables
from pisolake.sources.files import repartition_small_scan
from pisolake.sources.lake import Lake


def load_pages(
    store: Lake,
    pages: DataFrame,
    cards_of: Callable[[DataFrame], DataFrame] = extraction.extract_cards,
    recency: Sequence[str] = merging.BY_SECOND,
) -> None:
    """Load the cards from valid result pages and quarantine the invalid pages."""
    valid_df, rejected_df = validation.split_valid_pages(pages)
    changes = _changes(
        store, cards_of(repartition_small_scan(valid_df, tables.RESULT_PAGES)), recency
    )
    store.commit(upsert={**changes, tables.REFUSED_PAGES: rejected_df})


def load_cards(store: Lake, cards: DataFrame) -> None:
    """Upsert the changed listings and the rejected cards in a single commit.

    A listing's latest card overwrites its stored row unless that row is newer at second precision.
    """
    store.commit(upsert=_changes(store, cards, merging.BY_SECOND))


def _changes(
    store: Lake, cards: DataFrame, recency: Sequence[str]
) -> dict[tables.Table, DataFrame]:
    batch = merging.reduce_cards(cards)
    existing_df = store.read_or_empty(tables.MERGED_LISTINGS)
    changes_df = merging.effective_changes(existing_df, batch.listings, recency)
    return {tables.MERGED_LISTINGS: changes_df, tables.REFUSED_CARDS: batch.refused}
