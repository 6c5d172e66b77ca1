"""The home page listing board: the latest listings, paginated, with their gross yield."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    desc,
    desc_nulls_first,
    format_number,
    lit,
    row_number,
)

from pisolake.functions.numbers import percent_half_even
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions, score_homes
from pisolake.sources.tables import BOARD

PAGE_SIZE = 20
MAX_BOARD_LISTINGS = 100


def get_latest_listings(
    listings: DataFrame, limit: int = MAX_BOARD_LISTINGS
) -> DataFrame:
    """Return the `limit` most recently crawled listings. Each task emits only its local top N."""
    return listings.orderBy(*_latest_first_order()).limit(limit)


def count_pages(listings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return a single row with the total listing count and page count."""
    total = listings.agg(count("*").alias("total_listings"))
    return total.withColumn(
        "total_pages", _rows_to_pages(col("total_listings"), page_size)
    )


def paginate_listings(
    listings: DataFrame,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
    limit: int = MAX_BOARD_LISTINGS,
) -> DataFrame:
    """Return the latest listings with 1-based `board_rank` and `page`, optionally for one page."""
    # The window is unpartitioned, but it processes at most `limit` rows.
    ranked = get_latest_listings(listings, limit).withColumn(
        "board_rank", row_number().over(Window.orderBy(*_latest_first_order()))
    )
    paginated = ranked.withColumn(
        "page", _rows_to_pages(col("board_rank"), page_size).cast("int")
    )
    return paginated if page is None else paginated.filter(col("page") == page)


def build_listing_board(
    listings: DataFrame,
    rates: DataFrame,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
    limit: int = MAX_BOARD_LISTINGS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Build the board rows. Totals cover the whole table, but pages beyond `limit` are empty."""
    total = count_pages(listings).select("total_listings").scalar()
    display_columns = {
        "price_label": concat(format_number("precio", 0), lit(" €")),
        "yield_pct": percent_half_even(col("r_bruta")),
        "total_listings": total,
    }
    return (
        score_homes(
            paginate_listings(listings, page, page_size, limit), rates, assumptions
        )
        .withColumns(display_columns)
        .withColumn("total_pages", _rows_to_pages(col("total_listings"), page_size))
        .select(BOARD.columns)
    )


def _latest_first_order() -> list[Column]:
    return [desc_nulls_first("fecha_crawl"), desc("p_id")]


def _rows_to_pages(row_count: Column, page_size: int) -> Column:
    if page_size < 1:
        raise ValueError("A page must hold at least one listing.")
    return ceil(row_count / page_size)
