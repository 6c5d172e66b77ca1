"""Compare scored homes: top deals, portfolio selection, Pareto frontier and town summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from pisolake.functions.adverts import DEFAULT_STATUS
from pisolake.operators.listings import (
    MIN_PLAUSIBLE_PRICE,
    DEFAULT_CRITERIA,
    ScreeningCriteria,
    is_priced,
    stored_status,
)
from pisolake.operators.scoring import filter_scorable
from pisolake.scaling.knapsack import solve_knapsack
from pisolake.scaling.ordering import add_running_aggregates, log_scale_bucket
from pisolake.scaling.quantiles import compute_medians
from pisolake.sources.scratch import write_scratch_table


def get_top_deals(
    scored: DataFrame, top_n: int = 10, criteria: ScreeningCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return each town's `top_n` vacant homes that meet `criteria`, ranked by gross yield.

    Spark applies the limit in every task before the shuffle, avoiding a full sort of any town.
    """
    candidates = _filter_plausible_offers(scored).filter(
        criteria.are_met() & (stored_status() == DEFAULT_STATUS)
    )
    yield_window = Window.partitionBy("town_key").orderBy(desc("r_bruta"), "p_id")
    ranked = candidates.withColumn("deal_rank", row_number().over(yield_window))
    return ranked.filter(col("deal_rank") <= top_n).select(
        "town_key",
        "deal_rank",
        "p_id",
        "precio",
        "metros",
        "alquiler",
        "a_aportar",
        "r_bruta",
        "r_neta",
        "c_flow",
    )


def select_portfolio(
    scored: DataFrame, duplicates: DataFrame, budget: int, tolerance: float = 0.01
) -> DataFrame:
    """Select vacant homes that fit the cash `budget`, with cash flow within `tolerance` of optimal.

    Listings that share a `group_id` in `duplicates` are the same home, so at most one is selected.
    """
    candidates = (
        _filter_plausible_offers(scored)
        .filter((stored_status() == DEFAULT_STATUS) & (col("c_flow") > 0))
        .join(duplicates, "p_id", "left")
        .selectExpr(
            "p_id AS id",
            "coalesce(group_id, p_id) AS group",
            "a_aportar AS cost",
            "c_flow AS gain",
            "town_key",
            "precio",
        )
    )
    return solve_knapsack(candidates, budget, tolerance).selectExpr(
        "id AS p_id", "town_key", "precio", "cost AS a_aportar", "gain AS c_flow"
    )


def compute_price_yield_frontier(scored: DataFrame) -> DataFrame:
    """Return the homes on each town's Pareto frontier of price and gross yield.

    A home is non-dominated if it has the highest yield at its price and a higher yield than any
    cheaper home, so a running maximum ordered by price replaces pairwise comparison.
    """
    candidates = _filter_plausible_offers(scored).select(
        "p_id", "town_key", "precio", "metros", "r_bruta"
    )
    max_yield_by_price = candidates.groupBy("town_key", "precio").agg(
        F.max("r_bruta").alias("r_bruta")
    )
    frontier = add_running_aggregates(
        max_yield_by_price,
        ["town_key"],
        ["precio"],
        log_scale_bucket(col("precio")),
        before={"best_cheaper": (F.max, col("r_bruta"))},
    ).filter(isnull("best_cheaper") | (col("r_bruta") > col("best_cheaper")))
    non_dominated = candidates.join(
        write_scratch_table(frontier), max_yield_by_price.columns, "left_semi"
    )
    return non_dominated.select(candidates.columns)


def summarize_town_yields(scored: DataFrame) -> DataFrame:
    """Compute each town's exact median yields and share of scored homes with positive cash flow."""
    is_eligible = (col("score_status") == "ok") & is_priced()
    is_gross = col("measure") == 0
    # Unpivot gross and net yield into rows so the same two passes compute both medians.
    unpivoted = scored.filter(isnotnull("poblacion")).select(
        "*", posexplode(array("r_bruta", "r_neta")).alias("measure", "fraction")
    )
    medians = compute_medians(
        unpivoted,
        ["town_key", "measure"],
        when(is_eligible, col("fraction")),
        listings=lit(1),
        earning=when(is_eligible & (col("c_flow") > 0), 1).otherwise(0),
    )
    return medians.groupBy("town_key", "listings", col("size").alias("scored")).agg(
        F.max(when(is_gross, col("median"))).alias("median_r_bruta"),
        F.max(when(~is_gross, col("median"))).alias("median_r_neta"),
        F.max(try_divide("earning", "size")).alias("positive_share"),
    )


def _filter_plausible_offers(scored: DataFrame) -> DataFrame:
    return filter_scorable(scored).filter(col("precio") >= MIN_PLAUSIBLE_PRICE)
