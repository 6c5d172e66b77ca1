"""Approximate multiple-choice knapsack: maximize gain within a budget, at most one item per group.

A greedy Spark pass selects items by gain-to-cost ratio. The ratio of the first excluded item is the
budget's shadow price, which gives an upper bound on any solution. When item costs are small relative
to the budget, that bound proves the greedy solution is within tolerance and no items are collected.

Otherwise the unspent budget matters. Spark then keeps, for each narrow band of gains, only as many
of the cheapest items as a solution can hold, and a dynamic program searches those candidates. Their
number depends on the budget and the tolerance, not on the input size.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pisolake.scaling.ordering import assign_range_buckets, add_running_aggregates
from pisolake.scaling.rows import get_earliest_records, get_latest_records
from pisolake.sources.scratch import write_scratch_table

# Maximum greedy passes. Each extra pass reselects every group's item at the latest shadow price.
_PRICE_PASSES = 4


class _GreedySolution(NamedTuple):
    items: DataFrame
    gain: float
    price: float
    bound: float
    # Additional surplus available from other items in the same groups at this shadow price.
    regret: float


def solve_knapsack(items: DataFrame, budget: int, tolerance: float = 0.01) -> DataFrame:
    """Select rows with total `cost` within budget and total `gain` within `tolerance` of optimal.

    Each row must have a unique `id`, a `group` and a positive integer `cost`.
    """
    if not 0 < tolerance < 1:
        raise ValueError("The tolerance must lie between 0 and 1.")
    items = write_scratch_table(
        items.filter((col("cost") <= budget) & (col("gain") > 0))
    )
    min_cost, max_gain = items.agg(F.min("cost"), F.max("gain")).first()
    if min_cost is None:
        return items
    if min_cost <= 0:
        raise ValueError("Every item must cost something.")

    solutions = [_solve_greedy(items, budget, col("gain") / col("cost"))]
    while (
        solutions[-1].regret > tolerance / 2 * solutions[-1].bound
        and len(solutions) < _PRICE_PASSES
    ):
        solutions.append(_solve_greedy(items, budget, _surplus(solutions[-1].price)))
    incumbent = max(solutions, key=lambda s: s.gain)
    tightest = min(solutions, key=lambda s: s.bound)
    target_gain = (1 - tolerance) * tightest.bound
    if incumbent.gain >= target_gain:
        return incumbent.items

    # Split the tolerance equally between gain banding and rounding each item's gain to a step.
    max_items = budget // min_cost
    gain_step = tolerance / 2 * max(incumbent.gain, max_gain) / max_items
    is_candidate = (col("gain") >= gain_step) & (
        _surplus(tightest.price) >= incumbent.gain - tightest.bound
    )
    groups = _cheapest_per_band(items.filter(is_candidate), tolerance / 2, max_items)
    improved_ids = _search_best_solution(
        groups, budget, tightest.price, gain_step, incumbent.gain, target_gain
    )
    return (
        items.filter(col("id").isin(improved_ids)) if improved_ids else incumbent.items
    )


def _surplus(price: float) -> Column:
    return col("gain") - price * col("cost")


def _solve_greedy(items: DataFrame, budget: int, preference: Column) -> _GreedySolution:
    """Select each group's preferred item in descending gain-to-cost order until one doesn't fit."""
    gain = col("gain")
    cost = col("cost")
    order_by = ["_payback", "id"]
    scored = items.withColumns({"_preference": preference, "_payback": cost / gain})
    candidates = assign_range_buckets(
        get_latest_records(scored, ["group"], ["_preference", "id"]), order_by, "_range"
    )
    with_running_cost = write_scratch_table(
        add_running_aggregates(
            candidates, [], order_by, col("_range"), before={"_spent": (F.sum, cost)}
        )
    )
    fits_budget = zeroifnull("_spent") + cost <= budget
    totals = (F.sum(when(fits_budget, amount)) for amount in (gain, cost))
    max_excluded_ratio = zeroifnull(F.max(when(~fits_budget, gain / cost)))
    total_gain, total_cost, price = with_running_cost.agg(
        *totals, max_excluded_ratio
    ).first()

    group_surplus = items.groupBy("group").agg(
        greatest(F.max(_surplus(price)), lit(0.0)).alias("best")
    )
    (surplus,) = group_surplus.agg(F.sum("best")).first()
    selected = with_running_cost.filter(fits_budget).select(items.columns)
    regret = surplus - (total_gain - price * total_cost)
    return _GreedySolution(
        selected, total_gain, price, price * budget + surplus, regret
    )


def _cheapest_per_band(
    items: DataFrame, width: float, max_items: int
) -> list[list[Row]]:
    """Collect the `max_items` cheapest items from distinct groups per gain band, listed by group.

    These can replace any dropped item while losing at most one band's width of gain: among that
    many cheaper items from distinct groups, a solution always leaves one group available.
    """
    band = floor(log("gain") / math.log1p(width)).alias("_band")
    rank = row_number().over(Window.partitionBy("_band").orderBy("cost", "id"))
    groups = (
        get_earliest_records(
            items.select(band, "group", "cost", "id", "gain"),
            ["_band", "group"],
            ["cost"],
        )
        .withColumn("_rank", rank)
        .filter(col("_rank") <= max_items)
        .groupBy("group")
        .agg(sort_array(collect_list(struct("id", "cost", "gain"))))
    )
    return sorted(options for _, options in groups.collect())


def _search_best_solution(
    groups: Sequence[Sequence[Row]],
    budget: int,
    price: float,
    gain_step: float,
    incumbent_gain: float,
    target_gain: float,
) -> list:
    """Return the item IDs of the best solution exceeding `incumbent_gain`, or an empty list.

    After each group, keep the cheapest state per gain step, provided its upper bound exceeds the
    incumbent gain. Stop early once `target_gain` is reached.
    """

    def get_max_surplus(options: Sequence[Row]) -> float:
        return max(0.0, *(item.gain - price * item.cost for item in options))

    # Each backpointer holds a state's last item ID and the index of its parent state.
    backpointers, best_state_id = [None], 0
    costs = np.zeros(1, np.int64)
    gains = np.zeros(1)
    state_ids = np.zeros(1, np.int64)
    remaining_surplus = sum(map(get_max_surplus, groups))
    for options in sorted(groups, key=get_max_surplus, reverse=True):
        remaining_surplus -= get_max_surplus(options)
        costs = np.add.outer([0, *(item.cost for item in options)], costs).ravel()
        gains = np.add.outer([0, *(item.gain for item in options)], gains).ravel()
        bounds = gains + price * (budget - costs) + remaining_surplus
        active_idx = np.flatnonzero((costs <= budget) & (bounds > incumbent_gain))
        if not len(active_idx) or incumbent_gain >= target_gain:
            break
        active_idx = active_idx[np.argsort(costs[active_idx], kind="stable")]
        active_idx = active_idx[
            np.diff(np.maximum.accumulate(gains[active_idx] // gain_step), prepend=-1)
            > 0
        ]

        choices, parents = np.divmod(active_idx, len(state_ids))
        costs = costs[active_idx]
        gains = gains[active_idx]
        state_ids = state_ids[parents]
        for state in np.flatnonzero(choices):
            backpointers.append((options[choices[state] - 1].id, state_ids[state]))
            state_ids[state] = len(backpointers) - 1
        if gains[-1] > incumbent_gain:
            incumbent_gain = gains[-1]
            best_state_id = state_ids[-1]

    item_ids = []
    while best_state_id:
        item_id, best_state_id = backpointers[best_state_id]
        item_ids.append(item_id)
    return item_ids
