"""Tests for budget-constrained portfolio selection against an exact dynamic programming solver."""

import random
from collections import defaultdict

import numpy as np
import pytest

from pisolake.operators.scoring import Assumptions
from pisolake.plans import investing
from pisolake.scaling import knapsack
from pisolake.sources import tables
from tests.comparison import assert_same_rows, run_sql
from tests.samples import RATES, make_listing, read_rows

ITEMS_SCHEMA = "id bigint, group bigint, cost bigint, gain double"


def compute_optimal_gain(items, budget):
    items_by_group = defaultdict(list)
    best_gains = np.zeros(budget + 1)
    for _, group, cost, gain in items:
        if cost <= budget:
            items_by_group[group].append((cost, gain))
    for group_items in items_by_group.values():
        previous_gains = best_gains.copy()
        for cost, gain in group_items:
            np.maximum(
                best_gains[cost:], previous_gains[:-cost] + gain, out=best_gains[cost:]
            )
    return best_gains[-1]


def assert_near_optimal(selected, items, budget, tolerance=0.01):
    _, groups, costs, gains = zip(*selected, strict=True)
    assert (
        set(selected) <= set(items)
        and len(set(groups)) == len(groups)
        and sum(costs) <= budget
    )
    assert sum(gains) >= (1 - tolerance) * compute_optimal_gain(items, budget)


def random_items(seed, num_items, num_groups, gain_fn):
    rng = random.Random(seed)
    costs = enumerate([rng.randint(100, 900) for _ in range(num_items)])
    return [
        (i, rng.randrange(num_groups), cost, float(gain_fn(cost, rng)))
        for i, cost in costs
    ]


CASES = {
    "the best rate blocks the best item": (
        [(1, 1, 1, 2.0), (2, 2, 1000, 1000.0)],
        1000,
    ),
    "two worse rates fill the budget": (
        [
            *((n, n, 510, 52.0) for n in range(500)),
            (-1, -1, 500, 50.0),
            (-2, -2, 500, 50.0),
        ],
        1000,
    ),
    "one group holds all the cheapest": (
        [
            *((n, 0, 300, 100.0) for n in range(500)),
            (-1, 1, 701, 200.0),
            (-2, 2, 350, 100.0),
        ]
        + [(-3, 3, 350, 100.0)],
        1000,
    ),
    "gains follow costs": (random_items(1, 1500, 400, lambda cost, _: cost - 90), 2345),
    "few groups": (
        random_items(2, 300, 5, lambda cost, rng: cost**0.5 * rng.uniform(1, 1.1)),
        2000,
    ),
}


@pytest.mark.parametrize(("items", "budget"), CASES.values(), ids=CASES)
def test_knapsack_is_near_optimal_on_adversarial_inputs(spark, items, budget):
    selected_df = knapsack.solve_knapsack(
        spark.createDataFrame(items, ITEMS_SCHEMA), budget, 0.002
    )
    assert_near_optimal(list(map(tuple, selected_df.collect())), items, budget, 0.002)


@pytest.mark.parametrize("budget", [150_000, 900_000])
def test_large_budget_avoids_collecting_items(
    spark, monkeypatch, many_partitions, budget
):
    monkeypatch.delattr(knapsack, "_cheapest_per_band")
    items = random_items(3, 1500, 1000, lambda cost, rng: cost * rng.choice([1, 2, 3]))
    selected_df = knapsack.solve_knapsack(
        spark.createDataFrame(items, ITEMS_SCHEMA), budget
    )
    assert_near_optimal(list(map(tuple, selected_df.collect())), items, budget)


@pytest.mark.parametrize("budget", [90_000, 1_000_000])
def test_select_portfolio_is_near_optimal(spark, lake, budget):
    statuses = {row["p_id"]: row["estatus"] for row in read_rows(lake, tables.LISTINGS)}
    duplicates = run_sql("duplicate_listing_groups", lake).to_pylist()
    group_ids = {row["p_id"]: row["group_id"] for row in duplicates}
    candidates = {
        row["p_id"]: row
        for row in run_sql("score_listings", lake).to_pylist()
        if (row["c_flow"] or 0) > 0
        and row["precio"] >= 10_000
        and not statuses[row["p_id"]]
    }
    items = {
        p_id: (p_id, group_ids.get(p_id, p_id), row["a_aportar"], row["c_flow"])
        for p_id, row in candidates.items()
    }
    portfolio_df = investing.select_portfolio(spark, lake, budget=budget)
    selected_ids = [row.p_id for row in portfolio_df.collect()]
    assert portfolio_df.columns == ["p_id", "town_key", "precio", "a_aportar", "c_flow"]
    assert_same_rows(
        portfolio_df,
        [
            tuple(candidates[p_id][name] for name in portfolio_df.columns)
            for p_id in selected_ids
        ],
    )
    assert_near_optimal([items[p_id] for p_id in selected_ids], items.values(), budget)


def test_select_portfolio_excludes_ineligible_and_duplicate_listings(spark, make_lake):
    listings = [
        make_listing(1),
        make_listing(2, precio=99_000),
        make_listing(3, nombre="Otra", estatus=None),
        make_listing(4, nombre="Ocupada", estatus="Ocupado"),
        make_listing(5, precio=9_999),
        make_listing(6, precio=900_000),
    ]
    lake = make_lake({tables.LISTINGS: listings, tables.RENT_RATES: RATES})
    assert_same_rows(
        investing.select_portfolio(spark, lake).select("p_id"), [(2,), (3,)]
    )
    assert investing.select_portfolio(spark, lake, budget=30_000).collect() == []
    with pytest.raises(ValueError, match="cost something"):
        investing.select_portfolio(spark, lake, assumptions=Assumptions(financiado=125))
