"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from pisolake.operators import cleansing
from pisolake.plans import cards, investing, site
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from pisolake.streaming import aggregates
from tests.samples import make_card


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleansing_avoids_shuffle_and_parses_each_field_once(
    spark, sample_lake, plan_of
):
    raw_df = Lake(spark, sample_lake).read(tables.CARDS)
    plan = plan_of(
        cleansing.get_valid_observations(raw_df, tables.OBSERVATIONS.columns)
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("replace(price_text") == 1


def test_unused_cleansing_steps_are_pruned(spark, sample_lake, plan_of):
    raw_df = Lake(spark, sample_lake).read(tables.CARDS)
    assert "subasta" not in plan_of(
        cleansing.get_valid_observations(raw_df, ["p_id", "precio"])
    )
    assert "description" not in plan_of(cards.split_titles(spark, sample_lake))


def test_counting_rejections_parses_only_long_titles_and_prices(
    spark, sample_lake, plan_of
):
    plan = plan_of(
        aggregates.aggregate_fetch_verdicts(Lake(spark, sample_lake).read(tables.CARDS))
    )
    assert "octet_length(title" in plan and "octet_length(price_text" in plan


def test_scoring_does_not_shuffle_listings(spark, sample_lake, plan_of):
    for job in (
        investing.investment_report,
        investing.score_scenarios,
        investing.investment_irr,
    ):
        plan = plan_of(job(spark, sample_lake))
        assert not re.search(
            "hashpartitioning|NestedLoop|Cartesian|Python|descripcion", plan
        )


def test_screen_listings_pushes_down_price_filter(spark, sample_lake, plan_of):
    plan = plan_of(investing.screen_listings(spark, sample_lake))
    assert "LessThanOrEqual(precio,120000)" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_lake, plan_of):
    assert "TakeOrderedAndProject" in plan_of(site.listing_board(spark, sample_lake))
    assert "10, Partial" in plan_of(investing.top_deals_per_town(spark, sample_lake))


def test_batch_reads_only_affected_date_partitions(spark, make_lake, plan_of):
    lake = Lake(spark, make_lake({tables.CARDS: [make_card(1)]}))
    updates_df = aggregates.aggregate_fetch_verdicts(lake.read(tables.CARDS))
    for _ in range(2):
        lake.commit(upsert={tables.FETCH_VERDICTS: updates_df})
    plan = plan_of(
        aggregates.daily_activity(lake.read(tables.FETCH_VERDICTS), updates_df)
    )
    assert (
        len(re.findall(r"PartitionFilters: .*fetch_date#\d+ = 2025-01-10", plan)) == 3
    )
