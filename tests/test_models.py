"""Model tests for holdout accuracy, data leakage and robustness to edge-case input."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, date_format, expr, lit, max_by, struct, when

from pisolake.models import distress, forecast, price_cuts, prices
from pisolake.operators.trends import compute_monthly_medians
from pisolake.plans import estimates
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import RATES, make_card, make_listing, read_rows


def median_relative_error(predicted, actual):
    return (predicted / actual - 1).abs().median()


def roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def test_asking_price_model_beats_town_median_baseline(spark, large_lake):
    listings = run_sql("priced_homes", large_lake).to_pandas().set_index("p_id")
    result = (
        estimates.learn_asking_price(spark, large_lake).toPandas().set_index("p_id")
    )
    assert sorted(result.index) == sorted(listings.index)
    assert (result.is_held_out == (result.index % 5 == 0)).all()
    train = listings[listings.index % 5 != 0]
    holdout = listings[listings.index % 5 == 0]
    town_median_m2 = holdout.town_key.map(train.groupby("town_key").precio_m2.median())
    baseline = town_median_m2.fillna(train.precio_m2.median()) * holdout.metros
    error = median_relative_error(result.predicted_price[holdout.index], holdout.precio)
    assert error <= 0.9 * median_relative_error(baseline, holdout.precio)


def test_area_model_beats_median_baseline(spark, large_lake):
    result = estimates.learn_missing_areas(spark, large_lake).toPandas()
    holdout = result[result.row_role == "held_out"]
    train_areas = result.metros[result.row_role == "train"]
    assert ((result.row_role == "missing") == ~(result.metros > 0)).all()
    error = median_relative_error(holdout.predicted_metros, holdout.metros)
    assert error <= 0.6 * median_relative_error(train_areas.median(), holdout.metros)


@pytest.mark.parametrize(
    ("learn", "target"),
    [(prices.asking_prices, "precio"), (prices.missing_areas, "metros")],
)
def test_holdout_targets_do_not_leak_and_edge_cases_get_predictions(
    spark, awkward_lake, learn, target
):
    listings_df = Lake(spark, awkward_lake).read(tables.LISTINGS)
    is_held_out = (col("p_id") % 5 == 0) & (col(target) > 0)
    perturbed_df = listings_df.withColumn(
        target, when(is_held_out, 77).otherwise(col(target))
    )
    predictions = collect_rows(learn(listings_df).drop(target))
    assert all(0 < row[-1] < math.inf for row in predictions)
    assert_same_rows(learn(perturbed_df).drop(target), predictions)


@pytest.mark.parametrize(("ids", "rows"), [([5, 10], 0), ([1], 1), ([1, 2, 5], 3)])
def test_models_require_only_one_training_row(spark, make_lake, ids, rows):
    lake = make_lake(
        {
            tables.LISTINGS: [make_listing(p_id) for p_id in ids],
            tables.CARDS: [make_card(p_id, card_pos=p_id) for p_id in ids],
        }
    )
    for job, expected in [
        (estimates.learn_asking_price, 100_000),
        (estimates.learn_missing_areas, 70),
        (estimates.learn_price_cut_risk, 0),
    ]:
        assert [row[-1] for row in job(spark, lake).collect()] == pytest.approx(
            [expected] * rows
        )


def test_rent_rate_model_beats_mean_baseline_without_target_leakage(spark, sample_lake):
    lake = Lake(spark, sample_lake)
    listings_df = lake.read(tables.LISTINGS)
    rates_df = lake.read(tables.RENT_RATES)
    towns = (
        prices.estimate_missing_rent_rates(listings_df, rates_df)
        .toPandas()
        .set_index("town_key")
    )
    listing_counts = (
        run_sql("priced_homes", sample_lake).to_pandas().town_key.value_counts()
    )
    assert towns.listings.to_dict() == listing_counts[listing_counts >= 5].to_dict()
    assert (towns.predicted_rent_m2 > 0).all()
    error = (towns.predicted_rent_m2 - towns.rent_m2).abs().mean()
    assert error <= 0.6 * (towns.rent_m2.mean() - towns.rent_m2).abs().mean()

    is_mataro = col("town_key") == "mataro"
    perturbed_df = rates_df.withColumn(
        "rent_m2", when(is_mataro, 500.0).otherwise(col("rent_m2"))
    )
    row = (
        prices.estimate_missing_rent_rates(listings_df, perturbed_df)
        .where(is_mataro)
        .first()
    )
    assert row.predicted_rent_m2 == pytest.approx(
        towns.predicted_rent_m2["mataro"], rel=1e-12
    )


def test_rent_rate_predictions_are_null_with_too_few_towns(spark, make_lake):
    listings = [
        make_listing(p_id, poblacion=["Mataró", "Teià"][p_id % 2]) for p_id in range(10)
    ]
    lake = make_lake({tables.LISTINGS: listings, tables.RENT_RATES: RATES})
    expected = [("mataro", 5, 11.2, None), ("teia", 5, None, None)]
    assert_same_rows(estimates.learn_missing_rent_rates(spark, lake), expected)


def test_imputes_missing_values_and_preserves_complete_listings(spark, sample_lake):
    baseline = {
        row[0]: row for row in collect_rows(run_sql("score_listings", sample_lake))
    }
    rows = estimates.score_with_estimates(spark, sample_lake).collect()
    non_imputed_rows = [row[:-2] for row in rows if not any(row[-2:])]
    assert len(rows) == len(baseline)
    assert_same_rows(non_imputed_rows, [baseline[row[0]] for row in non_imputed_rows])
    assert all(row.metros > 0 for row in rows if row.area_is_estimated)
    num_unscored = sum(row.score_status != "ok" for row in rows)
    assert num_unscored < sum(row[-1] != "ok" for row in baseline.values()) / 2


def test_price_cut_risk_ranks_holdout_listings(spark, large_lake):
    result = (
        estimates.learn_price_cut_risk(spark, large_lake).toPandas().set_index("p_id")
    )
    observations = run_sql("accepted_observations", large_lake).to_pandas()
    priced = observations[
        (observations.precio > 0) & (observations.metros > 0)
    ].sort_values(list(tables.OBSERVATION_ORDER))
    prices_by_id = priced.groupby("p_id").precio
    assert result.first_price.to_dict() == prices_by_id.first().to_dict()
    assert (
        result.was_cut.to_dict()
        == (prices_by_id.min() < prices_by_id.first()).to_dict()
    )
    assert result.cut_probability.between(0, 1).all()
    holdout = result[result.is_held_out]
    assert roc_auc(holdout.cut_probability, holdout.was_cut) >= 0.68


def test_future_price_cuts_of_holdout_listings_do_not_leak(spark, awkward_lake):
    cards_df = Lake(spark, awkward_lake).read(tables.CARDS)
    cuts_df = cards_df.where(
        col("href").endswith("0/") & (col("price_text") == "60.000")
    )
    cuts_df = cuts_df.withColumns(
        {"fetched_at": expr("fetched_at + INTERVAL 400 DAYS"), "price_text": lit("5")}
    )
    before = price_cuts.predict_price_cut_risk(cards_df).toPandas().set_index("p_id")
    after = (
        price_cuts.predict_price_cut_risk(cards_df.union(cuts_df))
        .toPandas()
        .set_index("p_id")
    )
    assert after.was_cut.sum() > before.was_cut.sum()
    assert after.cut_probability.to_dict() == pytest.approx(
        before.cut_probability.to_dict()
    )


def test_extreme_outlier_gets_its_own_segment(spark, sample_lake, make_lake):
    listings = [
        *read_rows(sample_lake, tables.LISTINGS),
        make_listing(1, habitaciones=9999),
    ]
    result = estimates.learn_market_segments(
        spark, make_lake({tables.LISTINGS: listings})
    ).toPandas()
    assert (result.distance**2).sum() <= 0.37 * 3 * len(result)


def test_identical_listings_share_one_segment(spark, make_lake):
    lake = make_lake({tables.LISTINGS: [make_listing(p_id) for p_id in range(7)]})
    assert {
        row[1:] for row in estimates.learn_market_segments(spark, lake).collect()
    } == {(0, 0.0)}


def test_detects_hidden_distress_from_indirect_phrases(spark, make_lake):
    # The adverts are synthetic. Hidden distress cases have no status and no status keywords.
    rng = random.Random(6)
    templates = [
        *[
            ("", 1.0, "Con vistas al mar."),
            ("", 1.0, "Pide reforma."),
            (None, 1.0, None),
        ]
        * 10,
        *[
            ("Ocupado", 0.6, "Ocupada por terceros."),
            ("Subasta", 0.72, "Sale a subasta."),
        ]
        * 2,
        ("", 0.65, "Con vistas al mar. No hay llaves."),
        ("", 0.65, "Pide reforma. Venta judicial."),
    ]
    listings = [make_listing(-1, precio=None, descripcion="Venta judicial")]
    expected_ids = {-1}
    for p_id in range(3000):
        (status, price_factor, text), town = rng.choice(templates), rng.randrange(12)
        price = (80_000 + 15_000 * town) * price_factor * rng.lognormvariate(0, 0.15)
        listings.append(
            make_listing(
                p_id,
                precio=int(price),
                poblacion=f"Vila {town}",
                estatus=status,
                descripcion=text,
            )
        )
        if price_factor == 0.65:
            expected_ids.add(p_id)
    rows = estimates.learn_hidden_distress(
        spark, make_lake({tables.LISTINGS: listings})
    ).collect()
    candidates = [
        row for row in listings if row["estatus"] not in distress.DISTRESSED_STATUSES
    ]
    assert len(rows) == len(candidates)
    flagged_ids = {row.p_id for row in rows if row.is_flagged}
    assert -1 in flagged_ids and len(flagged_ids & expected_ids) >= 0.9 * max(
        len(flagged_ids), len(expected_ids)
    )
    assert {
        row.telling_phrase
        for row in rows
        if row.is_flagged and row.p_id in expected_ids
    } == {
        "no hay llaves",
        "venta judicial",
    }


def test_distress_flags_match_inspections_and_exclude_uninformative_phrases(
    spark, large_lake
):
    checks_df = spark.read.parquet(f"{large_lake}/status_checks.parquet").dropna(
        subset="finding"
    )
    findings_df = checks_df.groupBy("p_id").agg(
        max_by("finding", struct("checked_at", "check_id"))
    )
    predictions_df = estimates.learn_hidden_distress(spark, large_lake)
    inspected = predictions_df.join(
        findings_df.toDF("p_id", "finding"), "p_id"
    ).toPandas()
    is_distressed = inspected.finding.isin(distress.DISTRESSED_STATUSES)
    assert (
        is_distressed[inspected.is_flagged].mean()
        > 0.6
        > 12 * is_distressed[~inspected.is_flagged].mean()
    )
    phrases = set(inspected.telling_phrase[inspected.is_flagged].dropna())
    assert not phrases & {
        "se puede",
        "hasta el",
        "el verano",
        "puede visitar",
        "se puede visitar",
    }


def test_forecasts_beat_naive_baseline_on_holdout_months(spark, large_lake):
    monthly_df = compute_monthly_medians(
        Lake(spark, large_lake).read_spread(tables.CARDS)
    ).checkpoint()
    train_df = monthly_df.where(col("month") <= date(2025, 4, 1))
    actuals_df = monthly_df.withColumn("month_label", date_format("month", "yyyy-MM"))
    baseline_df = train_df.groupBy("town_key").agg(
        max_by("median_m2", "month").alias("last_m2")
    )
    holdout = (
        forecast.forecast_prices(train_df, 2)
        .join(actuals_df, ["town_key", "month_label"])
        .join(baseline_df, "town_key")
        .toPandas()
    )
    error, baseline_error = (
        np.log(holdout[name] / holdout.median_m2) ** 2
        for name in ("forecast_m2", "last_m2")
    )
    assert len(holdout) > 500 and error.mean() < baseline_error.mean()
    assert (
        0.7 <= holdout.median_m2.between(holdout.low_m2, holdout.high_m2).mean() <= 0.9
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (estimates.learn_market_segments, "distance"),
        (estimates.learn_hidden_distress, "distress_probability"),
        (estimates.forecast_town_prices, "forecast_m2"),
    ],
)
def test_edge_case_rows_produce_finite_estimates(spark, awkward_lake, job, column):
    values = [row[column] for row in job(spark, awkward_lake).collect()]
    assert values and all(0 <= value < math.inf for value in values)
