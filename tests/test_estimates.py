"""Tests for approximate aggregates against exact results, and models against holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktake.operators.estate import duplication, learning
from stocktake.operators.estate.advice import rank_recommendations
from stocktake.operators.sheets.forecast import forecast_sales
from stocktake.plans.estate_analysis import Estate
from stocktake.queries import sheets
from stocktake.sources.scratch import checkpoint
from tests.support import assert_same_rows, get_sorted_rows, run_reference_query, table

CUTOFF = date(2025, 10, 17)
LEDGER_SCHEMA = "city string, site string, fuel string, sheet_date date, sold double"


@pytest.fixture(scope="module")
def estate(spark, large_sample_folder):
    return Estate.from_folder(spark, large_sample_folder)


@pytest.fixture(scope="module")
def features(estate):
    return checkpoint(estate.features)


def test_approx_quantiles_are_within_rank_error(spark, large_sample_folder):
    sales = (
        run_reference_query("daily_fuel_ledger", large_sample_folder)
        .to_pandas()
        .dropna(subset="sold")
    )
    by_month = sales.groupby(
        ["fuel", sales.sheet_date.map(lambda day: day.replace(day=1))]
    ).sold
    estimates = get_sorted_rows(
        sheets.sales_quantiles_approx(spark, large_sample_folder)
    )

    assert len(estimates) == len(by_month)
    for fuel, month, count, *quantiles in estimates:
        values = sorted(by_month.get_group((fuel, month)))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((probability + 0.002) * count)]
            )


def test_approx_distinct_counts_are_within_five_percent(spark):
    fields = spark.range(400_000).selectExpr(
        "string(int(log(3, id + 1))) AS workspace_id",
        "string(id % 30011) AS table_name",
        "string(id % 7) AS field_name",
    )
    exact_counts = fields.rollup("workspace_id").agg(
        F.count("*"),
        F.count_distinct("table_name"),
        F.count_distinct("table_name", "field_name"),
    )
    estimates = get_sorted_rows(
        duplication.estimate_distinct_names(fields).drop("total_level")
    )

    for estimate, expected in zip(
        estimates, get_sorted_rows(exact_counts), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)


def test_forecast_outperforms_baseline(spark, sample_folder):
    rows = sheets.sales_forecast(spark, sample_folder).toPandas()
    sales = run_reference_query("daily_fuel_ledger", sample_folder).to_pandas()
    recent = sales[sales.sheet_date.between(CUTOFF - timedelta(20), CUTOFF)]
    recent = (
        recent.groupby(["city", "site", "fuel"])
        .sold.agg(["mean", "count"])
        .query("count >= 14")
    )
    series = rows.groupby(["city", "site", "fuel"])
    observed = rows.dropna(subset="actual")

    assert series.baseline.first().to_dict() == pytest.approx(recent["mean"].to_dict())
    assert (series.forecast_date.nunique() == 14).all() and len(observed) >= 1000
    assert np.isfinite(rows.forecast).all() and (rows.forecast >= 0).all()
    assert (observed.forecast - observed.actual).abs().sum() <= 0.9 * (
        observed.baseline - observed.actual
    ).abs().sum()


def test_forecast_uses_full_sales_history(spark):
    def run_forecast(old_sale):
        sold = {day: 100.0 + day % 7 for day in range(-20, 1)} | {-200: old_sale}
        ledger = [
            ("Ash", "Oak", "87", CUTOFF + timedelta(day), qty)
            for day, qty in sold.items()
        ]
        return sorted(
            row.forecast
            for row in forecast_sales(
                table(spark, LEDGER_SCHEMA, ledger), CUTOFF
            ).collect()
        )

    assert run_forecast(100.0) != run_forecast(300.0)


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    weekly_pattern = [100.0, 0.0, 120.0, 130.0, 140.0, 150.0, 160.0]
    sales_by_site = {
        "weekly": {day: weekly_pattern[day % 7] for day in range(-40, 1)}
        | {-3: 1400.0, 2: 1e9},
        "closed": dict.fromkeys(range(-20, 1), 0.0),
        "refunds": dict.fromkeys(range(-20, 1), -5.0),
        "too short": dict.fromkeys(range(-12, 9), 7.0),
    }
    ledger = [
        ("Ash", site, "87", CUTOFF + timedelta(day), value)
        for site, daily_sales in sales_by_site.items()
        for day, value in daily_sales.items()
    ]
    rows = (
        forecast_sales(table(spark, LEDGER_SCHEMA, ledger), CUTOFF)
        .orderBy("forecast_date")
        .toPandas()
    )

    assert rows.groupby("site").forecast.agg(list).to_dict() == {
        "weekly": pytest.approx([weekly_pattern[day % 7] for day in range(1, 15)]),
        "closed": [0] * 14,
        "refunds": [0] * 14,
    }
    assert rows.dropna().forecast_date.tolist() == [CUTOFF + timedelta(2)]


def test_predicts_unused_fields_without_label_leakage(features):
    predictions = learning.predict_unused_fields(features)
    flipped_df = features.withColumn(
        "is_used", F.expr(f"is_used <> ({learning.HOLDOUT})")
    )
    rows = predictions.toPandas()
    holdout = rows[rows.is_holdout]
    n_unused = holdout.is_unused.sum()
    n_used = (~holdout.is_unused).sum()
    rank_sum = holdout.p_unused.rank()[holdout.is_unused].sum()

    assert len(rows) == features.count() and rows.p_unused.between(0, 1).all()
    assert (rank_sum - n_unused * (n_unused + 1) / 2) / (n_unused * n_used) >= 0.65
    assert_same_rows(
        learning.predict_unused_fields(flipped_df).drop("is_unused").toArrow(),
        predictions.drop("is_unused").toArrow(),
    )


def test_predicts_scores_without_label_leakage(estate):
    predictions = learning.predict_scores(estate.context)
    masked_score = F.expr(f"if({learning.HOLDOUT}, 0, optimization_score)")
    rows = predictions.toPandas()
    holdout = rows[rows.is_holdout]
    train_mean = rows[~rows.is_holdout].optimization_score.mean()
    mae = (holdout.predicted_score - holdout.optimization_score).abs().mean()

    assert (
        len(holdout) >= 100
        and mae <= 0.85 * (holdout.optimization_score - train_mean).abs().mean()
    )
    masked = learning.predict_scores(
        estate.context.withColumn("optimization_score", masked_score)
    )
    assert_same_rows(
        *[df.drop("optimization_score").toArrow() for df in (masked, predictions)]
    )


def test_models_fall_back_on_single_class_or_empty_training_set(estate, features):
    all_used = learning.predict_unused_fields(
        features.withColumn("is_used", F.lit(True))
    )
    untrained = learning.predict_scores(estate.context, holdout="true")

    assert get_sorted_rows(all_used.select("p_unused").distinct()) == [(0.0,)]
    assert get_sorted_rows(untrained.select("predicted_score").distinct()) == [(50.0,)]


def test_applying_all_recommendations_yields_max_score(estate, features):
    recs = rank_recommendations(estate.context, features).toPandas()
    eligible = estate.context.where(
        "total_tables > 0 AND isolated_tables >= 0"
    ).toPandas()
    gains = eligible.dataset_id.map(recs.groupby("dataset_id").full_gain.sum()).fillna(
        0
    )
    ranked = recs.sort_values("advice_rank").groupby("dataset_id")

    assert np.allclose(eligible.optimization_score + gains, 100, atol=0.0051)
    assert recs.expected_gain.between(0, recs.full_gain).all()
    assert ranked.expected_gain.is_monotonic_decreasing.all()
    assert (ranked.advice_rank.max() == ranked.size()).all()

    unused = features.where("NOT is_used AND object_type <> 'measure'").toPandas()
    top_tables = (
        unused.groupby(["dataset_id", "table_name"])
        .size()
        .groupby("dataset_id")
        .idxmax()
    )
    column_recs = recs[recs.action == "remove_unused_columns"]
    assert set(zip(column_recs.dataset_id, column_recs.start_with_table)) == set(
        top_tables
    )
