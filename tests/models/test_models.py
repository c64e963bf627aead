"""Evaluate the models on held-out data."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from tests.awkward_tables import utc_datetime
from tests.support import collect_rows, write_tables
from tradeyard.models.car_prices import predict_car_prices
from tradeyard.models.counterparty_segments import segment_counterparties
from tradeyard.models.job_durations import forecast_job_durations
from tradeyard.sources.tables import load_table


def relative_error(held_out, training_values):
    """Return the log-scale MAE of (actual, predicted) pairs relative to a constant baseline.

    The baseline predicts the geometric mean of the training values.
    """
    actual, predicted = np.log(np.array(held_out, dtype=float)).T
    baseline = np.log(np.array(training_values, dtype=float)).mean()
    return np.abs(predicted - actual).mean() / np.abs(baseline - actual).mean()


def test_car_price_model_beats_constant_baseline(spark, sample_dir):
    offers = collect_rows(predict_car_prices(spark, sample_dir))
    priced_offers = [
        offer[3:]
        for offer in offers
        if offer[3] and offer[3].isdigit() and int(offer[3])
    ]
    held_out = [
        (price, estimate)
        for price, is_training, estimate in priced_offers
        if not is_training
    ]
    assert relative_error(held_out, [offer[3] for offer in offers if offer[4]]) < 0.3


def test_recovers_known_price_function_and_ignores_held_out_prices(spark, tmp_path):
    def true_price(make, year, power):
        return {"a": 90, "b": 150}[make] * 1.07 ** (year - 2000) * power**1.1

    cars = product("ab", range(2000, 2020), (60, 200))
    offers = [
        (*car, str(round(true_price(*car))) if car[1] % 5 else "1") for car in cars
    ]
    predictions_df = predict_car_prices(spark, write_tables(tmp_path, cars=offers))
    for *car, _, _, estimate in collect_rows(predictions_df):
        assert estimate == pytest.approx(true_price(*car), rel=0.01)


def test_extreme_offers_get_finite_prices_and_invalid_offers_are_dropped(
    spark, tmp_path
):
    valid_rows = [
        ("a", 2001, 90.0, "5"),
        ("a", 2002, 91.0, "9" * 15),
        ("new", -(2**63), 1e308, ""),
    ]
    valid_rows += [(None, 2**63 - 1, 5e-324, "3")]
    invalid_rows = [
        ("a", 2001, power, "5") for power in (math.nan, math.inf, 0.0, -1.0, None)
    ]
    offers = collect_rows(
        predict_car_prices(
            spark, write_tables(tmp_path, cars=valid_rows + invalid_rows)
        )
    )
    assert {offer[:4] for offer in offers} == set(valid_rows)
    assert all(0 < offer[5] < math.inf for offer in offers)


def test_prediction_is_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, cars=[("a", 2000, 90.0, "5")])
    assert collect_rows(predict_car_prices(spark, data_dir)) == [
        ("a", 2000, 90.0, "5", False, None)
    ]


def test_duration_forecast_beats_constant_baseline(spark, sample_dir):
    history_df = (
        load_table(spark, sample_dir, "perf_metrics").dropna().where("duration > 0")
    )
    training_values = [
        row[2] for row in collect_rows(history_df) if row[3] < datetime(2021, 10, 1)
    ]
    forecasts_df = forecast_job_durations(spark, sample_dir).where("duration > 0")
    assert (
        relative_error(
            collect_rows(forecasts_df.select("duration", "predicted_seconds")),
            training_values,
        )
        < 0.6
    )


def test_forecast_extrapolates_trend_for_known_and_unseen_jobs(spark, tmp_path):
    cutoff = utc_datetime("2021-10-01")
    training_rows = [
        (n, "load", Decimal(2**n), cutoff + timedelta(days=30 * (n - 8)))
        for n in range(8)
    ]
    held_out_rows = [
        (8, "load", Decimal(1), cutoff),
        (9, "new", None, cutoff),
        (10, None, None, cutoff),
    ]
    forecasts_df = forecast_job_durations(
        spark, write_tables(tmp_path, perf_metrics=training_rows + held_out_rows)
    )
    predictions = dict(
        collect_rows(forecasts_df.select("entry_id", "predicted_seconds"))
    )
    assert predictions == pytest.approx({8: 256, 9: 256})


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    segments_pdf = segment_counterparties(spark, sample_dir).toPandas()
    shares = segments_pdf.filter(like="share_")
    residuals = shares - shares.groupby(segments_pdf.segment_no).transform("mean")
    assert np.allclose(shares.sum(axis=1), 1) and set(segments_pdf.segment_no) == set(
        range(5)
    )
    assert (residuals**2).to_numpy().sum() < 0.3 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("profiles", [0, 3, 5])
def test_similar_but_distinct_profiles_get_separate_segments(spark, tmp_path, profiles):
    trades = [
        {"counterparty_id": 10 * profile + multiplier, "trade_ccy": currency}
        for profile in range(profiles)
        for multiplier in (1, 2)
        for currency in (["DKK"] * 20 + ["USD"] * profile) * multiplier + ["dkk"]
    ]
    segments_df = segment_counterparties(
        spark, write_tables(tmp_path, booked_trades=trades)
    )
    distinct_counts = count_distinct("segment_no"), count_distinct(
        "share_usd", "segment_no"
    )
    assert collect_rows(segments_df.agg(*distinct_counts)) == [(profiles, profiles)]
