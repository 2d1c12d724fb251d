"""Forecasts against later readings, beside the two plainest forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cityflow.operators.forecast import forecast_readings
from cityflow.plans import analysis
from tests.conftest import data_dir

COLUMNS = ("free_bikes", "empty_slots")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_errors_are_near_those_of_the_better_plain_forecast(spark, scale):
    got = analysis.forecast_station_bikes(spark, data_dir(scale)).toPandas()
    as_of = got["start"].min()
    rows = analysis.records(spark, data_dir(scale), "stations").where("id IS NOT NULL AND free_bikes IS NOT NULL AND empty_slots IS NOT NULL")
    rows = rows.select("id", "seq", "timestamp", "modified", *COLUMNS).dropDuplicates(["seq"]).toPandas()
    known, later = rows[rows["timestamp"] <= as_of], rows[rows["timestamp"] > as_of].copy()
    assert len(got) == 24 * known["id"].nunique() and (got[list(COLUMNS)] >= 0).all().all()
    later["start"] = as_of + (later["modified"] - as_of) // dt.timedelta(hours=1) * dt.timedelta(hours=1)
    both = later.merge(got, on=["id", "start"], suffixes=("", "_expected"))
    newest = known.sort_values(["modified", "seq"]).groupby("id").last()
    for c in COLUMNS:
        error = lambda expected: (both[c] - expected).abs().mean()
        plain = min(error(both["id"].map(known.groupby("id")[c].mean())), error(both["id"].map(newest[c])))
        assert error(both[f"{c}_expected"]) <= 1.1 * plain


def test_later_readings_have_no_influence(spark):
    after = dt.datetime(2026, 3, 20, 7, 30, tzinfo=dt.timezone.utc)
    rows = analysis.records(spark, data_dir("odd"), "stations").where("id IS NOT NULL AND modified IS NOT NULL AND free_bikes >= 0 AND empty_slots >= 0")
    all_rows, known = (sorted(forecast_readings(r, after, COLUMNS).collect()) for r in (rows, rows.where(F.col("timestamp") <= F.lit(after))))
    assert all_rows == known and all_rows
    assert forecast_readings(rows.limit(0), after, COLUMNS).count() == 0
