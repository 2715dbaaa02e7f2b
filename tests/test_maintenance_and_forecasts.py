"""Incidents, service effects, change points, damage forecasts and alarm thresholds."""

import datetime
import os

import pytest
from conftest import assert_frames_match, duck
from pyspark.sql import functions as F

from gearwatch.operators import forecasts, maintenance, metrics
from gearwatch.plans import fleet, modelling

TABLES = ["gearbox_readings", "channel_specs", "asset_records"]

CASES = [
    (fleet.damage_notifications, maintenance.DAMAGE_NOTIFICATIONS_SQL, ["asset_id", "incident_start"]),
    (fleet.maintenance_effect, maintenance.MAINTENANCE_EFFECT_SQL, ["asset_id", "maintenance_date"]),
    (fleet.vibration_change_points, forecasts.VIBRATION_CHANGE_POINTS_SQL, ["asset_id"]),
    (modelling.forecast_training_table, forecasts.FORECAST_TRAINING_TABLE_SQL, ["asset_id", "day"]),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, data, fn, sql, keys):
    d = os.path.join(data_root, data)
    assert_frames_match(fn(spark, d).toPandas(), duck(d, TABLES).sql(sql).df(), keys)


def _alerts(spark, *days):
    """Made-up alerts of turbine 1 on the given days of 2024."""
    rows = [(1, datetime.date(2024, 1, 1) + datetime.timedelta(d - 1), 0.5) for d in days]
    alerts = spark.createDataFrame(rows, "asset_id bigint, day date, flagged_share double")
    return alerts.select(
        "asset_id", F.col("day").cast("timestamp").alias("window_start"),
        F.date_add("day", 1).cast("timestamp").alias("window_end"), "flagged_share",
    )


def test_incident_that_grows_is_not_notified_again(spark, tmp_path):
    rows = [(1, datetime.datetime(2023, 1, 1), None, "First"), (1, datetime.datetime(2024, 1, 20), None, "Second")]
    versions = spark.createDataFrame(rows, "asset_id bigint, valid_from timestamp, valid_to timestamp, maintenance_provider string")
    before, after = versions.where("maintenance_provider = 'First'"), versions.where("maintenance_provider = 'Second'")
    sent = maintenance.Notifications(spark, str(tmp_path / "sent"))

    def run(versions, *days):
        found = sent.notify(_alerts(spark, *days), versions).orderBy("incident_start").collect()
        return [(r.incident_start.day, r.n_alerts, str(r.notify_ts), r.maintenance_provider) for r in found]

    one = (2, 1, "2024-01-03 06:00:00", "First")
    assert run(before, 2) == [one]
    # Seven days between two alerts still belong together; the provider has changed since.
    assert run(after, 2, 10) == [(2, 2, *one[2:])]
    assert run(after, 2, 10, 30) == [(2, 2, *one[2:]), (30, 1, "2024-01-31 06:00:00", "Second")]
    # A correction that adds an earlier alert doesn't notify again either.
    assert run(after, 1, 2, 10, 30)[0] == (1, 3, *one[2:])
    assert sent.table.read().count() == 2


def test_damage_forecast_finds_damage_that_shows(spark):
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(d) for d in range(20)]
    rows = [(a, d, *[float(5 * (a % 2) + d.day / 50)] * 8, a % 2) for a in range(60) for d in days]
    schema = "asset_id bigint, day date, " + ", ".join(f"{c} double" for c in forecasts.RMS_COLUMNS) + ", turns_damaged int"
    found = forecasts.damage_forecast(spark.createDataFrame(rows, schema)).collect()
    assert [r.fold for r in found] == [0, 1, 2] and sum(r.test_rows for r in found) == len(rows)
    for r in found:
        assert r.train_rows + r.test_rows == len(rows) and r.test_rows % len(days) == 0  # whole turbines
        assert r.test_auroc >= 0.95 and r.an9_auroc == 1.0
    assert forecasts.damage_forecast(spark.createDataFrame([], schema)).count() == 0


def test_alarm_thresholds_keep_to_the_share_of_false_alarms(spark):
    choosing = spark.createDataFrame([(i / 100, 0.0) for i in range(100)] + [(0.99, 1.0)] * 5, "score double, label double")
    judging = spark.createDataFrame([(0.5, 0.0), (0.985, 0.0), (0.97, 1.0), (1.0, 1.0)], "score double, label double")
    found = [tuple(r) for r in metrics.alarm_threshold_choice(choosing, judging).collect()]
    assert found == [(0.001, 0.99, 2, 2, 0, 1), (0.01, 0.98, 2, 2, 1, 1), (0.05, 0.94, 2, 2, 1, 2)]
    none = metrics.alarm_threshold_choice(choosing.where("label = 1"), judging).collect()
    assert [tuple(r)[1:] for r in none] == [(None, 2, 2, None, None)] * 3


def test_alarm_thresholds_of_the_stored_model(spark, sf001):
    found = modelling.alarm_threshold_choice(spark, sf001).orderBy("max_false_share").collect()
    thresholds = [r.threshold for r in found]
    assert thresholds == sorted(thresholds, reverse=True)
    for r in found:
        assert r.n_false / r.n_healthy <= 2 * r.max_false_share + 0.01 or r.n_healthy < 1000
