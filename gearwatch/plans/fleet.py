"""Master-data and fleet jobs: asset records, enrichment and per-turbine reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import assets, fleet, forecasts, maintenance
from gearwatch.plans.inputs import bounds, bronze, current
from gearwatch.session import committed_subdirs, named_dir, work_dir
from gearwatch.sources import asset_records
from gearwatch.sources.tables import read_asset_records


def parse_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns from every parseable turbine master record."""
    return asset_records.parse_asset_records(read_asset_records(spark, data_dir))


def quarantine_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master records that cannot be parsed, with a reason."""
    return asset_records.quarantine_asset_records(read_asset_records(spark, data_dir))


def current_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current master table as a lazy DataFrame (latest parseable version per turbine)."""
    return assets.merge_asset_master(None, parse_asset_records(spark, data_dir))


def asset_master_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all record versions into the current master table, write it and its quarantine, read it back.

    Each merge writes a new, numbered state of the table in ``out_dir`` and
    starts from the last complete one; without ``out_dir`` the table begins empty.
    """
    records = read_asset_records(spark, data_dir)
    out = out_dir or work_dir(spark, "asset_master_upsert")
    done = committed_subdirs(spark, out, "master-")
    current = spark.read.parquet(os.path.join(out, f"master-{done[-1]}")) if done else None
    following = f"{int(done[-1]) + 1 if done else 0:09d}"
    master = assets.merge_asset_master(current, asset_records.parse_asset_records(records))
    rejected = asset_records.quarantine_asset_records(records)
    rejected.write.mode("overwrite").parquet(os.path.join(out, f"quarantine-{following}"))
    master.write.mode("overwrite").parquet(os.path.join(out, f"master-{following}"))
    return spark.read.parquet(os.path.join(out, f"master-{following}"))


def asset_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every turbine's master-record versions."""
    return assets.asset_master_history(parse_asset_records(spark, data_dir))


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bronze reading with its turbine's current attributes."""
    return assets.enrich_readings(bronze(spark, data_dir), current_master(spark, data_dir))


def enrich_readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bronze reading with the attributes in force at its time."""
    return assets.enrich_readings_as_of(bronze(spark, data_dir), parse_asset_records(spark, data_dir))


def asset_damage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: readings, damaged labels, fixed-rule flags and time range."""
    return fleet.asset_damage_summary(bronze(spark, data_dir))


def fleet_damage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage rates per turbine maker and model."""
    return fleet.fleet_damage_by_model(enrich_readings(spark, data_dir))


def damage_onset_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each turbine first produced a damaged reading, with counts before and after."""
    return fleet.damage_onset_by_asset(bronze(spark, data_dir))


def asset_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vibration statistics per turbine."""
    return fleet.asset_window_stats(bronze(spark, data_dir))


def damage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-days with enough high-vibration readings."""
    return fleet.damage_alerts(bronze(spark, data_dir))


def maintenance_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 turbines most in need of maintenance."""
    return fleet.maintenance_priority(bronze(spark, data_dir), current_master(spark, data_dir))


def alert_delay_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon after each turbine's first damaged reading an alert came, and how many alerts were false."""
    return fleet.alert_delay_by_turbine(damage_alerts(spark, data_dir), damage_onset_by_asset(spark, data_dir))


def damage_notifications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Damage alerts merged into incidents, each notified once to the turbine's maintenance provider.

    The notifications in ``out_dir`` (by default a lasting folder) are kept; a later run adds those of new incidents.
    """
    parsed = parse_asset_records(spark, data_dir)
    versions = assets.asset_master_history(parsed).join(parsed.select("record_id", "maintenance_provider"), "record_id")
    sent = maintenance.Notifications(spark, out_dir or named_dir(spark, "damage_notifications", data_dir))
    return sent.notify(damage_alerts(spark, data_dir), versions.select("asset_id", "valid_from", "valid_to", "maintenance_provider"))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine's vibration in the 30 days before and after every service."""
    return maintenance.maintenance_effect(bronze(spark, data_dir), parse_asset_records(spark, data_dir))


def vibration_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each turbine's vibration changed most, whatever its labels say."""
    return forecasts.vibration_change_points(current(spark, data_dir), bounds(spark, data_dir))
