"""Maintenance: damage incidents with their notifications, and what services changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.functions import utc_date
from gearwatch.functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR
from gearwatch.operators.bronze import latest_by
from gearwatch.operators.fleet import ALERT_LATENESS_HOURS, DAMAGE_ALERTS_SQL, combined_cte, flagged
from gearwatch.operators.merged_table import MergedTable
from gearwatch.session import materialize

INCIDENT_GAP_DAYS = 7
EFFECT_DAYS = 30

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("notified_start", T.TimestampType()),
        T.StructField("notify_ts", T.TimestampType()),
        T.StructField("maintenance_provider", T.StringType()),
    ]
)


def damage_incidents(alerts: DataFrame, gap_days: int = INCIDENT_GAP_DAYS) -> DataFrame:
    """Runs of a turbine's alerts with at most ``gap_days`` between the end of one and the start of the next."""
    # One row per turbine and day at most.
    in_order = Window.partitionBy("asset_id").orderBy("window_start")
    gap = F.unix_micros("window_start") - F.unix_micros(F.lag("window_end").over(in_order))
    begins = F.coalesce(gap > gap_days * MICROS_PER_DAY, F.lit(True)).cast("int")
    numbered = alerts.withColumn("_begins", begins).withColumn("_incident", F.sum("_begins").over(in_order))
    return numbered.groupBy("asset_id", "_incident").agg(
        F.min("window_start").alias("incident_start"),
        F.max("window_end").alias("incident_end"),
        F.count("*").alias("n_alerts"),
        F.max("flagged_share").alias("peak_flagged_share"),
        F.min("window_end").alias("_first_end"),
    ).drop("_incident")


class Notifications:
    """The notifications sent so far, in ``folder``, which any later session can go on with."""

    def __init__(self, spark: SparkSession, folder: str):
        def first(rows: DataFrame) -> DataFrame:
            return latest_by(rows, ["asset_id", "notified_start"], ["notify_ts", "maintenance_provider"], earliest=True)

        self.table = MergedTable(spark, folder, NOTIFICATION_SCHEMA, first)

    def _with_sent(self, incidents: DataFrame) -> DataFrame:
        """Incidents with the first notification that was sent for any part of them, null if there is none."""
        sent = self.table.read().withColumnRenamed("asset_id", "_asset_id")
        same = (F.col("asset_id") == F.col("_asset_id")) & F.col("notified_start").between(F.col("incident_start"), F.col("incident_end"))
        notice = F.struct("notify_ts", "maintenance_provider")
        return incidents.join(sent, same, "left").groupBy(*incidents.columns).agg(F.min_by(notice, "notified_start").alias("_notice"))

    def notify(self, alerts: DataFrame, versions: DataFrame) -> DataFrame:
        """Add a notification for every incident that has none, and return all incidents with theirs.

        It goes out when the first alert can no longer change, to the provider
        that the turbine's master record names at that time (``versions``:
        ``asset_id``, ``valid_from``, ``valid_to``, ``maintenance_provider``).
        An incident that has grown keeps its notification.
        """
        incidents = materialize(damage_incidents(alerts))
        notify_ts = F.timestamp_micros(F.unix_micros("_first_end") + ALERT_LATENESS_HOURS * MICROS_PER_HOUR)
        new = self._with_sent(incidents).where("_notice is null").select("asset_id", F.col("incident_start").alias("notified_start"), notify_ts.alias("notify_ts"))
        versions = versions.withColumnRenamed("asset_id", "_asset_id")
        in_force = (
            (F.col("asset_id") == F.col("_asset_id"))
            & (F.col("valid_from") <= F.col("notify_ts"))
            & (F.col("valid_to").isNull() | (F.col("notify_ts") < F.col("valid_to")))
        )
        new = materialize(new.join(versions, in_force, "left").select(*NOTIFICATION_SCHEMA.names))
        if not new.isEmpty():
            self.table.append(new)
        return self._with_sent(incidents).select(
            "asset_id", "incident_start", "incident_end", "n_alerts", "peak_flagged_share", "_notice.*"
        )


def maintenance_effect(bronze: DataFrame, parsed: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Vibration in the ``days`` UTC days before and after every service of a turbine, the day itself left out.

    Readings are summed per turbine and day first, and every service lists its
    days, so both sides meet on equal keys and a busy turbine is reduced before the join.
    """
    rows = bronze.where("asset_id is not null and ts is not null")
    daily = rows.groupBy("asset_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("n"), F.count_if(flagged()).alias("n_flagged"), F.sum(F.col("AN9") * F.col("AN9")).alias("squares")
    )
    services = parsed.where("last_maintenance_date is not null").select("asset_id", F.col("last_maintenance_date").alias("maintenance_date")).distinct()
    offset = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("offset")
    service_days = services.select("*", offset).where("offset != 0").withColumn("day", F.date_add("maintenance_date", F.col("offset")))
    sums = []
    for side, here in (("before", F.col("offset") < 0), ("after", F.col("offset") > 0)):
        sums += [F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0)).alias(f"{c}_{side}") for c in ("n", "n_flagged", "squares")]
    both = service_days.join(daily, ["asset_id", "day"]).groupBy("asset_id", "maintenance_date").agg(*sums)
    sides = ["before", "after"]
    return both.where("n_before > 0 and n_after > 0").select(
        "asset_id", "maintenance_date", "n_before", "n_after",
        *[(F.col(f"n_flagged_{s}") / F.col(f"n_{s}")).alias(f"flagged_share_{s}") for s in sides],
        *[F.sqrt(F.col(f"squares_{s}") / F.col(f"n_{s}")).alias(f"rms_{s}") for s in sides],
    )


DAMAGE_NOTIFICATIONS_SQL = combined_cte() + f"""
, alerts AS ({DAMAGE_ALERTS_SQL}), starts AS (
  SELECT *, coalesce(window_start > lag(window_end) OVER w + INTERVAL 7 DAY, true) AS begins
  FROM alerts WINDOW w AS (PARTITION BY asset_id ORDER BY window_start)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY asset_id ORDER BY window_start) AS incident FROM starts
), incidents AS (
  SELECT asset_id, min(window_start) AS incident_start, max(window_end) AS incident_end, count(*) AS n_alerts,
    max(flagged_share) AS peak_flagged_share, min(window_end) + INTERVAL 6 HOUR AS notify_ts
  FROM numbered GROUP BY asset_id, incident
)
SELECT i.*, t.maintenance_provider
FROM incidents i
LEFT JOIN master_history h ON i.asset_id = h.asset_id AND h.valid_from <= i.notify_ts AND (h.valid_to IS NULL OR i.notify_ts < h.valid_to)
LEFT JOIN typed_records t ON h.record_id = t.record_id
"""

MAINTENANCE_EFFECT_SQL = combined_cte() + """
, services AS (
  SELECT DISTINCT asset_id, last_maintenance_date AS maintenance_date FROM typed_records WHERE last_maintenance_date IS NOT NULL
), r AS (
  SELECT asset_id, maintenance_date, CAST(ts AT TIME ZONE 'UTC' AS DATE) - maintenance_date AS days, AN9
  FROM valid_readings JOIN services USING (asset_id)
)
SELECT asset_id, maintenance_date,
  count(*) FILTER (WHERE days < 0) AS n_before, count(*) FILTER (WHERE days > 0) AS n_after,
  avg(CAST(abs(AN9) > 5 AS INTEGER)) FILTER (WHERE days < 0) AS flagged_share_before,
  avg(CAST(abs(AN9) > 5 AS INTEGER)) FILTER (WHERE days > 0) AS flagged_share_after,
  sqrt(avg(AN9 * AN9) FILTER (WHERE days < 0)) AS rms_before, sqrt(avg(AN9 * AN9) FILTER (WHERE days > 0)) AS rms_after
FROM r WHERE days BETWEEN -30 AND 30 AND days <> 0
GROUP BY asset_id, maintenance_date HAVING n_before > 0 AND n_after > 0
"""
