"""Fleet reports: per-turbine summaries, onset of damage, windows, alerts and priorities.

All per-turbine work is hash aggregation with map-side partial aggregates,
so the turbine that holds a large share of all readings is combined on every
executor before the shuffle instead of piling up in one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch import CHANNELS, DAMAGED, HEALTHY
from gearwatch.functions import floor_to, utc_instant
from gearwatch.functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR
from gearwatch.operators.metrics import FLAG_THRESHOLD
from gearwatch.session import materialize

ONSET_NOT_BEFORE = "2024-01-01 00:00:00"
ALERT_MIN_READINGS = 5
ALERT_MIN_SHARE = 0.25
ALERT_LATENESS_HOURS = 6
PRIORITY_MIN_READINGS = 50
PRIORITY_TOP = 50
PRIORITY_AS_OF = datetime.date(2024, 6, 1)


def flagged():
    return F.abs(F.col("AN9")) > F.lit(FLAG_THRESHOLD)


def asset_damage_summary(bronze: DataFrame) -> DataFrame:
    """Readings, damaged labels, fixed-rule flags and time range per turbine."""
    agg = bronze.filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ReadingType") == DAMAGED).alias("n_damaged"),
        F.count_if(flagged()).alias("n_flagged"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return agg.select(
        "asset_id", "n", "n_damaged", (F.col("n_damaged") / F.col("n")).alias("damaged_share"), "n_flagged",
        "first_ts", "last_ts",
    )


def fleet_damage_by_model(enriched: DataFrame) -> DataFrame:
    """Damage rates per normalised maker and model (readings without attributes form one group)."""
    keyed = enriched.withColumn("_oem", F.upper(F.trim(F.col("oem")))).withColumn("_model", F.upper(F.trim(F.col("model"))))
    agg = keyed.groupBy("_oem", "_model").agg(
        F.count_distinct("asset_id").alias("n_assets"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ReadingType") == DAMAGED).alias("n_damaged"),
    )
    return agg.select(
        F.col("_oem").alias("oem"), F.col("_model").alias("model"), "n_assets", "n", "n_damaged",
        (F.col("n_damaged") / F.col("n")).alias("damaged_share"),
    )


def damage_onset_by_asset(bronze: DataFrame) -> DataFrame:
    """First damaged reading per turbine and the reading counts before and after it.

    The onset per turbine is one aggregate; it is joined back (a per-turbine
    table, broadcast when small) for a second aggregate, so no turbine's
    readings are ever sorted or gathered in one task.
    """
    rows = materialize(
        bronze.filter(F.col("asset_id").isNotNull() & (F.col("ts") >= utc_instant(ONSET_NOT_BEFORE))).select(
            "asset_id", "ts", "ReadingType"
        )
    )
    onset = rows.filter(F.col("ReadingType") == DAMAGED).groupBy("asset_id").agg(F.min("ts").alias("first_damaged_ts"))
    joined = rows.join(onset, "asset_id")
    after = F.col("ts") >= F.col("first_damaged_ts")
    return joined.groupBy("asset_id", "first_damaged_ts").agg(
        F.count_if(~after).alias("n_before"),
        F.count_if(after).alias("n_after"),
        F.count_if(after & (F.col("ReadingType") == HEALTHY)).alias("healthy_after"),
    )


def asset_window_stats(bronze: DataFrame) -> DataFrame:
    """Hourly (UTC) vibration statistics per turbine."""
    rows = bronze.filter(F.col("asset_id").isNotNull() & F.col("ts").isNotNull())
    sq = sum(F.col(c) * F.col(c) for c in CHANNELS)
    agg = rows.groupBy("asset_id", floor_to(F.col("ts"), MICROS_PER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("AN9").alias("an9_mean"),
        F.stddev_samp("AN9").alias("an9_stddev"),
        F.max(F.abs(F.col("AN9"))).alias("an9_max_abs"),
        F.sum(sq).alias("_sq"),
    )
    return agg.select(
        "asset_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n", "an9_mean", "an9_stddev", "an9_max_abs",
        F.sqrt(F.col("_sq") / (F.col("n") * F.lit(len(CHANNELS)))).alias("rms_all"),
    )


def damage_alerts(
    bronze: DataFrame,
    min_readings: int = ALERT_MIN_READINGS,
    min_share: float = ALERT_MIN_SHARE,
    lateness_hours: int = ALERT_LATENESS_HOURS,
) -> DataFrame:
    """Turbine-days where enough readings exceed the vibration threshold.

    A reading counts for its UTC day only when it landed no later than the
    day's end plus the allowed lateness.
    """
    start = floor_to(F.col("ts"), MICROS_PER_DAY)
    rows = (
        bronze.filter(F.col("asset_id").isNotNull() & F.col("ts").isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(MICROS_PER_DAY)))
        .filter(
            F.unix_micros(F.col("ingest_ts"))
            <= F.unix_micros(F.col("window_end")) + F.lit(lateness_hours * MICROS_PER_HOUR)
        )
    )
    agg = rows.groupBy("asset_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(flagged()).alias("n_flagged")
    )
    share = F.col("n_flagged") / F.col("n")
    return agg.select("asset_id", "window_start", "window_end", "n", "n_flagged", share.alias("flagged_share")).filter(
        (F.col("n") >= min_readings) & (F.col("flagged_share") >= min_share)
    )


def alert_delay_by_turbine(alerts: DataFrame, onset: DataFrame) -> DataFrame:
    """How soon after a turbine's first damaged reading an alert came, and how many alerts were false.

    An alert is false when its day ended before that reading, or there is none.
    """
    true = F.col("window_end") > F.col("first_damaged_ts")
    judged = alerts.join(onset.select("asset_id", "first_damaged_ts"), "asset_id", "full").groupBy("asset_id", "first_damaged_ts").agg(
        F.count("window_end").alias("n_alerts"),
        F.count_if(F.col("window_end").isNotNull() & ~F.coalesce(true, F.lit(False))).alias("n_false_alerts"),
        F.min(F.when(true, F.col("window_start"))).alias("first_alert_start"),
    )
    days = (F.unix_micros("first_alert_start") - F.unix_micros(floor_to(F.col("first_damaged_ts"), MICROS_PER_DAY))) / MICROS_PER_DAY
    return judged.withColumn("delay_days", days.cast("int"))


def maintenance_priority(
    bronze: DataFrame,
    master: DataFrame,
    as_of: datetime.date = PRIORITY_AS_OF,
    min_readings: int = PRIORITY_MIN_READINGS,
    top: int = PRIORITY_TOP,
) -> DataFrame:
    """The top turbines by flagged share, then by days since last service (unknown first)."""
    per_asset = bronze.filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(flagged()).alias("n_flagged")
    ).filter(F.col("n") >= min_readings)
    service = master.select("asset_id", "last_maintenance_date")
    ranked = per_asset.join(service, "asset_id", "left").select(
        "asset_id", "n", "n_flagged", (F.col("n_flagged") / F.col("n")).alias("flagged_share"),
        "last_maintenance_date",
        F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("last_maintenance_date")).alias("days_since_service"),
    )
    order = [F.col("flagged_share").desc(), F.col("days_since_service").desc_nulls_first(), F.col("asset_id").asc()]
    best = ranked.orderBy(*order).limit(top)
    # At most `top` rows reach the numbering window.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "asset_id", "n", "n_flagged", "flagged_share", "last_maintenance_date", "days_since_service",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the enrichment joins and fleet reports,
# over gearbox_readings, channel_specs and asset_records.

def combined_cte() -> str:
    from gearwatch.operators.bronze import BRONZE_CTE_SQL
    from gearwatch.sources.asset_records import PARSED_RECORDS_CTE_SQL

    return BRONZE_CTE_SQL.rstrip() + ",\n" + PARSED_RECORDS_CTE_SQL.strip()[len("WITH"):] + "\n"


_ENRICH = ", ".join(f"m.{c}" for c in [
    "oem", "model", "gearbox_manufacturer", "hub_height", "rotor_diameter", "turbine_capacity",
    "last_maintenance_date", "installation_date",
])

ENRICH_READINGS_SQL = combined_cte() + f"""
SELECT v.*, {_ENRICH} FROM valid_readings v LEFT JOIN current_master m ON v.asset_id = m.asset_id
"""

ENRICH_READINGS_AS_OF_SQL = combined_cte() + f"""
, versions AS (
  SELECT h.asset_id, h.valid_from, h.valid_to, t.* EXCLUDE (asset_id)
  FROM master_history h JOIN typed_records t ON h.record_id = t.record_id
)
SELECT v.*, {_ENRICH}, m.record_id
FROM valid_readings v LEFT JOIN versions m
  ON v.asset_id = m.asset_id AND m.valid_from <= v.ts AND (m.valid_to IS NULL OR v.ts < m.valid_to)
"""

ASSET_DAMAGE_SUMMARY_SQL = combined_cte() + """
SELECT asset_id, count(*) AS n, count(*) FILTER (WHERE ReadingType = 'DAMAGED') AS n_damaged,
  count(*) FILTER (WHERE ReadingType = 'DAMAGED') / count(*) AS damaged_share,
  count(*) FILTER (WHERE abs(AN9) > 5) AS n_flagged, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_readings WHERE asset_id IS NOT NULL GROUP BY asset_id
"""

FLEET_DAMAGE_BY_MODEL_SQL = ENRICH_READINGS_SQL.replace(
    f"SELECT v.*, {_ENRICH} FROM valid_readings v LEFT JOIN current_master m ON v.asset_id = m.asset_id",
    f", e AS (SELECT v.*, {_ENRICH} FROM valid_readings v LEFT JOIN current_master m ON v.asset_id = m.asset_id)"
    """
SELECT upper(trim(oem)) AS oem, upper(trim(model)) AS model, count(DISTINCT asset_id) AS n_assets, count(*) AS n,
  count(*) FILTER (WHERE ReadingType = 'DAMAGED') AS n_damaged,
  count(*) FILTER (WHERE ReadingType = 'DAMAGED') / count(*) AS damaged_share
FROM e GROUP BY 1, 2""",
)

DAMAGE_ONSET_BY_ASSET_SQL = combined_cte() + """
, r AS (SELECT * FROM valid_readings WHERE asset_id IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
o AS (SELECT asset_id, min(ts) AS first_damaged_ts FROM r WHERE ReadingType = 'DAMAGED' GROUP BY asset_id)
SELECT o.asset_id, o.first_damaged_ts,
  count(*) FILTER (WHERE r.ts < o.first_damaged_ts) AS n_before,
  count(*) FILTER (WHERE r.ts >= o.first_damaged_ts) AS n_after,
  count(*) FILTER (WHERE r.ts >= o.first_damaged_ts AND r.ReadingType = 'HEALTHY') AS healthy_after
FROM r JOIN o USING (asset_id) GROUP BY o.asset_id, o.first_damaged_ts
"""

ASSET_WINDOW_STATS_SQL = combined_cte() + f"""
, w AS (
  SELECT *, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS window_start
  FROM valid_readings WHERE asset_id IS NOT NULL AND ts IS NOT NULL
)
SELECT asset_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n,
  avg(AN9) AS an9_mean, stddev_samp(AN9) AS an9_stddev, max(abs(AN9)) AS an9_max_abs,
  sqrt(sum({" + ".join(f"{c} * {c}" for c in CHANNELS)}) / (count(*) * {len(CHANNELS)})) AS rms_all
FROM w GROUP BY asset_id, window_start
"""

DAMAGE_ALERTS_SQL = combined_cte() + """
, w AS (
  SELECT *, make_timestamptz(epoch_us(ts) // 86400000000 * 86400000000) AS window_start
  FROM valid_readings WHERE asset_id IS NOT NULL AND ts IS NOT NULL
), c AS (
  SELECT asset_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS n,
    count(*) FILTER (WHERE abs(AN9) > 5) AS n_flagged
  FROM w WHERE ingest_ts <= window_start + INTERVAL 30 HOUR GROUP BY asset_id, window_start
)
SELECT asset_id, window_start, window_end, n, n_flagged, n_flagged / n AS flagged_share
FROM c WHERE n >= 5 AND n_flagged / n >= 0.25
"""

MAINTENANCE_PRIORITY_SQL = combined_cte() + """
, a AS (
  SELECT asset_id, count(*) AS n, count(*) FILTER (WHERE abs(AN9) > 5) AS n_flagged
  FROM valid_readings WHERE asset_id IS NOT NULL GROUP BY asset_id HAVING count(*) >= 50
), r AS (
  SELECT a.asset_id, a.n, a.n_flagged, a.n_flagged / a.n AS flagged_share, m.last_maintenance_date,
    CAST(DATE '2024-06-01' - m.last_maintenance_date AS INTEGER) AS days_since_service
  FROM a LEFT JOIN current_master m USING (asset_id)
)
SELECT CAST(row_number() OVER (ORDER BY flagged_share DESC, days_since_service DESC NULLS FIRST, asset_id) AS INTEGER) AS rank,
  asset_id, n, n_flagged, flagged_share, last_maintenance_date, days_since_service
FROM r ORDER BY rank LIMIT 50
"""

ALERT_DELAY_BY_TURBINE_SQL = f"""
WITH alerts AS ({DAMAGE_ALERTS_SQL}), onset AS ({DAMAGE_ONSET_BY_ASSET_SQL}),
j AS (
  SELECT asset_id, first_damaged_ts, window_start, window_end, coalesce(window_end > first_damaged_ts, false) AS hit
  FROM alerts FULL JOIN onset USING (asset_id)
), g AS (
  SELECT asset_id, first_damaged_ts, count(window_end) AS n_alerts,
    count(window_end) FILTER (WHERE NOT hit) AS n_false_alerts, min(window_start) FILTER (WHERE hit) AS first_alert_start
  FROM j GROUP BY ALL
)
SELECT *, CAST(epoch_us(first_alert_start) // 86400000000 - epoch_us(first_damaged_ts) // 86400000000 AS INTEGER) AS delay_days FROM g
"""
