"""Signs of damage to come: change points of a turbine's vibration and forecasts from its past week.

Everything is computed from sums per turbine and day, so a turbine's readings are
never sorted or gathered; windows run over its days.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch import CHANNELS, DAMAGED, HEALTHY
from gearwatch.functions import uniform_draw, utc_date, utc_instant
from gearwatch.functions.expressions import MICROS_PER_DAY
from gearwatch.operators.backtests import class_sizes, held_out_metrics
from gearwatch.operators.bronze import BRONZE_CTE_SQL, rejection_reason
from gearwatch.operators.fleet import ONSET_NOT_BEFORE
from gearwatch.operators.metrics import exact_auroc
from gearwatch.operators.sampling import NUM_FOLDS
from gearwatch.session import discard, materialize
from gearwatch.sources.tables import ChannelBounds

MIN_READINGS_PER_SIDE = 20
PAST_DAYS = 7
AHEAD_DAYS = 14
RMS_COLUMNS = [f"rms_{c.lower()}" for c in CHANNELS]


def _timed(readings: DataFrame) -> DataFrame:
    """Readings of a known turbine, those of clocks that were never set left out."""
    return readings.where(F.col("asset_id").isNotNull() & (F.col("ts") >= utc_instant(ONSET_NOT_BEFORE)))


def vibration_change_points(current: DataFrame, bounds: ChannelBounds, min_readings: int = MIN_READINGS_PER_SIDE) -> DataFrame:
    """The day at whose start each turbine's AN9 is best cut into two stretches of different strength.

    ``current`` holds the latest version of every reading; labels play no part.
    The gain of a cut is the log-likelihood ratio (doubled) of two normal
    distributions around zero against one.
    """
    valid = current.where(rejection_reason(bounds, F.lit(HEALTHY)).isNull())
    daily = _timed(valid).groupBy("asset_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("AN9") * F.col("AN9")).alias("squares")
    )
    whole = Window.partitionBy("asset_id")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Summed from the end, not by subtraction: a stretch of zeros must give exactly zero.
    later = whole.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = daily.select(
        "asset_id", "day",
        F.sum("n").over(earlier).alias("n_before"), F.sum("squares").over(earlier).alias("before"),
        F.sum("n").over(later).alias("n_after"), F.sum("squares").over(later).alias("after"),
    ).where((F.col("n_before") >= min_readings) & (F.col("n_after") >= min_readings) & (F.col("before") > 0) & (F.col("after") > 0))

    def spread(n, squares):
        return n * F.log(squares / n)

    n1, n2, s1, s2 = (F.col(c) for c in ("n_before", "n_after", "before", "after"))
    gain = F.round(spread(n1 + n2, s1 + s2) - spread(n1, s1) - spread(n2, s2), 6)
    row = F.struct(
        F.col("day").alias("change_day"), "n_before", "n_after", F.sqrt(s1 / n1).alias("rms_before"), F.sqrt(s2 / n2).alias("rms_after"), "gain"
    )
    best = F.max_by(row, F.struct("gain", -F.unix_date("day")))
    return cuts.withColumn("gain", F.greatest(gain, F.lit(0.0))).groupBy("asset_id").agg(best.alias("_cut")).select("asset_id", "_cut.*")


def forecast_training_table(bronze: DataFrame, past: int = PAST_DAYS, ahead: int = AHEAD_DAYS) -> DataFrame:
    """Per turbine and day before damage: the past days' vibration, and whether damage shows in the days ahead.

    A day counts if the turbine has readings in the ``past`` days before it and the readings reach ``ahead`` days beyond it.
    """
    squares = [F.sum(F.col(c) * F.col(c)).alias(r) for c, r in zip(CHANNELS, RMS_COLUMNS)]
    daily = materialize(
        _timed(bronze).groupBy("asset_id", utc_date(F.col("ts")).alias("day")).agg(
            F.count("*").alias("n"), *squares, F.max("ts").alias("last_ts"), F.count_if(F.col("ReadingType") == DAMAGED).alias("n_damaged")
        )
    )
    latest = daily.agg(F.unix_micros(F.max("last_ts"))).first()[0]
    last_day = (latest or 0) // MICROS_PER_DAY - ahead
    onset = daily.where("n_damaged > 0").groupBy("asset_id").agg(F.min("day").alias("onset"))
    # Each day's sums go to the days whose past they belong to.
    following = F.explode(F.sequence(F.lit(1), F.lit(past)))
    spread = daily.select("asset_id", "day", "n", *RMS_COLUMNS, following.alias("later")).withColumn("day", F.date_add("day", F.col("later")))
    weeks = spread.where(F.unix_date("day") <= last_day).groupBy("asset_id", "day").agg(*[F.sum(c).alias(c) for c in ["n", *RMS_COLUMNS]])
    before_damage = weeks.join(onset, "asset_id", "left").where("onset is null or onset >= day")
    turns = F.coalesce(F.col("onset") < F.date_add("day", ahead), F.lit(False)).cast("int")
    return before_damage.select(
        "asset_id", "day", "n", *[F.sqrt(F.col(c) / F.col("n")).alias(c) for c in RMS_COLUMNS], turns.alias("turns_damaged")
    )


def damage_forecast(table: DataFrame) -> DataFrame:
    """How well forests tell from the past week that a turbine turns damaged, on turbines they have not seen."""
    fold = F.floor(F.lit(NUM_FOLDS) * uniform_draw("asset_id", "fold")).cast("int").alias("fold")
    rows = materialize(table.select("asset_id", *RMS_COLUMNS, F.col("turns_damaged").cast("double").alias("label"), fold))
    out = []
    for (k,) in sorted(rows.select("fold").distinct().collect()):  # at most three
        train, test = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        train_sizes, test_sizes = class_sizes(train), class_sizes(test)
        auroc, _ = held_out_metrics(train, test, [VectorAssembler(inputCols=RMS_COLUMNS, outputCol="features")], train_sizes, test_sizes)
        plain = exact_auroc(test.withColumn("score", F.round("rms_an9", 6))).first()["auroc"]
        out.append((k, *train_sizes, *test_sizes, auroc, plain))
    discard(rows)
    return table.sparkSession.createDataFrame(
        out,
        "fold int, train_rows bigint, train_positive bigint, test_rows bigint, test_positive bigint, test_auroc double, an9_auroc double",
    )


VIBRATION_CHANGE_POINTS_SQL = BRONZE_CTE_SQL.replace("upper(trim(ReadingType, chr(32) || chr(9) || chr(13) || chr(10)))", "'HEALTHY'") + """
, r AS (
  SELECT asset_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, AN9 * AN9 AS square
  FROM valid_readings WHERE asset_id IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), cuts AS (
  SELECT c.asset_id, c.day, count(*) FILTER (WHERE r.day < c.day) AS n1, count(*) FILTER (WHERE r.day >= c.day) AS n2,
    avg(square) AS v, avg(square) FILTER (WHERE r.day < c.day) AS v1, avg(square) FILTER (WHERE r.day >= c.day) AS v2
  FROM (SELECT DISTINCT asset_id, day FROM r) c JOIN r USING (asset_id) GROUP BY c.asset_id, c.day
), gains AS (
  SELECT *, round((n1 + n2) * ln(v) - n1 * ln(v1) - n2 * ln(v2), 6) AS gain
  FROM (SELECT * FROM cuts WHERE n1 >= 20 AND n2 >= 20 AND v1 > 0 AND v2 > 0)
)
SELECT asset_id, day AS change_day, n1 AS n_before, n2 AS n_after, sqrt(v1) AS rms_before, sqrt(v2) AS rms_after, gain
FROM gains QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY gain DESC, day) = 1
"""

FORECAST_TRAINING_TABLE_SQL = BRONZE_CTE_SQL + f"""
, r AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS read_on
  FROM valid_readings WHERE asset_id IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), days AS (
  SELECT DISTINCT asset_id, read_on + CAST(k AS INTEGER) AS day FROM r, range(1, 8) t(k)
), weeks AS (
  SELECT d.asset_id, d.day, count(*) AS n, {", ".join(f"sqrt(avg({c} * {c})) AS {m}" for c, m in zip(CHANNELS, RMS_COLUMNS))}
  FROM days d JOIN r ON r.asset_id = d.asset_id AND r.read_on >= d.day - 7 AND r.read_on < d.day GROUP BY d.asset_id, d.day
), onset AS (SELECT asset_id, min(read_on) AS onset FROM r WHERE ReadingType = 'DAMAGED' GROUP BY asset_id)
SELECT w.*, CAST(coalesce(onset < day + 14, false) AS INTEGER) AS turns_damaged
FROM weeks w LEFT JOIN onset USING (asset_id)
WHERE (onset IS NULL OR onset >= day) AND day + 14 <= (SELECT max(ts) AT TIME ZONE 'UTC' FROM r)
"""
