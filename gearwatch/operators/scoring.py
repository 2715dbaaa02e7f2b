"""A table of predictions that follows the readings day by day.

Each run takes the days that have landed since the last one, in a single pass.
Of every reading it keeps the latest version, scores it if it is valid and
withdraws its prediction if it is not.  The last applied day is always taken
again, as more of it may have landed; applying a day twice changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.functions import utc_date
from gearwatch.functions.expressions import MICROS_PER_DAY
from gearwatch.operators.bronze import READING_COLUMNS, classify_readings, latest_by
from gearwatch.operators.merged_table import MergedTable
from gearwatch.operators.training import score_with_pipeline
from gearwatch.session import discard, materialize
from gearwatch.sources.tables import ChannelBounds

LOG_COLUMNS = ["ingest_day", "n_scored", "n_rescored", "n_withdrawn", "n_damaged", "n_predictions"]

#: One row per reading that ever landed, and one per ingest day.
#: A reading without a probability is invalid in its latest version; ``held_before`` tells whether it had a
#: prediction before ``ingest_day``, the day of that version.  The row of a day has no reading but an ``entry``,
#: with the raw rows that had landed by then and the run that applied them.  Both lie in one table, so that a run
#: is complete with its entries or not at all.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_day", T.DateType()),
        T.StructField("probability_damaged", T.DoubleType()),
        T.StructField("held_before", T.BooleanType()),
        T.StructField("entry", T.StructType([T.StructField(c, T.LongType()) for c in [*LOG_COLUMNS[1:], "n_rows", "run"]])),
    ]
)


def _latest(rows: DataFrame) -> DataFrame:
    readings = latest_by(rows.where("entry is null"), "reading_id", ["ingest_ts"])
    return readings.unionByName(latest_by(rows.where("entry is not null"), "ingest_day", ["entry.run"]))


class ScoringLedger:
    """Predictions and their log in ``folder``, which any later session can go on with."""

    def __init__(self, spark: SparkSession, folder: str, bounds: ChannelBounds):
        self.spark, self.bounds = spark, bounds
        self._table = MergedTable(spark, folder, LEDGER_SCHEMA, _latest)

    def _entries(self) -> DataFrame:
        return self._table.read().where("entry is not null").select("ingest_day", "entry.*")

    def log(self) -> DataFrame:
        return self._entries().select(*LOG_COLUMNS)

    def predictions(self) -> DataFrame:
        """One row per reading whose latest version is valid."""
        return self._table.read().where("probability_damaged is not null").select(
            "reading_id", "asset_id", "ts", "probability_damaged",
            (F.col("probability_damaged") > 0.5).cast("int").alias("prediction"),
        )

    def run(self, raw: DataFrame, model: PipelineModel, before: datetime.date | None = None) -> bool:
        """Apply all days from the last applied one on, up to ``before``; tell whether anything was new."""
        day = utc_date(F.col("ingest_ts"))
        last = self._entries().orderBy(F.desc("ingest_day")).first()
        if last:
            raw = raw.where(F.col("ingest_ts") >= _start_of(last["ingest_day"]))
        if before:
            raw = raw.where(F.col("ingest_ts") < _start_of(before))
        landed = {r[0]: r[1] for r in raw.groupBy(day).count().collect()}  # one row per day
        if not landed or (last and landed == {last["ingest_day"]: last["n_rows"]}):
            return False
        changes = materialize(self._changes(raw, model))
        readings = changes.drop("held").withColumn("entry", F.lit(None).cast(LEDGER_SCHEMA["entry"].dataType))
        self._table.append(readings.unionByName(self._day_entries(changes, landed, last)))
        discard(changes)
        return True

    def _changes(self, raw: DataFrame, model: PipelineModel) -> DataFrame:
        """The last version that each reading got on each day, scored if valid, with what the table held before."""
        dated = raw.where("reading_id is not null").select(*READING_COLUMNS, utc_date(F.col("ingest_ts")).alias("ingest_day"))
        newest = classify_readings(latest_by(dated, ["reading_id", "ingest_day"], ["ingest_ts"]), self.bounds)
        newest = materialize(newest)
        columns = ["reading_id", "asset_id", "ts", "ingest_ts", "ingest_day", "probability_damaged"]
        valid = score_with_pipeline(model, newest.where("reason is null").drop("label", "reason")).select(*columns)
        invalid = newest.where("reason is not null").withColumn("probability_damaged", F.lit(None).cast("double"))
        known = self._table.read().where("entry is null").select(
            "reading_id", F.col("ingest_day").alias("known_day"), "held_before",
            F.col("probability_damaged").isNotNull().alias("known_held"),
        )
        changes = valid.unionByName(invalid.select(*columns)).join(known, "reading_id", "left")
        held = F.col("probability_damaged").isNotNull()
        # At most one row per reading and day.
        by_day = Window.partitionBy("reading_id").orderBy("ingest_day")
        at_first = F.when(F.col("known_day") < F.col("ingest_day"), F.col("known_held")).otherwise(F.col("held_before"))
        before = F.coalesce(F.lag(held).over(by_day), at_first, F.lit(False))
        return changes.select(*columns, before.alias("held_before"), held.alias("held"))

    def _day_entries(self, changes: DataFrame, landed: dict, last) -> DataFrame:
        counts = changes.groupBy("ingest_day").agg(
            F.count_if("held").alias("n_scored"),
            F.count_if(F.col("held") & F.col("held_before")).alias("n_rescored"),
            F.count_if(~F.col("held") & F.col("held_before")).alias("n_withdrawn"),
            F.count_if(F.col("probability_damaged") > 0.5).alias("n_damaged"),
        )
        total = 0
        if last:  # the table as it was before the last applied day, which is applied again
            total = last["n_predictions"] - last["n_scored"] + last["n_rescored"] + last["n_withdrawn"]
        rows, run = [], self._table.last_batch() + 1
        for r in counts.orderBy("ingest_day").collect():  # one row per day
            total += r["n_scored"] - r["n_rescored"] - r["n_withdrawn"]
            entry = (*r[1:], total, landed[r["ingest_day"]], run)
            rows.append((None, None, None, None, r["ingest_day"], None, None, entry))
        return self.spark.createDataFrame(rows, LEDGER_SCHEMA)


def _start_of(day: datetime.date):
    days = (day - datetime.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(days * MICROS_PER_DAY))
