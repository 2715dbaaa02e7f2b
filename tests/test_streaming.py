"""Streams: equality with batch results, and stop/restart from checkpoints.

The restart tests replay the message table as several files arriving one
after another (split by arrival time), so a stream can be stopped between
them and resumed.
"""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from gearwatch.plans import streams
from gearwatch.plans.inputs import bounds
from gearwatch.plans.modelling import deployable_model
from gearwatch.sources import messages
from gearwatch.sources.tables import read_channel_specs, read_messages
from gearwatch.streaming import jobs

TABLES = ["reading_messages", "channel_specs", "asset_records"]


def _stage(spark, data_dir, parts):
    """Write the message table as `parts` files in arrival order; return (folder, list of files)."""
    msgs = read_messages(spark, data_dir)
    ranked = msgs.withColumn("_part", F.ntile(parts).over(Window.orderBy("arrival_ts", "msg_id")))
    staged = tempfile.mkdtemp(prefix="staged-messages-")
    pieces = []
    for i in range(1, parts + 1):
        folder = os.path.join(staged, f"part-{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        pieces.append(folder)
    return staged, pieces


def _feed(pieces, upto, feed_dir):
    """Copy the first `upto` staged files into the feed folder (copies, so the stream sees new files)."""
    import shutil

    os.makedirs(feed_dir, exist_ok=True)
    for i, folder in enumerate(pieces[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                target = os.path.join(feed_dir, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(folder, f), target)


@pytest.mark.parametrize(
    "fn,sql,keys",
    [
        (streams.stream_bronze_ingest, messages.INGEST_JSON_MESSAGES_SQL, ["reading_id"]),
        (streams.stream_class_counts, jobs.STREAM_CLASS_COUNTS_SQL, ["ReadingType"]),
        (streams.stream_asset_window_stats, jobs.STREAM_ASSET_WINDOW_STATS_SQL, ["asset_id", "window_start"]),
        (streams.stream_quarantine_summary, jobs.STREAM_QUARANTINE_SUMMARY_SQL, ["partition", "reason"]),
        (streams.stream_enriched_readings, jobs.STREAM_ENRICHED_READINGS_SQL, ["reading_id"]),
    ],
    ids=["bronze", "class_counts", "window_stats", "quarantine", "enriched"],
)
def test_stream_final_result_matches_sql(spark, sf001, fn, sql, keys):
    assert_frames_match(fn(spark, sf001).toPandas(), duck(sf001, TABLES).sql(sql).df(), keys)


def test_alert_stream_matches_sql(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = streams.damage_alerts_stream(spark, d).toPandas()
    want = duck(d, TABLES).sql(jobs.DAMAGE_ALERTS_STREAM_SQL).df()
    assert_frames_match(got, want, ["asset_id", "window_start"])


def test_any_file_order_and_restarts_give_each_reading_once(spark, sf001):
    """The latest files come first, with a stop after each; the scores and classes follow the same readings."""
    _, pieces = _stage(spark, sf001, 4)
    work = tempfile.mkdtemp(prefix="stream-restart-")
    feed = os.path.join(work, "feed")
    b = bounds(spark, sf001)
    out = os.path.join(work, "out")
    for upto in (1, 3, 3, 4):
        _feed(pieces[::-1], upto, feed)
        landed = jobs.land_message_stream(jobs.message_stream(spark, feed, files_per_batch=1), b, out)
        onward = jobs.landed_stream(spark, landed)
        onward_table = jobs.append_stream(onward, out, "onward")
    want = messages.ingest_json_messages(read_messages(spark, sf001), b)
    got = jobs.landed_readings(spark, landed)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    settled = jobs.settled(spark.read.schema(onward.schema).parquet(onward_table))
    assert settled.count() == want.count() and settled.exceptAll(want.select(*settled.columns)).count() == 0
    rejected = messages.quarantine_messages(read_messages(spark, sf001), b)
    assert jobs.landed_quarantine(spark, landed).exceptAll(rejected).count() == 0
    assert jobs.landed_quarantine(spark, landed).count() == rejected.count()


@pytest.mark.parametrize("latest_first", [False, True])
def test_windows_are_final_when_appended(spark, sf001, latest_first):
    _, pieces = _stage(spark, sf001, 3)
    work = tempfile.mkdtemp(prefix="window-restart-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "stats")
    b = bounds(spark, sf001)
    want = duck(sf001, TABLES).sql(jobs.STREAM_ASSET_WINDOW_STATS_SQL).df()
    seen = set()
    for upto, ended in ((1, False), (2, False), (3, False), (3, True), (3, True)):
        _feed(pieces[::-1] if latest_first else pieces, upto, feed)
        landed = jobs.land_messages_by_day(jobs.message_stream(spark, feed, 1), b, os.path.join(work, "bronze"))
        # Files that may come in any order keep all windows open until the feed ends.
        disorder = 24 * 365 * 100 if latest_first else 0
        final, still_open = jobs.append_final_windows(spark, landed, jobs.HOURLY_STATS, out, ended, disorder)
        rows = set(final.collect())
        assert seen <= rows and (latest_first or rows)
        seen = rows
        if upto == 3:
            assert_frames_match(final.unionByName(still_open).toPandas(), want, ["asset_id", "window_start"])
    assert still_open.count() == 0


@pytest.mark.parametrize(
    "job,scale", [(streams.stream_asset_window_stats, "sf0.01"), (streams.damage_alerts_stream, "sf0.1")], ids=["stats", "alerts"]
)
def test_a_feed_in_two_halves_gives_the_same_windows(spark, data_root, job, scale):
    data_dir = os.path.join(data_root, scale)
    _, pieces = _stage(spark, data_dir, 2)
    work = tempfile.mkdtemp(prefix="two-halves-")
    read_channel_specs(spark, data_dir).write.parquet(os.path.join(work, "channel_specs.parquet"))
    feed, out = os.path.join(work, "reading_messages.parquet"), os.path.join(work, "out")
    counts = []
    for upto in (1, 2):
        _feed(pieces, upto, feed)
        got = job(spark, work, out)
        counts.append(got.count())
    want = job(spark, data_dir)
    assert counts[0] < counts[1] == want.count()
    assert got.exceptAll(want).count() == 0


def test_each_reading_is_scored_once_in_any_file_order(spark, sf001):
    """The latest files come first, with a stop after each; a replayed batch changes nothing."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(deployable_model(spark, sf001))
    _, pieces = _stage(spark, sf001, 3)
    work = tempfile.mkdtemp(prefix="score-restart-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    for upto in (1, 2, 2, 3):
        _feed(pieces[::-1], upto, feed)
        landed = jobs.land_message_stream(jobs.message_stream(spark, feed, 1), bounds(spark, sf001), out)
        table = jobs.score_stream(jobs.landed_stream(spark, landed), model, out)
    want = streams.score_reading_stream(spark, sf001)
    got = table.read().select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    # Each reading meets the model once: beside the scores there are only those that moved to an earlier copy.
    stored = spark.read.parquet(*[os.path.join(out, "scores", f"part-{name}") for _, _, name in table.parts()])
    assert stored.groupBy("reading_id").agg(F.countDistinct("probability_damaged").alias("n")).where("n > 1").count() == 0
    assert not table.append(stored.limit(0), batch=table.last_batch())


def test_a_job_called_again_reads_only_new_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-resume-")
    first = streams.stream_class_counts(spark, sf001, out).collect()
    files = sorted(os.listdir(os.path.join(out, "landed")))
    assert sorted(streams.stream_class_counts(spark, sf001, out).collect(), key=str) == sorted(first, key=str)
    assert sorted(os.listdir(os.path.join(out, "landed"))) == files


def test_stream_scores_equal_batch_scores(spark, sf001):
    from pyspark.ml import PipelineModel

    from gearwatch.operators import training

    streamed = streams.score_reading_stream(spark, sf001)
    folder = deployable_model(spark, sf001)
    parsed = messages.ingest_json_messages(read_messages(spark, sf001), bounds(spark, sf001))
    batch = training.score_with_pipeline(PipelineModel.load(folder), parsed).select(
        "reading_id", "asset_id", "ts", "probability_damaged", "prediction"
    )
    assert streamed.count() == parsed.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    status = streams.live_turbine_status(spark, sf001, model_dir=folder).toPandas().set_index("asset_id")
    rows = batch.toPandas().sort_values(["ts", "reading_id"]).groupby("asset_id")
    assert (status.n.sort_index() == rows.size()).all() and (status.n_damaged.sort_index() == rows.prediction.sum()).all()
    assert (status.last_reading_id.sort_index() == rows.reading_id.last()).all()
