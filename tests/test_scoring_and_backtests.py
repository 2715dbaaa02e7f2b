"""Nightly scoring, tests on later months and unseen turbines, and the tables that grow by batches."""

import datetime
import os
import tempfile

import pytest
from conftest import assert_frames_match, duck
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.operators import combined
from gearwatch.operators.bronze import latest_by
from gearwatch.operators.merged_table import MergedTable, publish, published
from gearwatch.operators.scoring import ScoringLedger
from gearwatch.plans import landing, modelling
from gearwatch.plans.fleet import enrich_readings_as_of
from gearwatch.plans.inputs import bounds, bronze
from gearwatch.sources.tables import read_readings


@pytest.fixture(scope="module")
def model(spark, sf001):
    return PipelineModel.load(modelling.deployable_model(spark, sf001))


def ledger(spark, sf001, folder):
    return ScoringLedger(spark, folder, bounds(spark, sf001))


def plain_log(spark, data_dir, scores: dict) -> list[tuple]:
    """The log of a run day by day, from all versions of all readings."""
    readings = read_readings(spark, data_dir).withColumn("day", F.to_date("ingest_ts"))
    valid = bounds(spark, data_dir)
    from gearwatch.operators.bronze import classify_readings

    by_day: dict = {}
    for r in classify_readings(readings, valid).orderBy("ingest_ts").select("day", "reading_id", "reason").collect():
        by_day.setdefault(r.day, {})[r.reading_id] = r.reason is None
    held, log = set(), []
    for day, landed in sorted(by_day.items()):
        good, bad = {i for i, ok in landed.items() if ok}, {i for i, ok in landed.items() if not ok}
        rescored, withdrawn = len(good & held), len(bad & held)
        held = (held | good) - bad
        log.append((day, len(good), rescored, withdrawn, len(held)))
    assert held == set(scores)
    return log


def test_nightly_runs_follow_the_readings_day_by_day(spark, sf001, model):
    raw = read_readings(spark, sf001)
    nightly = ledger(spark, sf001, tempfile.mkdtemp())
    # The second run finds the last day of the first grown, and a third has nothing to do.
    noon = raw.where(F.col("ingest_ts") < F.lit("2024-04-10 12:00:00").cast("timestamp"))
    assert nightly.run(noon, model)
    assert nightly.log().agg(F.max("ingest_day")).first()[0] == datetime.date(2024, 4, 10)
    assert nightly.run(raw, model, before=datetime.date(2024, 5, 1))
    assert nightly.run(raw, model)
    log = sorted(tuple(r) for r in nightly.log().collect())
    assert not nightly.run(raw, model)
    assert sorted(tuple(r) for r in ledger(spark, sf001, nightly._table.folder).log().collect()) == log

    want = modelling.score_batch_readings(spark, sf001)
    got = nightly.predictions()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    scores = {r.reading_id: r.prediction for r in want.collect()}
    assert [(d, s, r, w, n) for d, s, r, w, _, n in log] == plain_log(spark, sf001, scores)


def test_a_night_that_was_cut_short_leaves_nothing(spark, sf001, model):
    raw = read_readings(spark, sf001)
    folder = tempfile.mkdtemp()
    nightly = ledger(spark, sf001, folder)
    nightly.run(raw, model, before=datetime.date(2024, 3, 10))
    log = nightly.log().count()
    nightly.run(raw, model, before=datetime.date(2024, 3, 20))
    # The second run loses its success marker, as if it had been stopped.
    last = max(name for name in os.listdir(folder) if name.startswith("part-"))
    os.rename(os.path.join(folder, last, "_SUCCESS"), os.path.join(folder, last, "_CUT"))
    assert nightly.log().count() == log
    nightly.run(raw, model)
    assert nightly.predictions().count() == bronze(spark, sf001).count()


def test_whole_turbines_are_held_out(spark, sf001):
    enriched = enrich_readings_as_of(spark, sf001)
    rows = modelling.turbine_attributes_experiment(spark, sf001).toPandas()
    plain, extended = (rows[rows.feature_set == s].set_index("fold") for s in ("channels", "channels_and_turbine"))
    sizes = ["train_rows", "test_rows", "test_damaged"]
    assert (plain[sizes] == extended[sizes]).all(axis=None)
    n = enriched.where("asset_id is not null").count()
    assert plain.test_rows.sum() == n and (plain.train_rows + plain.test_rows == n).all()
    big = plain[plain.test_damaged >= 100]
    assert len(big) and (big.test_auroc >= 0.85).all()


def test_sources_are_combined_by_precedence(spark, sf001):
    out = tempfile.mkdtemp()
    got = landing.combine_reading_sources(spark, sf001, out)
    con = duck(sf001, ["gearbox_readings", "reading_messages", "reading_csv_lines", "channel_specs"])
    assert_frames_match(got.toPandas(), con.sql(combined.COMBINE_READING_SOURCES_SQL).df(), ["reading_id"])
    again = landing.combine_reading_sources(spark, sf001, out)
    assert again.exceptAll(got).count() == 0 and combined.combined_readings(spark, out).count() == got.count()
    assert {r.source for r in combined.combined_quarantine(spark, out).select("source").distinct().collect()} == set(combined.SOURCES)


def test_rows_are_never_mixed_from_two_sources(spark):
    # Made-up readings: the batch knows less about reading 1 than the other sources.
    schema = "reading_id long, asset_id long, ts timestamp, " + ", ".join(f"AN{i} double" for i in range(3, 11)) + ", ReadingType string"

    def rows(*items):
        return spark.createDataFrame([(i, asset, None, *[value] * 8, label) for i, asset, value, label in items], schema)

    csv = rows((1, 9, 3.0, "HEALTHY"), (3, 9, 3.0, "HEALTHY"), (3, 8, 4.0, "DAMAGED"), (3, 7, 5.0, "DAMAGED"))
    placed = csv.withColumn("file_name", F.when(F.col("AN3") == 5.0, "Z").otherwise("a")).withColumn(
        "line_no", F.when(F.col("AN3") == 3.0, 12).otherwise(2)
    )
    got = combined.combine_readings(rows((1, None, 1.0, "HEALTHY")), rows((1, 5, 2.0, None), (2, 5, 2.0, None)), placed).collect()
    assert {(r.reading_id, r.asset_id, r.AN3, r.ReadingType, r.source) for r in got} == {
        (1, None, 1.0, "HEALTHY", "batch"), (2, 5, 2.0, None, "stream"), (3, 7, 5.0, "DAMAGED", "csv")
    }


def test_merged_tables_keep_every_key_through_many_batches(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = MergedTable(spark, tempfile.mkdtemp(), schema, lambda df: latest_by(df, "k", ["v"]))
    assert table.read().count() == 0 and table.last_batch() == -1
    for batch in range(18):
        rows = spark.createDataFrame([(k, batch) for k in range(batch % 3, 30, 3)], schema)
        assert table.append(rows, batch)
        assert not table.append(rows.withColumn("v", F.lit(99).cast("long")), batch)
    assert {(r.k, r.v) for r in table.read().collect()} == {(k, 15 + k % 3) for k in range(30)}
    assert [(first, last) for first, last, _ in table.parts()] == [(0, 7), (8, 15), (16, 16), (17, 17)]


def test_published_tables_change_at_once(spark):
    folder = tempfile.mkdtemp()
    with pytest.raises(FileNotFoundError):
        published(spark, folder, spark.range(1).schema)
    for n in (3, 5):
        assert publish(spark.range(n), folder).count() == n
    assert published(spark, folder, spark.range(1).schema).count() == 5
