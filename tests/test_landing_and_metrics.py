"""Bronze landing, data-quality reports, seeded sampling and fixed-score metrics."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from gearwatch.operators import bronze as bronze_ops
from gearwatch.operators import metrics, quality, sampling
from gearwatch.plans import baseline, landing, splitting
from gearwatch.plans.inputs import bounds, bronze
from gearwatch.sources.tables import read_readings

TABLES = ["gearbox_readings", "channel_specs"]

CASES = [
    (landing.land_bronze_readings, bronze_ops.LAND_BRONZE_READINGS_SQL, ["reading_id"]),
    (landing.quarantine_readings, bronze_ops.QUARANTINE_READINGS_SQL, ["reading_id"]),
    (landing.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL, ["ingest_day"]),
    (landing.sensor_fault_summary, quality.SENSOR_FAULT_SUMMARY_SQL, ["asset_id", "channel"]),
    (landing.duplicate_readings_report, quality.DUPLICATE_READINGS_REPORT_SQL, ["reading_id"]),
    (baseline.match_flags, metrics.MATCH_FLAGS_SQL, ["reading_id"]),
    (baseline.fixed_score_accuracy, metrics.FIXED_SCORE_ACCURACY_SQL, ["n"]),
    (baseline.fixed_score_auroc, metrics.FIXED_SCORE_AUROC_SQL, ["n_pos"]),
    (baseline.fixed_score_roc_curve, metrics.FIXED_SCORE_ROC_CURVE_SQL, ["threshold"]),
    (splitting.uniform_draws, sampling.UNIFORM_DRAWS_SQL, ["reading_id", "purpose"]),
    (splitting.train_test_split, sampling.TRAIN_TEST_SPLIT_SQL, ["reading_id"]),
    (splitting.cv_fold_assignment, sampling.CV_FOLD_ASSIGNMENT_SQL, ["reading_id"]),
    (splitting.shuffle_rows, sampling.SHUFFLE_ROWS_SQL, ["position"]),
    (splitting.split_row_counts, sampling.SPLIT_ROW_COUNTS_SQL, ["split", "ReadingType"]),
    (splitting.preview_rows, sampling.PREVIEW_ROWS_SQL, ["position"]),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql, keys):
    assert_frames_match(fn(spark, sf001).toPandas(), duck(sf001, TABLES).sql(sql).df(), keys)


@pytest.mark.parametrize("fn,sql,keys", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_dirty_rows_match_sql(spark, data_root, fn, sql, keys):
    d = os.path.join(data_root, "odd")
    assert_frames_match(fn(spark, d).toPandas(), duck(d, TABLES).sql(sql).df(), keys)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_bronze_and_quarantine_partition_every_reading(spark, data_root, data):
    d = os.path.join(data_root, data)
    raw = read_readings(spark, d)
    b = bounds(spark, d)
    valid = bronze_ops.valid_current_readings(raw, b).select("reading_id")
    rejected = bronze_ops.quarantined_readings(raw, b).select("reading_id")
    ids = raw.select("reading_id").distinct()
    assert valid.count() + rejected.count() == ids.count()
    assert valid.union(rejected).distinct().count() == ids.count()


def test_latest_version_wins_even_when_invalid(spark, sf001):
    b = bounds(spark, sf001)
    # Made-up rows: reading 1 is corrected to an invalid label later, reading 2 the other way round.
    rows = [
        (1, 7, "2024-03-01 00:00:00", "2024-03-01 00:00:10", *[0.1] * 8, "healthy "),
        (1, 7, "2024-03-01 00:00:00", "2024-03-02 00:00:10", *[0.1] * 8, "UNKNOWN"),
        (2, 7, "2024-03-01 00:00:00", "2024-03-01 00:00:10", *[0.1] * 8, None),
        (2, 7, "2024-03-01 00:00:00", "2024-03-03 00:00:10", *[0.2] * 8, "\tDamaged\r"),
        (2, 7, "2024-03-01 00:00:00", "2024-03-03 00:00:10", *[0.2] * 8, "\tDamaged\r"),
    ]
    cols = "reading_id bigint, asset_id bigint, ts string, ingest_ts string, " + ", ".join(
        f"AN{i} double" for i in range(3, 11)
    ) + ", ReadingType string"
    raw = spark.createDataFrame(rows, cols).select(
        "reading_id", "asset_id", F.col("ts").cast("timestamp"), F.col("ingest_ts").cast("timestamp"),
        *[f"AN{i}" for i in range(3, 11)],
        "ReadingType",
    )
    valid = bronze_ops.valid_current_readings(raw, b).collect()
    assert [(r.reading_id, r.ReadingType, r.AN3) for r in valid] == [(2, "DAMAGED", 0.2)]
    rej = bronze_ops.quarantined_readings(raw, b).collect()
    assert [(r.reading_id, r.reason) for r in rej] == [(1, "bad_label")]


def test_daily_merge_equals_landing_and_resumes(spark, sf0001):
    raw = read_readings(spark, sf0001)
    b = bounds(spark, sf0001)
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "bronze")
    days = list(bronze_ops.DailyBronzeMerge.batch_days(raw))

    def same(got, expected):
        return got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    def merge():
        return bronze_ops.DailyBronzeMerge(spark, table, b)

    # Half of every day has landed when the first runs stop and go on.
    half = raw.where("reading_id % 2 = 0")
    assert merge().run(half, stop_after=3) == days[:3]
    assert merge().run(half) == days[3:]
    assert same(merge().bronze(), bronze_ops.valid_current_readings(half, b))
    # A write that was cut short leaves a folder without its success marker.
    first = next(name for name in sorted(os.listdir(table)) if name.startswith("days1-"))
    os.rename(os.path.join(table, first, "_SUCCESS"), os.path.join(table, first, "_CUT"))
    # The rest of each day lands later.
    before = merge().batch_days(half)
    grown = {d for d, n in merge().batch_days(raw).items() if n > before[d]}
    assert merge().run(raw) == sorted(grown | {days[0]})
    assert same(merge().bronze(), bronze_ops.valid_current_readings(raw, b))
    assert same(merge().quarantine(), bronze_ops.quarantined_readings(raw, b))
    # Nothing is due now, and a day applied again changes nothing.
    assert merge().run(raw) == []
    merge().apply(raw, days[1], bronze_ops.DailyBronzeMerge.batch_days(raw)[days[1]])
    assert same(merge().bronze(), bronze_ops.valid_current_readings(raw, b))
    # Old days are read from merged periods.
    assert {name.split("-")[0] for name in os.listdir(table)} == {"days1", "days7", "days28"}


def test_readers_see_the_old_bronze_table_until_the_new_one_is_complete(spark, sf0001):
    out = tempfile.mkdtemp(prefix="bronze-")
    b, raw = bounds(spark, sf0001), read_readings(spark, sf0001)
    old = bronze_ops.land_bronze(raw.where("reading_id % 2 = 0"), b, out)
    n = old.count()
    broken = raw.withColumn("AN3", F.when(F.col("reading_id") % 50 == 0, F.raise_error(F.lit("cut short"))).otherwise(F.col("AN3")))
    with pytest.raises(Exception, match="cut short"):
        bronze_ops.land_bronze(broken, b, out)
    assert bronze_ops.landed_bronze(spark, out).count() == n
    new = bronze_ops.land_bronze(raw, b, out)
    assert new.exceptAll(bronze_ops.valid_current_readings(raw, b)).count() == 0 and new.count() > n
    # Whoever had the old table open can go on reading it.
    assert old.count() == n
    rejected = bronze_ops.quarantined_readings(raw, b)
    assert bronze_ops.landed_quarantine(spark, out).count() == rejected.count() > 0


def test_upsert_goes_on_in_a_named_folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="upsert-")
    first = landing.upsert_bronze_readings(spark, sf0001, out).count()
    files = sorted(os.listdir(os.path.join(out, "bronze")))
    assert landing.upsert_bronze_readings(spark, sf0001, out).count() == first
    assert sorted(os.listdir(os.path.join(out, "bronze"))) == files
    assert len([name for name in os.listdir(out) if name.startswith("quarantine-")]) == 1


def test_split_and_folds_do_not_depend_on_partitioning(spark, sf001):
    bz = bronze(spark, sf001)
    a = sampling.train_test_split(bz.repartition(1))
    c = sampling.train_test_split(bz.repartition(7, "asset_id"))
    assert a.exceptAll(c).count() == 0
    folds = splitting.cv_fold_assignment(spark, sf001)
    assert set(r.fold for r in folds.select("fold").distinct().collect()) == {0, 1, 2}
    counts = {r.split: r.n for r in splitting.split_row_counts(spark, sf001).groupBy("split").agg(F.sum("n").alias("n")).collect()}
    total = bz.count()
    assert counts["train"] + counts["test"] == total
    assert abs(counts["train"] / total - 0.8) < 0.02


def test_fold_without_a_class_fails_with_the_fold_named(spark):
    # Made-up rows: only healthy readings, so no fold holds both classes.
    rows = [(i, "HEALTHY") for i in range(30)]
    df = spark.createDataFrame(rows, "reading_id bigint, ReadingType string")
    with pytest.raises(ValueError, match="fold"):
        sampling.check_folds(sampling.with_folds(df))


def test_uniform_draws_match_sql(spark, sf001):
    got = splitting.uniform_draws(spark, sf001).toPandas()
    con = duck(sf001, TABLES)
    sql = bronze_ops.BRONZE_CTE_SQL + " UNION ALL ".join(
        f"SELECT reading_id, '{p}' AS purpose, {sampling.u_sql(p)} AS u FROM valid_readings" for p in sampling.PURPOSES
    )
    assert_frames_match(got, con.sql(sql).df(), ["reading_id", "purpose"])
    assert ((got.u > 0) & (got.u < 1)).all()


def test_shuffle_positions_are_a_permutation_in_draw_order(spark, sf001):
    got = splitting.shuffle_rows(spark, sf001).toPandas().sort_values("position")
    assert got.position.tolist() == list(range(1, len(got) + 1))
    draws = splitting.uniform_draws(spark, sf001).filter("purpose = 'shuffle'").toPandas()
    expected = draws.sort_values(["u", "reading_id"]).reading_id.tolist()
    assert got.reading_id.tolist() == expected


def test_preview_is_first_twenty_by_id(spark, sf001):
    got = splitting.preview_rows(spark, sf001).toPandas()
    ids = sorted(r.reading_id for r in bronze(spark, sf001).select("reading_id").collect())[:20]
    assert got.position.tolist() == list(range(1, 21))
    assert got.reading_id.tolist() == ids


def test_roc_area_equals_auroc_and_binned_is_close(spark, sf001):
    curve = baseline.fixed_score_roc_curve(spark, sf001).toPandas()
    curve = curve.sort_values("threshold", ascending=False, na_position="first")
    fpr, tpr = curve.fpr.tolist(), curve.tpr.tolist()
    area = sum((fpr[i] - fpr[i - 1]) * (tpr[i] + tpr[i - 1]) / 2 for i in range(1, len(fpr)))
    exact = baseline.fixed_score_auroc(spark, sf001).collect()[0]
    assert abs(area - exact.auroc) < 1e-9
    assert fpr[-1] == pytest.approx(1.0) and tpr[-1] == pytest.approx(1.0)
    binned = baseline.fixed_score_auroc_binned(spark, sf001).collect()[0]
    assert (binned.n_pos, binned.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(binned.auroc - exact.auroc) <= 0.01


def test_auroc_laws(spark):
    # Made-up scores: all equal, then perfectly separated.
    tied = spark.createDataFrame([(1.0, float(i % 2)) for i in range(50)], "score double, label double")
    assert metrics.exact_auroc(tied).collect()[0].auroc == pytest.approx(0.5)
    sep = spark.createDataFrame([(float(i), float(i >= 25)) for i in range(50)], "score double, label double")
    assert metrics.exact_auroc(sep).collect()[0].auroc == pytest.approx(1.0)
    one_class = spark.createDataFrame([(float(i), 0.0) for i in range(5)], "score double, label double")
    assert metrics.exact_auroc(one_class).collect()[0].auroc is None


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from gearwatch.plans import fleet

    jobs = [landing.late_arrival_report, fleet.damage_alerts, fleet.damage_onset_by_asset, fleet.asset_window_stats]
    utc = [fn(spark, sf001).collect() for fn in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [fn(spark, sf001).collect() for fn in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
