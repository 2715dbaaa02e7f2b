"""Profiles of the bronze readings against reference SQL run by DuckDB."""

import pytest

from conftest import assert_frames_match, duck
from gearwatch.operators import profile
from gearwatch.plans import profiling
from gearwatch.plans.inputs import bronze

TABLES = ["gearbox_readings", "channel_specs"]

CASES = [
    ("class_counts", profile.CLASS_COUNTS_SQL, ["ReadingType"]),
    ("describe_by_class", profile.DESCRIBE_BY_CLASS_SQL, ["ReadingType", "channel"]),
    ("channel_separation_rank", profile.CHANNEL_SEPARATION_RANK_SQL, ["channel"]),
    ("channel_histograms", profile.CHANNEL_HISTOGRAMS_SQL, ["channel", "ReadingType", "bin"]),
    ("qq_points_between_classes", profile.QQ_POINTS_BETWEEN_CLASSES_SQL, ["channel", "p"]),
    ("qq_points_against_normal", profile.QQ_POINTS_AGAINST_NORMAL_SQL, ["ReadingType", "channel", "p"]),
    ("feature_drift_by_week", profile.FEATURE_DRIFT_BY_WEEK_SQL, ["week_start", "ReadingType", "channel"]),
    ("box_stats", profile.BOX_STATS_SQL, ["ReadingType", "channel"]),
    ("box_outlier_rows", profile.BOX_OUTLIER_ROWS_SQL, ["reading_id", "channel"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, sf001, name, sql, keys):
    got = getattr(profiling, name)(spark, sf001).toPandas()
    want = duck(sf001, TABLES).sql(sql).df()
    assert_frames_match(got, want, keys)


def test_separation_rank_puts_an9_first(spark, sf001):
    rows = profiling.channel_separation_rank(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 9))
    assert rows[0]["channel"] == "AN9"


def _rank_ok(values, q, p, tol):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(r - p * n) <= tol * n for r in ranks)


def test_approx_deciles_within_rank_error(spark, sf001):
    got = profiling.approx_channel_deciles(spark, sf001).toPandas()
    long = profile.channel_values(bronze(spark, sf001)).toPandas()
    for (cls, ch), grp in got.groupby(["ReadingType", "channel"]):
        values = sorted(long[(long.ReadingType == cls) & (long.channel == ch)]["value"])
        assert grp["n"].iloc[0] == len(values)
        qs = grp.sort_values("p")["q"].tolist()
        assert qs == sorted(qs)
        for p, q in zip(grp["p"], grp["q"]):
            assert _rank_ok(values, q, p, 0.001)


def test_approx_box_stats_follow_from_quartiles(spark, sf001):
    got = profiling.approx_box_stats(spark, sf001).toPandas()
    long = profile.channel_values(bronze(spark, sf001)).toPandas()
    assert len(got) == 16
    for _, r in got.iterrows():
        values = sorted(long[(long.ReadingType == r.ReadingType) & (long.channel == r.channel)]["value"])
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _rank_ok(values, q, p, 0.01)
        lf = r["q1"] - 1.5 * (r["q3"] - r["q1"])
        uf = r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r.lower_whisker == min(v for v in values if v >= lf)
        assert r.upper_whisker == max(v for v in values if v <= uf)
        assert r.n_outliers == sum(1 for v in values if v < lf or v > uf)
