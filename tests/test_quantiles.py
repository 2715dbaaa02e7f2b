"""Exact quantiles by narrowing ranges against Spark's own percentile."""

import pytest
from pyspark.sql import functions as F

from gearwatch.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("parts", [16, 256])
def test_equal_to_percentile(spark, parts):
    groups = {
        "one": [7.5],
        "same": [2.0] * 50,
        "ties": [-1.0] * 40 + [0.0, -0.0] + [3.25] * 41,
        "grid": [((i * 7919) % 4001 - 2000) / 1000 for i in range(5000)],
        "skewed": [10.0 ** (i % 13 - 6) * (-1) ** i for i in range(300)],
        "nulls": [None, 1.0, None, 2.0],
        "none": [None, None],
    }
    rows = spark.createDataFrame([(k, v, "extra") for k, vs in groups.items() for v in vs], "g string, value double, n string")
    got = {(r.g, r.p): (r.n, r.q) for r in exact_quantiles(rows, ["g"], PROBS, parts).collect()}
    want = rows.groupBy("g").agg(F.count("value").alias("n"), F.percentile("value", F.array(*map(F.lit, PROBS))).alias("q"))
    expected = {(r.g, p): (r.n, q) for r in want.where("n > 0").collect() for p, q in zip(PROBS, r.q)}
    assert got.keys() == expected.keys()
    for key, (n, q) in expected.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(q, rel=1e-12, abs=1e-15), key


def test_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "g string, value double"), ["g"], PROBS).count() == 0
