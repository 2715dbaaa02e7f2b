"""The generated training corpus: exact values, bounds, grid and partition independence."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from gearwatch.sources import generate
from gearwatch.sources.tables import collect_specs, read_channel_specs


def test_small_corpus_matches_sql(spark, sf001):
    specs = read_channel_specs(spark, sf001)
    got = generate.generate_corpus(spark, specs, 2400, 250).toPandas()
    want = duck(sf001, ["channel_specs"]).sql(generate.corpus_sql(2400, 250)).df()
    assert_frames_match(got, want, ["id"], tol=0)


def test_values_in_bounds_on_grid_and_partition_free(spark, sf001):
    specs = read_channel_specs(spark, sf001)
    a = generate.generate_corpus(spark, specs, 24_000, 250, num_partitions=1)
    b = generate.generate_corpus(spark, specs, 24_000, 250, num_partitions=7)
    assert a.exceptAll(b).count() == 0
    assert a.filter(F.col("ReadingType") == "DAMAGED").count() == 250
    for s in collect_specs(specs):
        rows = a.filter(F.col("ReadingType") == s.reading_type)
        bad = rows.filter(
            (F.col(s.channel) < s.min_value) | (F.col(s.channel) > s.max_value)
            | (F.abs(F.col(s.channel) * 1000 - F.round(F.col(s.channel) * 1000)) > 1e-6)
        )
        assert bad.count() == 0
    mixed = generate.mix_rows(a, 4)
    assert mixed.exceptAll(a).count() == 0
    firsts = mixed.limit(2000).filter(F.col("ReadingType") == "DAMAGED").count()
    assert 0 < firsts < 100


def test_landing_overwrites_and_reads_back(spark, sf001):
    specs = read_channel_specs(spark, sf001)
    loc = os.path.join(tempfile.mkdtemp(prefix="corpus-db-"), "db")
    generate.reset_database(spark, "corpus_test", loc)
    first = generate.generate_corpus(spark, specs, 100, 10)
    second = generate.generate_corpus(spark, specs, 50, 5)
    generate.land_corpus(spark, first, "corpus_test", "bronze")
    back = generate.land_corpus(spark, second, "corpus_test", "bronze")
    assert back.count() == 55 and back.exceptAll(second).count() == 0
    generate.reset_database(spark, "corpus_test", loc, drop=True)
    assert spark.sql("SHOW TABLES IN corpus_test").count() == 0
