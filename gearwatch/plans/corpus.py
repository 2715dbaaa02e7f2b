"""The training-corpus job: generate, mix, land as the bronze table and read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gearwatch.session import work_dir
from gearwatch.sources import generate
from gearwatch.sources.tables import read_channel_specs

CORPUS_DATABASE = "wind_turbine"
CORPUS_TABLE = "bronze_wt_data"


def generate_training_corpus(
    spark: SparkSession,
    data_dir: str,
    n_healthy: int = generate.N_HEALTHY,
    n_damaged: int = generate.N_DAMAGED,
    drop_database: bool = False,
) -> DataFrame:
    """24,000,000 healthy and 250,000 damaged readings from channel_specs, mixed and landed."""
    specs = read_channel_specs(spark, data_dir)
    total = n_healthy + n_damaged
    partitions = max(8, total // 1_000_000)
    corpus = generate.generate_corpus(spark, specs, n_healthy, n_damaged, num_partitions=partitions)
    location = os.path.join(work_dir(spark, "training_corpus"), "warehouse")
    generate.reset_database(spark, CORPUS_DATABASE, location, drop=drop_database)
    return generate.land_corpus(spark, generate.mix_rows(corpus, partitions), CORPUS_DATABASE, CORPUS_TABLE)
