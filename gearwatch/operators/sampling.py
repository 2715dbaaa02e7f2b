"""Seeded, partition-independent randomness: uniform draws, split, folds, shuffle.

Every draw is a hash of (seed, purpose, reading_id), so a reading lands in
the same split, fold and shuffle position on any cluster, in any partition
layout and on every rerun; no job needs a global random sort to split data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch import DEFAULT_SEED
from gearwatch.functions import uniform_draw
from gearwatch.operators.ordering import ordered_positions

PURPOSES = ["split", "fold", "shuffle"]
TRAIN_SHARE = 0.8
NUM_FOLDS = 3


def uniform_draws(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per reading and purpose with its uniform draw in (0, 1)."""
    draws = F.array(*[F.struct(F.lit(p).alias("purpose"), uniform_draw("reading_id", p, seed).alias("u")) for p in PURPOSES])
    return bronze.select("reading_id", F.inline(draws))


def with_split(bronze: DataFrame, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``u`` (the split draw) and ``split`` ('train' when u < train_share, else 'test')."""
    u = uniform_draw("reading_id", "split", seed)
    return bronze.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return with_split(bronze, seed).select("reading_id", "u", "split")


def training_rows(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return with_split(bronze, seed).filter(F.col("split") == "train").drop("u", "split")


def test_rows(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return with_split(bronze, seed).filter(F.col("split") == "test").drop("u", "split")


def with_folds(train: DataFrame, seed: int = DEFAULT_SEED, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold`` = floor(num_folds * u('fold')) to training rows."""
    return train.withColumn("fold", F.floor(F.lit(num_folds) * uniform_draw("reading_id", "fold", seed)).cast("int"))


def check_folds(folded: DataFrame, label_col: str = "ReadingType", num_folds: int = NUM_FOLDS) -> None:
    """Fail, naming the fold, when a fold lacks one of the classes present overall."""
    counts = folded.groupBy("fold").agg(F.countDistinct(label_col).alias("k")).collect()
    overall = folded.select(label_col).distinct().limit(3).count()
    seen = {r["fold"]: r["k"] for r in counts}
    for fold in range(num_folds):
        if seen.get(fold, 0) < max(2, overall):
            raise ValueError(f"cross-validation fold {fold} does not hold both classes")


def cv_fold_assignment(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    folded = with_folds(training_rows(bronze, seed), seed)
    check_folds(folded)
    return folded.select("reading_id", "fold", "ReadingType")


def shuffle_rows(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded random order: position by (u('shuffle'), reading_id), computed range by range."""
    drawn = bronze.select("reading_id", "ReadingType", uniform_draw("reading_id", "shuffle", seed).alias("u"))
    return ordered_positions(drawn, "u", "reading_id").select(
        (F.col("position") + 1).alias("position"), "reading_id", "ReadingType"
    )


def split_row_counts(bronze: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return with_split(bronze, seed).groupBy("split", "ReadingType").agg(F.count(F.lit(1)).alias("n"))


def preview_rows(bronze: DataFrame, n: int = 20) -> DataFrame:
    """The n readings with the smallest reading_id, numbered 1..n (a top-n, not a full sort)."""
    top = bronze.orderBy("reading_id").limit(n)
    # The window sees at most n rows.
    return top.select(F.row_number().over(Window.orderBy("reading_id")).alias("position"), *bronze.columns)


_U_SQL = "((('0x' || substr(md5('{seed}:{purpose}:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0)"


def u_sql(purpose: str, seed: int = DEFAULT_SEED) -> str:
    """DuckDB expression of the uniform draw of a reading for a purpose."""
    return _U_SQL.format(seed=seed, purpose=purpose)


def _sampling_sql() -> dict[str, str]:
    from gearwatch.operators.bronze import BRONZE_CTE_SQL

    split = f"""
, split_rows AS (
  SELECT *, {u_sql("split")} AS u, CASE WHEN {u_sql("split")} < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM valid_readings
)
"""
    base = BRONZE_CTE_SQL + split
    return {
        "uniform_draws": base + " UNION ALL ".join(
            f"SELECT reading_id, '{p}' AS purpose, {u_sql(p)} AS u FROM valid_readings" for p in PURPOSES
        ),
        "train_test_split": base + "SELECT reading_id, u, split FROM split_rows",
        "cv_fold_assignment": base + f"""
SELECT reading_id, CAST(floor(3 * {u_sql("fold")}) AS INTEGER) AS fold, ReadingType
FROM split_rows WHERE split = 'train'
""",
        "shuffle_rows": base + f"""
SELECT row_number() OVER (ORDER BY {u_sql("shuffle")}, reading_id) AS position, reading_id, ReadingType
FROM valid_readings
""",
        "split_row_counts": base + "SELECT split, ReadingType, count(*) AS n FROM split_rows GROUP BY 1, 2",
        "preview_rows": base + """
SELECT CAST(row_number() OVER (ORDER BY reading_id) AS INTEGER) AS position, *
FROM (SELECT * FROM valid_readings ORDER BY reading_id LIMIT 20)
""",
    }


_SQL = _sampling_sql()
UNIFORM_DRAWS_SQL = _SQL["uniform_draws"]
TRAIN_TEST_SPLIT_SQL = _SQL["train_test_split"]
CV_FOLD_ASSIGNMENT_SQL = _SQL["cv_fold_assignment"]
SHUFFLE_ROWS_SQL = _SQL["shuffle_rows"]
SPLIT_ROW_COUNTS_SQL = _SQL["split_row_counts"]
PREVIEW_ROWS_SQL = _SQL["preview_rows"]
