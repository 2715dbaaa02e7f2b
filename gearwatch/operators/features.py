"""Featurisation with Spark ML: assemble channels, scale by training stddev, index labels.

The featuriser is always fitted on training rows only and then applied to
every reading, so the scaler and the label order never see test data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch import CHANNELS, DAMAGED, HEALTHY
from gearwatch.operators.bronze import BRONZE_CTE_SQL
from gearwatch.operators.sampling import u_sql, with_split
from gearwatch.session import materialize


def assembler(channels: list[str] = CHANNELS) -> VectorAssembler:
    """Pack channels into one vector ``va`` in list order (index 0 is the first channel)."""
    return VectorAssembler(inputCols=channels, outputCol="va", handleInvalid="error")


def scaler() -> StandardScaler:
    """Divide by the sample standard deviation, without centring; a constant channel becomes 0."""
    return StandardScaler(inputCol="va", outputCol="features", withMean=False, withStd=True)


def label_indexer() -> StringIndexer:
    """Class names to 0, 1, ...: most frequent first, ties alphabetically."""
    return StringIndexer(inputCol="ReadingType", outputCol="label", stringOrderType="frequencyDesc")


def pinned_label_indexer() -> StringIndexerModel:
    """HEALTHY is 0 and DAMAGED is 1, whatever the class frequencies."""
    return StringIndexerModel.from_labels([HEALTHY, DAMAGED], inputCol="ReadingType", outputCol="label")


def featurizer(pin_labels: bool = False) -> Pipeline:
    return Pipeline(stages=[assembler(), scaler(), pinned_label_indexer() if pin_labels else label_indexer()])


def assemble_features(bronze: DataFrame) -> DataFrame:
    return assembler().transform(bronze).select("reading_id", vector_to_array("va").alias("va"))


def fit_featurizer(train: DataFrame, pin_labels: bool = False) -> PipelineModel:
    return featurizer(pin_labels).fit(train)


def featurize(bronze: DataFrame, pin_labels: bool = False) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split, apply to all rows; return the model and
    ``reading_id, split, va, features, label`` with vectors as arrays."""
    split = materialize(with_split(bronze))
    model = fit_featurizer(split.filter(F.col("split") == "train"), pin_labels)
    out = model.transform(split).select(
        "reading_id", "split", vector_to_array("va").alias("va"), vector_to_array("features").alias("features"), "label"
    )
    return model, out


def scale_features(bronze: DataFrame) -> DataFrame:
    split = with_split(bronze)
    model = Pipeline(stages=[assembler(), scaler()]).fit(split.filter(F.col("split") == "train"))
    return model.transform(split).select("reading_id", vector_to_array("features").alias("features"))


def index_labels(bronze: DataFrame) -> DataFrame:
    """Training rows per class with the numeric label the fitted indexer gives the class."""
    train = with_split(bronze).filter(F.col("split") == "train")
    labels = label_indexer().fit(train).labels
    mapping = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(float(i)))])
    return train.groupBy("ReadingType").agg(F.count(F.lit(1)).alias("n")).select(
        "ReadingType", "n", mapping[F.col("ReadingType")].alias("label")
    )


_SPLIT_CTE = BRONZE_CTE_SQL + f"""
, split_rows AS (
  SELECT *, CASE WHEN {u_sql("split")} < 0.8 THEN 'train' ELSE 'test' END AS split FROM valid_readings
), train_std AS (
  SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in CHANNELS)} FROM split_rows WHERE split = 'train'
)
"""

ASSEMBLE_FEATURES_SQL = BRONZE_CTE_SQL + f"SELECT reading_id, [{', '.join(CHANNELS)}] AS va FROM valid_readings"

SCALE_FEATURES_SQL = _SPLIT_CTE + f"""
SELECT reading_id, [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in CHANNELS)}] AS features
FROM split_rows, train_std
"""

INDEX_LABELS_SQL = _SPLIT_CTE + """
, c AS (SELECT ReadingType, count(*) AS n FROM split_rows WHERE split = 'train' GROUP BY ReadingType)
SELECT ReadingType, n, CAST(row_number() OVER (ORDER BY n DESC, ReadingType) - 1 AS DOUBLE) AS label FROM c
"""

FEATURIZE_SQL = _SPLIT_CTE + f"""
, c AS (SELECT ReadingType, count(*) AS n FROM split_rows WHERE split = 'train' GROUP BY ReadingType),
l AS (SELECT ReadingType, CAST(row_number() OVER (ORDER BY n DESC, ReadingType) - 1 AS DOUBLE) AS label FROM c)
SELECT reading_id, split, [{', '.join(CHANNELS)}] AS va,
  [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in CHANNELS)}] AS features, l.label
FROM split_rows JOIN l USING (ReadingType), train_std
"""
