"""Classification metrics as distributed aggregates.

``fixed_score`` is the model-free baseline rule: score = |AN9|, flagged when
above 5.  The same metric functions evaluate trained models.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch import DAMAGED, HEALTHY
from gearwatch.operators.bronze import BRONZE_CTE_SQL
from gearwatch.operators.ordering import running_totals
from gearwatch.operators.sampling import u_sql

FLAG_THRESHOLD = 5.0
MAX_FALSE_SHARES = [0.001, 0.01, 0.05]


def fixed_score(df: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Add score = |AN9|, prediction (1.0 above the threshold) and label (1.0 for DAMAGED)."""
    return (
        df.withColumn("score", F.abs(F.col("AN9")))
        .withColumn("prediction", F.when(F.col("score") > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))
        .withColumn(
            "label",
            F.when(F.col("ReadingType") == DAMAGED, F.lit(1.0)).when(F.col("ReadingType") == HEALTHY, F.lit(0.0)),
        )
    )


def match_flag(pred: str = "prediction", label: str = "label"):
    """1.0 when prediction equals label, else 0.0 (also when either is NULL)."""
    return F.when(F.col(pred) == F.col(label), F.lit(1.0)).otherwise(F.lit(0.0))


def match_flags(bronze: DataFrame) -> DataFrame:
    return fixed_score(bronze).select("reading_id", "score", "prediction", "label", match_flag().alias("match"))


def confusion_summary(scored: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """n, tp, fp, tn, fn, accuracy and the always-negative baseline, in one aggregate."""
    p1, l1 = F.col(pred) == 1.0, F.col(label) == 1.0
    p0, l0 = F.col(pred) == 0.0, F.col(label) == 0.0
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p1 & l1).alias("tp"),
        F.count_if(p1 & l0).alias("fp"),
        F.count_if(p0 & l0).alias("tn"),
        F.count_if(p0 & l1).alias("fn"),
    )
    n = F.col("n")
    return agg.select(
        "n", "tp", "fp", "tn", "fn",
        F.when(n > 0, (F.col("tp") + F.col("tn")) / n).alias("accuracy"),
        F.when(n > 0, (F.col("tn") + F.col("fp")) / n).alias("baseline"),
    )


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score (partial aggregation before the shuffle)."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1.0).cast("long").alias("n_pos"),
        F.count_if(F.col(label) == 0.0).cast("long").alias("n_neg"),
    ).withColumn("n_all", F.col("n_pos") + F.col("n_neg"))


def exact_auroc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve, ties counted as half (Mann-Whitney midranks).

    auroc = (sum of positive midranks - P(P+1)/2) / (P * N), with ranks over
    all rows by score.  Midranks come from running counts over distinct
    scores, computed range by range.
    """
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, "score", ["n_all"])
    # Midrank of a score: rows strictly below it plus the mean rank inside its tie group.
    midrank = (F.col("cum_n_all") - F.col("n_all")) + (F.col("n_all") + F.lit(1)) / F.lit(2.0)
    agg = cum.agg(
        F.sum("n_pos").cast("long").alias("n_pos"),
        F.sum("n_neg").cast("long").alias("n_neg"),
        F.sum(F.col("n_pos") * midrank).alias("rank_sum"),
    )
    p, n = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    return agg.select(
        F.coalesce(F.col("n_pos"), F.lit(0).cast("long")).alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0).cast("long")).alias("n_neg"),
        F.when((p > 0) & (n > 0), (F.col("rank_sum") - p * (p + 1) / 2) / (p * n)).alias("auroc"),
    )


def exact_aurocs(scored: DataFrame, n_scores: int) -> list[float]:
    """``exact_auroc`` for each entry of the array ``scores``, from one sort of all their distinct values."""
    # No array is empty, but an inner explode would compute them once more to filter on that.
    each = scored.select("label", F.posexplode_outer("scores").alias("entry", "score"))
    counts = each.groupBy("entry", "score").agg(
        F.count_if(F.col("label") == 1.0).alias("n_pos"), F.count(F.lit(1)).alias("n_all")
    )
    # Ranks run on from one entry to the next, all of which have the same number of rows.
    cum = running_totals(counts, "entry", ["n_all"], ["score"])
    midrank = F.col("cum_n_all") - F.col("n_all") + (F.col("n_all") + 1) / 2.0
    sums = cum.groupBy("entry").agg(
        F.sum("n_pos").alias("p"), F.sum("n_all").alias("n"), F.sum(F.col("n_pos") * midrank).alias("ranks")
    )
    found = {r.entry: r for r in sums.collect()}  # one row per entry
    aurocs = []
    for i in range(n_scores):
        p, n, ranks = found[i].p, found[i].n, found[i].ranks
        aurocs.append((ranks - i * n * p - p * (p + 1) / 2) / (p * (n - p)))
    return aurocs


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One ROC point per distinct score (falling thresholds) plus the origin with threshold NULL."""
    cum = running_totals(score_counts(scored, score, label), "score", ["n_pos", "n_neg", "n_all"], descending=True)
    # From the counts that the running totals have written.
    totals = cum.agg(F.sum("n_pos").alias("P"), F.sum("n_neg").alias("N")).collect()[0]
    P, N = totals["P"] or 0, totals["N"] or 0
    points = cum.select(
        F.col("score").alias("threshold"),
        F.col("cum_n_all").cast("long").alias("n_at_or_above"),
        (F.col("cum_n_pos") / F.lit(P) if P else F.lit(None).cast("double")).alias("tpr"),
        (F.col("cum_n_neg") / F.lit(N) if N else F.lit(None).cast("double")).alias("fpr"),
    )
    origin = scored.sparkSession.createDataFrame(
        [(None, 0, 0.0, 0.0)], "threshold double, n_at_or_above bigint, tpr double, fpr double"
    )
    return origin.unionByName(points)


def binned_auroc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """AUROC from a curve of at most ``bins`` thresholds (Spark ML's binned evaluator)."""
    counts = scored.agg(
        F.count_if(F.col(label) == 1.0).cast("long").alias("n_pos"),
        F.count_if(F.col(label) == 0.0).cast("long").alias("n_neg"),
    ).collect()[0]
    auroc = None
    if counts["n_pos"] and counts["n_neg"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=bins
        )
        auroc = float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score), label)))
    return scored.sparkSession.createDataFrame(
        [(counts["n_pos"], counts["n_neg"], auroc)], "n_pos bigint, n_neg bigint, auroc double"
    )


def alarm_threshold_choice(choosing: DataFrame, judging: DataFrame, shares: list[float] = MAX_FALSE_SHARES) -> DataFrame:
    """The lowest threshold per allowed share of false alarms, and what alarms above it catch.

    Both inputs have ``score`` and ``label`` (1 for damaged).  Thresholds are
    scores of healthy ``choosing`` rows; the counts come from ``judging``, so a
    threshold that fits its own rows by chance doesn't look better than it is.
    """
    counts = score_counts(choosing.where("label = 0"))
    above = running_totals(counts, "score", ["n_neg"], descending=True).withColumn("above", F.col("cum_n_neg") - F.col("n_neg"))
    healthy = above.agg(F.max("cum_n_neg")).first()[0]
    thresholds = [None] * len(shares)
    if healthy:
        thresholds = above.agg(*[F.min(F.when(F.col("above") / healthy <= s, F.col("score"))) for s in shares]).first()
    alarms = [F.col("score") > F.lit(t).cast("double") for t in thresholds]
    caught = [F.count_if(alarm & (F.col("label") == label)) for alarm in alarms for label in (0.0, 1.0)]
    n_healthy, n_damaged, *hits = judging.agg(F.count_if(F.col("label") == 0.0), F.count_if(F.col("label") == 1.0), *caught).first()
    rows = [
        (s, t, n_healthy, n_damaged, *((None, None) if t is None else hits[2 * i : 2 * i + 2]))
        for i, (s, t) in enumerate(zip(shares, thresholds))
    ]
    return judging.sparkSession.createDataFrame(
        rows, "max_false_share double, threshold double, n_healthy bigint, n_damaged bigint, n_false bigint, n_caught bigint"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the fixed-score metrics.

_SCORED_CTE = BRONZE_CTE_SQL + f"""
, scored AS (
  SELECT reading_id, abs(AN9) AS score,
         CASE WHEN abs(AN9) > 5 THEN 1.0 ELSE 0.0 END AS prediction,
         CASE WHEN ReadingType = 'DAMAGED' THEN 1.0 ELSE 0.0 END AS label,
         {u_sql("split")} AS u
  FROM valid_readings
), test AS (SELECT * FROM scored WHERE u >= 0.8)
"""

MATCH_FLAGS_SQL = _SCORED_CTE + """
SELECT reading_id, score, prediction, label, CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END AS match FROM scored
"""

FIXED_SCORE_ACCURACY_SQL = _SCORED_CTE + """
, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
    count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
  FROM test
)
SELECT n, tp, fp, tn, fn,
  CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
  CASE WHEN n > 0 THEN (tn + fp) / n END AS baseline
FROM c
"""

FIXED_SCORE_AUROC_SQL = _SCORED_CTE + """
, r AS (
  SELECT label, (rank() OVER (ORDER BY score) + rank() OVER (ORDER BY score)
                 + count(*) OVER (PARTITION BY score) - 1) / 2.0 AS midrank
  FROM test
), s AS (
  SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         sum(midrank) FILTER (WHERE label = 1) AS rs FROM r
)
SELECT n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auroc
FROM s
"""

FIXED_SCORE_ROC_CURVE_SQL = _SCORED_CTE + """
, d AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q, count(*) AS a
  FROM test GROUP BY score
), t AS (SELECT sum(p) AS P, sum(q) AS N FROM d), c AS (
  SELECT score, sum(a) OVER (ORDER BY score DESC) AS n_at_or_above,
         sum(p) OVER (ORDER BY score DESC) AS cp, sum(q) OVER (ORDER BY score DESC) AS cq FROM d
)
SELECT NULL::DOUBLE AS threshold, 0::BIGINT AS n_at_or_above, 0.0::DOUBLE AS tpr, 0.0::DOUBLE AS fpr
UNION ALL
SELECT score, n_at_or_above::BIGINT, cp / t.P, cq / t.N FROM c, t
"""
