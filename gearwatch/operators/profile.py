"""Profiles of the bronze readings: how damaged and healthy equipment differ.

Statistics for all channels and classes come from one scan of the raw readings each.  Wide
aggregates (one column per channel) are used where a statistic merges in
constant space; exact quantiles narrow value ranges over the long form in a few
more passes, over a written copy of the readings.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch import CHANNELS, DAMAGED, HEALTHY
from gearwatch.functions import clean_label
from gearwatch.functions.expressions import MICROS_PER_DAY, utc_instant
from gearwatch.operators.bronze import BRONZE_CTE_SQL
from gearwatch.operators.quantiles import exact_quantiles
from gearwatch.session import materialize
from gearwatch.sources.tables import ChannelBounds

QQ_PROBS = [round(i / 100, 2) for i in range(1, 100)]
DECILE_PROBS = [round(i / 10, 1) for i in range(1, 10)]
QUARTILE_PROBS = [0.25, 0.5, 0.75]
HISTOGRAM_BINS = 50
# Earlier event times come from clocks that were never set.
DRIFT_NOT_BEFORE = "2000-01-01 00:00:00"


def channel_values(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long form: one row per reading and channel with ``channel``, ``channel_index`` and ``value``."""
    keep = keep if keep is not None else ["ReadingType"]
    pairs = ", ".join(f"'{c}', {i}, `{c}`" for i, c in enumerate(CHANNELS))
    stacked = F.expr(f"stack({len(CHANNELS)}, {pairs}) AS (channel, channel_index, value)")
    return df.select(*keep, stacked)


def _wide_to_long(row_df: DataFrame, keys: list[str], stats: list[str]) -> DataFrame:
    """Turn ``<stat>_<channel>`` columns into one row per channel."""
    parts = []
    for i, c in enumerate(CHANNELS):
        parts.append(f"'{c}', {i}, " + ", ".join(f"`{s}_{c}`" for s in stats))
    expr = f"stack({len(CHANNELS)}, {', '.join(parts)}) AS (channel, channel_index, {', '.join(stats)})"
    return row_df.select(*keys, F.expr(expr))


def class_counts(current: DataFrame) -> DataFrame:
    """Readings per cleaned class label, unknown and missing labels included."""
    return current.groupBy(clean_label("ReadingType").alias("ReadingType")).agg(F.count(F.lit(1)).alias("n"))


def describe_by_class(bronze: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each channel per class, numeric."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CHANNELS:
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            F.stddev_samp(c).alias(f"stddev_{c}"),
            F.min(c).alias(f"min_value_{c}"),
            F.max(c).alias(f"max_value_{c}"),
        ]
    wide = bronze.groupBy("ReadingType").agg(*aggs)
    long = _wide_to_long(wide, ["ReadingType", "n"], ["mean", "stddev", "min_value", "max_value"])
    return long.select("ReadingType", "channel", "n", "mean", "stddev", "min_value", "max_value")


def channel_separation_rank(bronze: DataFrame) -> DataFrame:
    """Rank channels by the ratio of damaged to healthy sample standard deviation.

    One global aggregate computes both class deviations of all channels; the
    eight resulting rows are ranked (largest ratio first, NULL ratios last,
    ties in channel order).
    """
    is_h = F.col("ReadingType") == F.lit(HEALTHY)
    is_d = F.col("ReadingType") == F.lit(DAMAGED)
    aggs = []
    for c in CHANNELS:
        aggs += [
            F.stddev_samp(F.when(is_h, F.col(c))).alias(f"healthy_stddev_{c}"),
            F.stddev_samp(F.when(is_d, F.col(c))).alias(f"damaged_stddev_{c}"),
        ]
    wide = bronze.agg(*aggs)
    long = _wide_to_long(wide, [], ["healthy_stddev", "damaged_stddev"])
    ratio = F.when(F.col("healthy_stddev") != 0, F.col("damaged_stddev") / F.col("healthy_stddev"))
    # Eight rows at most: ranking them in a single partition is bounded work.
    order = Window.orderBy(F.col("stddev_ratio").desc_nulls_last(), F.col("channel_index"))
    return (
        long.withColumn("stddev_ratio", ratio)
        .withColumn("rank", F.row_number().over(order))
        .select("channel", "healthy_stddev", "damaged_stddev", "stddev_ratio", "rank")
    )


def channel_histograms(bronze: DataFrame, bounds: ChannelBounds, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per channel and class, counts on shared equal-width bins over the channel's widest range."""
    lo_map = F.create_map(*[x for c in CHANNELS for x in (F.lit(c), F.lit(bounds.lo[c]))])
    w_map = F.create_map(*[x for c in CHANNELS for x in (F.lit(c), F.lit((bounds.hi[c] - bounds.lo[c]) / bins))])
    long = channel_values(bronze).withColumn("lo", lo_map[F.col("channel")]).withColumn("w", w_map[F.col("channel")])
    binned = long.withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + F.lit(1), F.lit(bins))
    )
    counts = binned.groupBy("channel", "channel_index", "ReadingType", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("lo").alias("lo"), F.first("w").alias("w")
    )
    # The per-class totals window runs over at most bins rows per (channel, class).
    total = Window.partitionBy("channel", "ReadingType")
    return counts.select(
        "channel",
        "ReadingType",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        "n",
        (F.col("n") / F.sum("n").over(total)).alias("share"),
    )


def qq_points_between_classes(bronze: DataFrame, probs: list[float] = QQ_PROBS) -> DataFrame:
    """Healthy against damaged quantiles of every channel at each probability."""
    q = exact_quantiles(channel_values(_readings_once(bronze)), ["ReadingType", "channel"], probs)
    return q.groupBy("channel", "p").agg(
        F.max(F.when(F.col("ReadingType") == HEALTHY, F.col("q"))).alias("healthy_q"),
        F.max(F.when(F.col("ReadingType") == DAMAGED, F.col("q"))).alias("damaged_q"),
    )


def qq_points_against_normal(bronze: DataFrame, probs: list[float] = QQ_PROBS) -> DataFrame:
    """Each class's quantiles against a normal with the same mean and sample stddev."""
    values, keys = channel_values(_readings_once(bronze)), ["ReadingType", "channel"]
    moments = values.groupBy(*keys).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    z = F.create_map(*[F.lit(x) for p in probs for x in (p, NormalDist().inv_cdf(p))])
    return exact_quantiles(values, keys, probs).join(moments, keys).select(
        *keys, "p", F.col("q").alias("sample_q"), (F.col("mean") + F.col("stddev") * z[F.col("p")]).alias("normal_q")
    )


def _box_from_quartiles(bronze: DataFrame, quartiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fences from quartiles, joined back to the values (sixteen-row broadcast side)."""
    fences = quartiles.select(
        "ReadingType",
        "channel",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    # One row per class and channel: the side is bounded by 2 x 8 rows.
    joined = channel_values(bronze, ["reading_id", "ReadingType"]).join(
        F.broadcast(fences), ["ReadingType", "channel"]
    )
    return fences, joined


def _box_stats(bronze: DataFrame, quartiles: DataFrame) -> DataFrame:
    fences, joined = _box_from_quartiles(bronze, quartiles)
    v = F.col("value")
    inside_low = v >= F.col("lower_fence")
    inside_high = v <= F.col("upper_fence")
    tails = joined.groupBy("ReadingType", "channel").agg(
        F.min(F.when(inside_low, v)).alias("lower_whisker"),
        F.max(F.when(inside_high, v)).alias("upper_whisker"),
        F.count_if(~inside_low | ~inside_high).alias("n_outliers"),
    )
    return fences.join(tails, ["ReadingType", "channel"]).select(
        "ReadingType", "channel", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def exact_quartiles(bronze: DataFrame) -> DataFrame:
    """Quartiles per class and channel; ``bronze`` is read several times."""
    return _quartile_columns(exact_quantiles(channel_values(bronze), ["ReadingType", "channel"], QUARTILE_PROBS))


def _quartile_columns(q: DataFrame) -> DataFrame:
    return q.groupBy("ReadingType", "channel", "n").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in zip(QUARTILE_PROBS, ["q1", "median", "q3"])]
    )


def approx_quantiles(
    long: DataFrame, keys: list[str], probs: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, aimed at the nearest rank.

    Spark's sketch answers rank ceil(p * n); to land on the rank nearest
    p * n instead, a first pass counts each group (a handful of rows reach
    the driver) and the second pass asks every group's own sketch for the
    adjusted probability.  Memory per group stays bounded by the sketch
    size, whatever the row count; the rank error is at most n / accuracy
    plus one half.
    """
    # One row per group; callers group by known classes and channels only.
    counted = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()
    if not counted:
        key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in long.select(*keys).schema.fields)
        return long.sparkSession.createDataFrame([], f"{key_schema}, n bigint, p double, q double")
    # Every group's sketch answers the adjusted probabilities of all groups
    # (a constant list); each group then keeps its own slice.
    all_adjusted: list[float] = []
    offset = None
    for gi, row in enumerate(counted):
        n = row["n"]
        all_adjusted += [(max(1, int(p * n + 0.5)) - 0.5) / n for p in probs]
        cond = F.lit(True)
        for k in keys:
            cond = cond & (F.col(k) == F.lit(row[k]))
        start = F.lit(gi * len(probs))
        offset = F.when(cond, start) if offset is None else offset.when(cond, start)
    sketched = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(a) for a in all_adjusted]), accuracy).alias("qs"),
    )
    return (
        sketched.withColumn("offset", offset)
        .select(*keys, "n", "offset", "qs", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"))
        .select(*keys, "n", "p", F.col("qs")[F.col("offset") + F.col("i")].alias("q"))
    )


def approx_quartiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per class and channel from bounded-memory quantile sketches."""
    return _quartile_columns(approx_quantiles(channel_values(bronze), ["ReadingType", "channel"], QUARTILE_PROBS, accuracy))


def feature_drift_by_week(bronze: DataFrame) -> DataFrame:
    """Mean and spread of every channel per class and week (from Monday, UTC), readings of unset clocks left out."""
    day = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY))
    # Day 0, 1970-01-01, was a Thursday.
    monday = (F.floor((day + 3) / 7) * 7 - 3).cast("int")
    timed = bronze.where(F.col("ts") >= utc_instant(DRIFT_NOT_BEFORE)).withColumn("week_start", F.date_add(F.lit("1970-01-01").cast("date"), monday))
    return channel_values(timed, ["week_start", "ReadingType"]).groupBy("week_start", "ReadingType", "channel").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )


def _readings_once(bronze: DataFrame) -> DataFrame:
    """The channels, class and id, written once: the quartile pass and the fence pass both read them."""
    return materialize(bronze.select("reading_id", "ReadingType", *CHANNELS))


def box_stats(bronze: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts per class and channel (exact quantiles)."""
    rows = _readings_once(bronze)
    return _box_stats(rows, exact_quartiles(rows))


def approx_box_stats(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Box-plot figures from approximate quartiles, in bounded memory per group."""
    rows = _readings_once(bronze)
    return _box_stats(rows, approx_quartiles(rows, accuracy))


def box_outlier_rows(bronze: DataFrame) -> DataFrame:
    """Every reading value strictly outside its class's box-plot fences for its channel."""
    bronze = _readings_once(bronze)
    _, joined = _box_from_quartiles(bronze, exact_quartiles(bronze))
    v = F.col("value")
    side = F.when(v < F.col("lower_fence"), F.lit("low")).when(v > F.col("upper_fence"), F.lit("high"))
    return (
        joined.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select("reading_id", "ReadingType", "channel", F.col("value"), "side")
    )


def approx_channel_deciles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles per class and channel from bounded-memory sketches."""
    q = approx_quantiles(channel_values(bronze), ["ReadingType", "channel"], DECILE_PROBS, accuracy)
    return q.select("ReadingType", "channel", "p", "q", "n")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the exact profiles.  Each reads the
# tables gearbox_readings and channel_specs registered under their names.

def _unpivot_sql(source: str, extra: str = "") -> str:
    rows = " UNION ALL ".join(
        f"SELECT {extra}ReadingType, '{c}' AS channel, {i} AS channel_index, {c} AS value FROM {source}"
        for i, c in enumerate(CHANNELS)
    )
    return f"({rows})"


CLASS_COUNTS_SQL = """
WITH current_readings AS (
  SELECT * FROM gearbox_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts DESC) = 1
)
SELECT upper(trim(ReadingType, chr(32) || chr(9) || chr(13) || chr(10))) AS ReadingType, count(*) AS n
FROM current_readings GROUP BY 1
"""

DESCRIBE_BY_CLASS_SQL = BRONZE_CTE_SQL + f"""
SELECT ReadingType, channel, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM {_unpivot_sql("valid_readings")} v
GROUP BY ReadingType, channel
"""

CHANNEL_SEPARATION_RANK_SQL = BRONZE_CTE_SQL + f"""
, s AS (
  SELECT channel, channel_index,
         stddev_samp(value) FILTER (WHERE ReadingType = 'HEALTHY') AS healthy_stddev,
         stddev_samp(value) FILTER (WHERE ReadingType = 'DAMAGED') AS damaged_stddev
  FROM {_unpivot_sql("valid_readings")} v
  GROUP BY channel, channel_index
), r AS (
  SELECT *, CASE WHEN healthy_stddev <> 0 THEN damaged_stddev / healthy_stddev END AS stddev_ratio FROM s
)
SELECT channel, healthy_stddev, damaged_stddev, stddev_ratio,
       CAST(row_number() OVER (ORDER BY stddev_ratio DESC NULLS LAST, channel_index) AS INTEGER) AS rank
FROM r
"""

CHANNEL_HISTOGRAMS_SQL = BRONZE_CTE_SQL + f"""
, b AS (
  SELECT channel, min(min_value) AS lo, max(max_value) AS hi FROM channel_specs GROUP BY channel
), v AS (
  SELECT u.ReadingType, u.channel, b.lo, (b.hi - b.lo) / {HISTOGRAM_BINS} AS w, u.value
  FROM {_unpivot_sql("valid_readings")} u JOIN b USING (channel)
), binned AS (
  SELECT *, CAST(least(floor((value - lo) / w) + 1, {HISTOGRAM_BINS}) AS INTEGER) AS bin FROM v
), c AS (
  SELECT channel, ReadingType, bin, any_value(lo) AS lo, any_value(w) AS w, count(*) AS n
  FROM binned GROUP BY channel, ReadingType, bin
)
SELECT channel, ReadingType, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, n,
       n / sum(n) OVER (PARTITION BY channel, ReadingType) AS share
FROM c
"""

_P_LIST = "[" + ", ".join(str(p) for p in QQ_PROBS) + "]"
_Z_LIST = "[" + ", ".join(repr(NormalDist().inv_cdf(p)) for p in QQ_PROBS) + "]"

QQ_POINTS_BETWEEN_CLASSES_SQL = BRONZE_CTE_SQL + f"""
, v AS (SELECT * FROM {_unpivot_sql("valid_readings")} u),
g AS (
  SELECT channel,
    quantile_cont(value, {_P_LIST}) FILTER (WHERE ReadingType = 'HEALTHY') AS h,
    quantile_cont(value, {_P_LIST}) FILTER (WHERE ReadingType = 'DAMAGED') AS d
  FROM v GROUP BY channel
)
SELECT channel, unnest({_P_LIST}) AS p, unnest(h) AS healthy_q, unnest(d) AS damaged_q FROM g
"""

QQ_POINTS_AGAINST_NORMAL_SQL = BRONZE_CTE_SQL + f"""
, v AS (SELECT * FROM {_unpivot_sql("valid_readings")} u),
g AS (
  SELECT ReadingType, channel, quantile_cont(value, {_P_LIST}) AS q, avg(value) AS mean, stddev_samp(value) AS sd
  FROM v GROUP BY 1, 2
), e AS (
  SELECT ReadingType, channel, mean, sd, unnest({_P_LIST}) AS p, unnest(q) AS sample_q, unnest({_Z_LIST}) AS z FROM g
)
SELECT ReadingType, channel, p, sample_q, mean + sd * z AS normal_q FROM e
"""

_BOX_CORE_SQL = BRONZE_CTE_SQL + f"""
, v AS (SELECT * FROM {_unpivot_sql("valid_readings", "reading_id, ")} u),
q AS (
  SELECT ReadingType, channel, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1, 2
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
"""

BOX_STATS_SQL = _BOX_CORE_SQL + """
SELECT f.ReadingType, f.channel, f.n, f.q1, f.median, f.q3,
  min(v.value) FILTER (WHERE v.value >= f.lower_fence) AS lower_whisker,
  max(v.value) FILTER (WHERE v.value <= f.upper_fence) AS upper_whisker,
  count(*) FILTER (WHERE v.value < f.lower_fence OR v.value > f.upper_fence) AS n_outliers
FROM f JOIN v USING (ReadingType, channel)
GROUP BY f.ReadingType, f.channel, f.n, f.q1, f.median, f.q3
"""

BOX_OUTLIER_ROWS_SQL = _BOX_CORE_SQL + """
SELECT v.reading_id, v.ReadingType, v.channel, v.value,
  CASE WHEN v.value < f.lower_fence THEN 'low' ELSE 'high' END AS side
FROM f JOIN v USING (ReadingType, channel)
WHERE v.value < f.lower_fence OR v.value > f.upper_fence
"""

FEATURE_DRIFT_BY_WEEK_SQL = BRONZE_CTE_SQL + "SELECT * FROM (" + " UNION ALL ".join(
    f"""
SELECT CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week_start, ReadingType, '{c}' AS channel,
  count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev
FROM valid_readings WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' GROUP BY 1, 2"""
    for c in CHANNELS
) + ")"
