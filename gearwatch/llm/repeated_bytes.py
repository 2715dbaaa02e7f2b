"""Remove every byte that lies in a 400-byte string occurring more than once in the corpus.

This is prefix doubling: text positions are ranked by a short prefix, then by
pairs of ranks that stand for prefixes of twice the length, and a position is
dropped as soon as its rank is unique.  Spark sorts the pairs to rank them.

Ranking every byte would multiply the corpus, so a filter goes first.  It keeps
positions in runs: all strings of 400 bytes that have the same 64-byte piece as
their smallest (by a hash) start in one run, and equal strings always fall into
runs around equal pieces.  If the bytes that all strings of a run share are
unique, so are the strings, and the run is done.  If all bytes under the run
occur again, all its strings are repeated.  Runs in between are split into
cells of 64 and of 8 starts, and the starts of the cells that are still open,
well below one in a hundred, are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents
from gearwatch.operators.ordering import ordered_positions
from gearwatch.session import discard, materialize, ship_package

LENGTH = 400
PIECE = 64
#: Strings per cell in the later steps of the filter: they share 337 and 393 bytes.
STEPS = (64, 8)
#: Length of the first prefixes, which double until they are as long as the strings.
PREFIX = 100
#: Long texts are anchored in stretches of so many starts, which bounds the memory for a text.
STRETCH = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 28) - 1)
_KEYS = ["doc_id", "text_key"]


def _powers(base: int) -> np.ndarray:
    steps = np.full(STRETCH + LENGTH + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 64-byte piece at every position: sums of scaled bytes, differenced and scaled back."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    n = len(data) - PIECE + 1
    x = (sums[PIECE:] - sums[:n]) * _DOWN[:n]
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchored_runs(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Runs of starts whose strings share their smallest piece: ``core, whole, first, starts, lead``.

    ``lead`` is the distance from the first start to the piece.  ``core`` is
    the rank of the piece, ``whole`` that of all bytes under the run and its place around the piece.
    """
    for begin in range(0, len(text) - LENGTH + 1, STRETCH):
        part = text[begin : begin + STRETCH + LENGTH - 1]
        hashes = piece_hashes(np.frombuffer(part, dtype=np.uint8))
        # The position in the low bits makes the leftmost of equal pieces the smallest.
        placed = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (window_minima(placed, LENGTH - PIECE + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        starts = np.diff(first, append=len(anchor))
        anchor = anchor[first]
        cores = hashes[anchor].view(np.int64)
        for core, a, n, lead in zip(cores.tolist(), first.tolist(), starts.tolist(), (anchor - first).tolist()):
            whole = xxhash.xxh3_64_intdigest(part[a : a + n - 1 + LENGTH], seed=lead)
            yield core, whole - (1 << 63), begin + a, n, lead


def split_run(span: bytes, first: int, starts: int, lead: int, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The parts of a run in cells of ``size`` distances to its piece, ranked like runs.

    ``span`` holds the bytes under the run.  Cells are aligned to the piece, so
    equal strings fall into equal cells.  The strings of a whole cell share
    ``400 - size + 1`` bytes; a part of a cell shares at least those.
    """
    at = 0
    while at < starts:
        distance = lead - at
        beyond = size - 1 - distance % size  # starts of the cell before this part
        n = min(distance % size + 1, starts - at)
        shared = span[at + size - 1 - beyond : at + LENGTH - beyond]
        core = xxhash.xxh3_64_intdigest(shared, seed=distance // size)
        whole = xxhash.xxh3_64_intdigest(span[at : at + n - 1 + LENGTH], seed=beyond)
        yield core - (1 << 63), whole - (1 << 63), first + at, n, distance
        at += n


def ranked_again(runs: DataFrame) -> DataFrame:
    """The runs whose ``core`` is not unique, judged by their pair of ranks.

    ``repeated`` tells whether the pair occurs again, ``open`` whether the run
    takes part in the next step.  Besides the undecided runs that is one run of
    each repeated pair that shares its core with them, as their strings may
    occur there.  Counts are summed before they are shuffled, and no task needs
    all rows of a rank.
    """
    place = F.struct("doc_id", "text_key", "first")
    pairs = materialize(runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(place).alias("one")))
    cores = materialize(
        pairs.groupBy("core").agg(F.sum("n").alias("total"), F.count_if(F.col("n") == 1).alias("single")).where("total > 1")
    )
    shared = pairs.join(cores, "core")
    known = materialize(shared.select("core", "whole", (F.col("n") > 1).alias("repeated"), F.when(F.col("single") > 0, F.col("one")).alias("one")))
    goes_on = ~F.col("repeated") | place.eqNullSafe(F.col("one"))
    judged = materialize(runs.join(known, ["core", "whole"]).withColumn("open", goes_on).drop("core", "whole", "one"))
    discard(pairs, cores, known)
    return judged


def repeated_starts(spans: DataFrame) -> DataFrame:
    """Those starts in ``spans`` whose 400-byte string starts at another one, too, by prefix doubling.

    A row carries the ranks of the consecutive parts of its string.  Each round
    ranks all neighbouring pairs that occur again by sorting them, and drops
    the starts that have a unique pair, until one rank stands for the whole string.
    """
    n = LENGTH // PREFIX
    each = spans.select(*_KEYS, "first", "span", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)).alias("at"))
    prefixes = [F.xxhash64(F.substring("span", F.col("at") + 1 + i * PREFIX, F.lit(PREFIX))).alias(f"rank{i}") for i in range(n)]
    starts = materialize(each.select(*_KEYS, (F.col("first") + F.col("at")).alias("first"), *prefixes))
    while n > 1:
        parts = F.explode(F.array(*[F.struct(F.col(f"rank{i}").alias("left"), F.col(f"rank{i + 1}").alias("right")) for i in range(0, n, 2)]))
        again = starts.select(parts.alias("pair")).groupBy("pair.left", "pair.right").count().where("count > 1")
        ranks = ordered_positions(again.select("left", "right"), "left", "right")
        longer = starts
        for i in range(0, n, 2):
            pair = [f"rank{i}", f"rank{i + 1}"]
            names = dict(zip(["left", "right", "position"], [*pair, f"longer{i // 2}"]))
            longer = longer.join(ranks.select(*names).withColumnsRenamed(names), pair).drop(*pair)
        n //= 2
        longer = materialize(longer.withColumnsRenamed({f"longer{i}": f"rank{i}" for i in range(n)}))
        discard(starts)
        starts = longer
    return starts.select(*_KEYS, "first", F.lit(1).alias("starts"))


def _matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys that may be null."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.col(keys[0]).eqNullSafe(F.col(f"_{keys[0]}"))
    for k in keys[1:]:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    # Both sides grow with the corpus, so neither is broadcast.
    return left.join(other.hint("merge"), same).drop(*[f"_{k}" for k in keys])


_RUN = "core: long, whole: long, first: int, starts: int, lead: int"
_RUN_FIELDS = [("core", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("starts", pa.int32()), ("lead", pa.int32())]


def packed_runs(runs_by_row: Iterable[Iterator[tuple[int, int, int, int, int]]]) -> pa.Array:
    """A list of runs for each row, as Arrow columns: as Python objects the runs of a batch would take several times the memory."""
    packed = [np.array(list(runs), dtype=np.int64).reshape(-1, len(_RUN_FIELDS)) for runs in runs_by_row]
    ends = np.cumsum([0, *map(len, packed)])
    values = np.concatenate(packed) if packed else np.empty((0, len(_RUN_FIELDS)), dtype=np.int64)
    columns = [pa.array(values[:, i]).cast(kind) for i, (_, kind) in enumerate(_RUN_FIELDS)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, [name for name, _ in _RUN_FIELDS]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of the documents that have a candidate for a repeated string.

    One row per distinct id and text: ``doc_id``, ``text_key`` (a hash of the
    text), ``n_removed`` bytes in ``n_spans`` maximal stretches, and ``kept``,
    the remaining bytes (a stretch may begin or end inside a character).
    Documents that are missing in the result have no repeated string.  Strings
    never run across documents; texts below 400 bytes and null ones have none.
    Each row of ``docs`` counts, so a document that occurs twice is repeated.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"array<struct<{_RUN}>>")
    def anchored(texts: pa.Array) -> pa.Array:
        return packed_runs(anchored_runs(text.as_buffer().to_pybytes()) for text in texts)

    @F.pandas_udf("array<struct<first: int, starts: int, lead: int, span: binary>>")
    def spans_of(texts: pd.Series, runs: pd.Series) -> pd.Series:
        def spans(text: str, open_runs: list[dict]) -> list[tuple]:
            data = text.encode()
            return [(r["first"], r["starts"], r["lead"], data[r["first"] : r["first"] + r["starts"] - 1 + LENGTH]) for r in open_runs]

        return pd.Series(list(map(spans, texts, runs)))

    def split(size: int):
        @F.arrow_udf(f"array<struct<{_RUN}>>")
        def parts(span: pa.Array, first: pa.Array, starts: pa.Array, lead: pa.Array) -> pa.Array:
            runs = zip(span, first, starts, lead)
            return packed_runs(split_run(*[value.as_py() for value in run], size) for run in runs)

        return parts("span", "first", "starts", "lead")

    @F.pandas_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(cut_out, texts, runs), columns=["n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= LENGTH)
    runs = materialize(texts.select(*_KEYS, F.inline(anchored("text"))))
    judged = [ranked_again(runs)]
    discard(runs)
    involved = materialize(_matched(texts, judged[0].select(*_KEYS).distinct(), *_KEYS).dropDuplicates(_KEYS))

    open_runs = judged[0].where("open").groupBy(*_KEYS).agg(F.collect_set(F.struct("first", "starts", "lead")).alias("runs"))
    spans = materialize(_matched(involved, open_runs, *_KEYS).select(*_KEYS, F.inline(spans_of("text", "runs"))))
    for size in STEPS:
        parts = materialize(spans.select(*_KEYS, F.col("first").alias("run"), F.inline(split(size))))
        judged.append(ranked_again(parts))
        discard(parts)
        inner = judged[-1].where("open").drop("repeated", "open").withColumnsRenamed({"first": "at", "starts": "n", "lead": "distance"})
        within = _matched(spans.withColumn("run", F.col("first")), inner, *_KEYS, "run")
        span = F.expr(f"substring(span, at - first + 1, n - 1 + {LENGTH})")
        narrower = materialize(within.select(*_KEYS, F.col("at").alias("first"), F.col("n").alias("starts"), F.col("distance").alias("lead"), span.alias("span")))
        discard(spans)
        spans = narrower
    repeated = repeated_starts(spans)
    discard(spans)
    for later in judged:
        repeated = repeated.union(later.where("repeated").select(*_KEYS, "first", "starts"))
    cuts = repeated.groupBy(*_KEYS).agg(F.collect_set(F.struct("first", "starts")).alias("runs"))
    return _matched(involved, cuts, *_KEYS).select(*_KEYS, cut("text", "runs").alias("cut")).select(*_KEYS, "cut.*")


def cut_out(text: str, runs: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, removed stretches and what is left when the strings that start in the runs go."""
    data, kept, end, stretches = text.encode(), [], 0, 0
    removed = 0
    for first, starts in sorted((r["first"], r["starts"]) for r in runs):
        stop = first + starts - 1 + LENGTH
        if first > end or not stretches:
            kept.append(data[end:first])
            stretches += 1
            removed += stop - first
        else:
            removed += max(0, stop - end)
        end = max(end, stop)
    return removed, stretches, b"".join([*kept, data[end:]])


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document occur elsewhere in strings of 400 bytes, and a digest of the rest."""
    docs = read_documents(spark, data_dir)
    changed = materialize(without_repeats(docs).withColumn("digest", F.sha2("kept", 256)).drop("kept"))
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    all_docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(whole).cast("long").alias("n_bytes"), F.sha2(whole, 256).alias("sha"))
    changed = changed.withColumnsRenamed({k: f"_{k}" for k in _KEYS})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    return all_docs.join(changed, same, "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("digest", "sha").alias("kept_sha256"),
    )
