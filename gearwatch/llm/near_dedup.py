"""Find groups of near-duplicate documents with b-bit MinHash.

Each text becomes the set of its five-word shingles and a signature of 160
minima.  Bands of full minima bring candidates together; of the minima only
two low bits each are kept, packed into 40 bytes, from which the similarity of
two candidates is estimated by counting equal pairs of bits and correcting for
those that agree by chance.  What may reach the threshold is confirmed on the
full sets.

Two sets of similarity 0.85 share none of the 32 bands of 5 minima with a
probability of about 1 in 10**8, two of similarity 0.8 with about 3 in 10**6.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.components import connected_components
from gearwatch.llm.corpus import read_documents
from gearwatch.session import discard, materialize, ship_package

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
#: Link two sets when 100 * shared shingles >= percent * all their shingles.
CORPUS_PERCENT, REPORTED_PERCENT = 80, 85
#: How often two bits of different minima agree.
BY_CHANCE = 0.25
#: A family of candidates is compared in blocks of at most so many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_500, 2_000_000

_FACTORS = np.random.default_rng(7).integers(0, 2**63, size=(2, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(0x5555555555555555)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles; a shorter text is one shingle, an empty one none."""
    words = (text or "").encode().lower().split()  # bytes: ASCII case and ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(len(hashes), SHINGLE_WORDS)
    if not width:
        return hashes
    rolled = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * _ODD + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(_mixed(rolled))


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the hash functions."""
    lowest = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), 2048):
        hashed = _FACTORS[0][:, None] * values[None, start : start + 2048] + _FACTORS[1][:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest


def packed_bits(lowest: np.ndarray) -> bytes:
    """Two bits of each minimum, 32 minima to a 64-bit word.

    Multiplication leaves a product's lowest bits poorly mixed, so the minima are mixed first.
    """
    pairs = (_mixed(lowest) & np.uint64(3)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(pairs, axis=1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of all rows of ``a`` to all rows of ``b``, signatures as rows of 64-bit words."""
    differing = np.zeros((len(a), len(b)), dtype=np.int64)
    for word in range(a.shape[1]):
        x = a[:, None, word] ^ b[None, :, word]
        differing += np.bitwise_count((x | (x >> np.uint64(1))) & _LOW_BITS)
    return (1 - differing / MINIMA - BY_CHANCE) / (1 - BY_CHANCE)


def least_estimate(percent: int) -> float:
    """The estimate from which two sets may reach the threshold: six standard deviations below it."""
    equal = BY_CHANCE + (1 - BY_CHANCE) * percent / 100
    return percent / 100 - 6 * math.sqrt(equal * (1 - equal) / MINIMA) / (1 - BY_CHANCE)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values for every two sets, by products of their incidence matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[value]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        incidence = np.zeros((len(sets), 2048), dtype=np.float32)
        incidence[owner[a:b], column[a:b] - start] = 1
        shared += incidence @ incidence.T
    return shared


def confirmed_links(sets: list[np.ndarray], signatures: np.ndarray, comparable: np.ndarray, percent: int) -> np.ndarray:
    """Which of the comparable pairs of sets are similar enough, confirmed on the full sets."""
    likely = comparable & (estimated_similarity(signatures, signatures) >= least_estimate(percent))
    rows = np.flatnonzero(likely.any(axis=1))
    links = np.zeros_like(likely)
    if len(rows):
        sizes = np.array([len(sets[r]) for r in rows])
        shared = shared_counts([sets[r] for r in rows]).astype(np.int64)
        similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        links[np.ix_(rows, rows)] = similar & likely[np.ix_(rows, rows)]
    return links


def spanning_edges(links: np.ndarray) -> list[tuple[int, int]]:
    """For each connected part of a symmetric link matrix, edges from one member to all others."""
    unseen, edges = np.ones(len(links), dtype=bool), []
    for root in range(len(links)):
        if not unseen[root]:
            continue
        unseen[root] = False
        frontier = links[root] & unseen
        while frontier.any():
            unseen &= ~frontier
            reached = np.flatnonzero(frontier)
            edges += [(root, int(node)) for node in reached]
            frontier = links[reached].any(axis=0) & unseen
    return edges


def _links_of_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links within one block, or between the two blocks that meet in this group."""
    sets = [shingles(text) for text in rows["text"]]
    signatures = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint64).reshape(len(rows), -1)
    block = rows["block"].to_numpy()
    comparable = ~np.eye(len(rows), dtype=bool)
    if rows["first"].iloc[0] != rows["second"].iloc[0]:
        comparable &= block[:, None] != block[None, :]
    nodes = rows["node"].to_numpy()
    edges = spanning_edges(confirmed_links(sets, signatures, comparable, percent))
    return pd.DataFrame([(nodes[a], nodes[b]) for a, b in edges], columns=["a", "b"])


def near_duplicate_groups(docs: DataFrame, percent: int = CORPUS_PERCENT) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component`` and ``component_id``.

    Two texts are linked when they share at least ``percent`` of all their shingles.
    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    Texts without words link with nothing, so they are their own component.  A
    null ``doc_id`` counts only where a component has no other.  ``component``
    tells groups apart where different texts share an id; it is null without words.

    Equal sets become one node first, so a group of copies costs one comparison
    however large it is.  Families of nodes that share bands are then compared
    in blocks, and only a spanning tree of each block's links leaves its task.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<n_shingles: long, node: binary, signature: binary, bands: array<long>>")
    def signed(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            values = shingles(text)
            lowest = minima(values)
            bands = np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in lowest.reshape(BANDS, ROWS).T:
                bands = _mixed(bands * _ODD + row)
            node = xxhash.xxh3_128_digest(values.tobytes())
            out.append((len(values), node, packed_bits(lowest), bands.view(np.int64)) if len(values) else (0, None, None, None))
        return pd.DataFrame(out, columns=["n_shingles", "node", "signature", "bands"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = materialize(keyed.select("doc_id", "text_key", signed("text").alias("_s")).select("doc_id", "text_key", "_s.*"))
    nodes = materialize(
        rows.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("smallest"),
            F.min_by(F.struct("doc_id", "text_key", "n_shingles", "signature", "bands"), F.struct("doc_id", "text_key")).alias("_one"),
        ).select("node", "smallest", "_one.*")
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    centres = materialize(
        banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("other")).where("centre <> other").drop("other")
    )
    candidates = banded.join(centres, "band").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    families = materialize(connected_components(candidates).withColumnRenamed("component", "family"))

    members = families.join(nodes.select("node", "doc_id", "text_key", "n_shingles", "signature"), "node")
    blocks = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks")
    )
    members = materialize(members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int")))
    same = keyed["doc_id"].eqNullSafe(members["doc_id"]) & (keyed["text_key"] == members["text_key"])
    texts = keyed.join(members.drop("n_shingles"), same).select(members["doc_id"], members["text_key"], "text", "node", "family", "signature", "block", "n_blocks")
    # A block meets each block of its family, itself included, in a group of their own.
    met = texts.dropDuplicates(["doc_id", "text_key"]).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    links = (
        met.select("family", "node", "signature", "text", "block", F.least("block", "met").alias("first"), F.greatest("block", "met").alias("second"))
        .groupBy("family", "first", "second")
        .applyInPandas(lambda rows: _links_of_block(rows, percent), "a binary, b binary")
    )
    linked = connected_components(links).join(nodes.select("node", "smallest"), "node")
    least = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    answers = materialize(linked.join(least, "component").select("node", "component", "component_id"))
    alone = nodes.join(answers, "node", "left_anti").select("node", F.col("node").alias("component"), F.col("smallest").alias("component_id"))
    components = materialize(answers.union(alone))
    discard(centres, families, members, answers)
    return rows.join(components, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "component",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = CORPUS_PERCENT) -> DataFrame:
    """One row of each near-duplicate group: that of the smallest ``doc_id``.

    Of rows equal in id and text one stays.  Where different texts of a group
    share the smallest id, the one with the smallest text hash stays.  Texts
    without words have no duplicates and all stay.
    """
    groups = near_duplicate_groups(docs, percent).where("component is not null").groupBy("component")
    # A null id sorts first but yields to any other.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    one = groups.agg(F.min_by(F.struct("doc_id", "text_key"), order).alias("kept"))
    kept = materialize(one.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")))
    # The caller's columns travel in one struct, so none can clash with those used here.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    chosen = keyed.join(kept.hint("merge"), same).dropDuplicates(["kept_id", "kept_key"]).select("row")
    wordless = keyed.where(~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select("row")
    return chosen.union(wordless).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that a clean corpus keeps."""
    return near_duplicate_groups(read_documents(spark, data_dir), REPORTED_PERCENT).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
