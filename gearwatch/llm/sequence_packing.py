"""Pack tokenised documents into training sequences of a fixed length, as few as possible.

Only lengths decide what fits, and there are no more lengths than a sequence
has tokens.  So the packing is worked out once on the histogram of lengths:
each step finds the best way to fill one sequence and repeats it as often as
the histogram allows.  Documents then look up their place by their length and
their rank among the documents of that length.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents
from gearwatch.operators.ordering import ordered_positions
from gearwatch.session import materialize, ship_package

CAPACITY = 2048
#: Merge ranks of the byte-level vocabulary, in the folder that TOKENIZER_DIR names.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How that vocabulary cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that are one token wherever a text contains them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
#: The encoder's pattern fails on very long white space, so such runs are cut out before it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


@functools.cache
def byte_pair_encoding(ranks: bytes):
    """The encoding of a file of merge ranks, built once per Python worker."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


def token_ids(encoding, text: str) -> list[int]:
    """The ids of a text of any kind.

    The pattern takes a run of white space as one piece, but for its last
    character if a word follows, which stays with the word.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
            end -= 1
        ids += encoding.encode(text[start : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoding.encode(text[start:], allowed_special="all")


def piece_bounds(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full sequences, after a shorter first piece if need be."""
    first = n_tokens % capacity or capacity
    starts = [0, *range(first, n_tokens, capacity)]
    return list(zip(starts, [first] + [capacity] * (len(starts) - 1)))


def tokenised_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: its other columns, then number, start, length and checksum of the ids.

    A document is the ids of its text and an end id; a null text is empty, so
    every row has at least one piece.  Only documents longer than a sequence
    are cut.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        encoding = byte_pair_encoding(ranks)
        out = []
        for text in texts:
            ids = np.array([*token_ids(encoding, text or ""), END_OF_DOCUMENT], dtype="<u4")
            bounds = piece_bounds(len(ids), capacity)
            out.append([(i, start, n, zlib.crc32(ids[start : start + n])) for i, (start, n) in enumerate(bounds)])
        return pd.Series(out)

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(*others, F.inline(pieces("text")))


def fill_sequence(counts: np.ndarray) -> tuple[list[int], set[int]]:
    """The lengths that go into the next sequence, and every length that was tried on the way.

    ``counts[n]`` is the number of unpacked pieces of length ``n``.  The
    sequence takes the longest piece that fits until none does.  If a gap is
    left, its shortest piece gives way to the two unpacked pieces that fill
    the gap it leaves most tightly, if they fill it better.
    """
    left, gap, taken = counts.copy(), len(counts) - 1, []
    while gap and (fitting := np.flatnonzero(left[: gap + 1])).size:
        taken.append(int(fitting[-1]))
        left[taken[-1]] -= 1
        gap -= taken[-1]
    tried = set(taken)
    if gap:
        shortest = taken[-1]
        room = gap + shortest
        lengths = np.flatnonzero(left[:room])
        # For each shorter partner, the longest one that still fits beside it.
        at = np.searchsorted(lengths, room - lengths, side="right") - 1
        single = (at >= 0) & (lengths[at] == lengths) & (left[lengths] < 2)
        at = np.where(single, at - 1, at)
        sums = np.where(at >= 0, lengths + lengths[at], 0)
        if sums.size and sums.max() > shortest:
            best = int(sums.argmax())
            taken[-1:] = sorted((int(lengths[best]), int(lengths[at[best]])), reverse=True)
    return taken, tried | set(taken)


def packing_layout(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of ranks within the length.

    Rank ``first_rank + i * per_sequence + j`` of ``length`` lies in sequence
    ``first_sequence + i`` at ``offset + j * length``.  A way to fill a
    sequence is repeated until one of the lengths it looked at runs short, so
    the number of runs depends on the capacity and not on the documents.
    """
    left, used, sequences, runs = counts.copy(), np.zeros_like(counts), 0, []
    while left.any():
        taken, tried = fill_sequence(left)
        need = {n: max(taken.count(n), 1) for n in tried}
        times = int(min(left[n] // k for n, k in need.items()))
        offset = 0
        for n in sorted(set(taken), reverse=True):
            k = taken.count(n)
            runs.append((n, int(used[n]), k, sequences, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
        sequences += times
    return pd.DataFrame(runs, columns=["length", "first_rank", "per_sequence", "first_sequence", "offset"]).sort_values(
        ["length", "first_rank"]
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces of one length are ranked by the columns in ``order``; equal rows
    get places of their own.
    """
    ship_package(pieces.sparkSession)
    ranked = ordered_positions(pieces, "length", *order)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in ranked.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    layout = packing_layout(counts)
    first_position = np.concatenate([[0], np.cumsum(counts)])
    # The sort put the lengths one after another, so a run of ranks is a run of positions.
    run_starts = first_position[layout["length"]] + layout["first_rank"].to_numpy()
    length, per_sequence, first_sequence, offset = (
        layout[c].to_numpy() for c in ("length", "per_sequence", "first_sequence", "offset")
    )

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(position: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(run_starts, position, side="right") - 1
        nth, within = np.divmod(position.to_numpy() - run_starts[run], per_sequence[run])
        return pd.DataFrame({"sequence_id": first_sequence[run] + nth, "offset": offset[run] + within * length[run]})

    return ranked.withColumn("_place", place("position")).select(*pieces.columns, "_place.*")


def pack_texts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokenise ``docs`` (``doc_id`` and ``text``) and pack them; one row per piece with its place."""
    pieces = materialize(tokenised_pieces(docs, os.path.join(tokenizer_dir, RANKS_FILE)))
    return pack(pieces, order=("doc_id", "piece"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_texts(read_documents(spark, data_dir).select("doc_id", "text"), os.environ["TOKENIZER_DIR"])
