"""Sharding, source mixing and packing: their laws on ordinary and odd tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from made_up_corpora import corpus, no_docs, odd_docs, rows_of

from gearwatch.llm import hilbert_shards, sequence_packing, source_mix


def test_neighbours_on_the_curve_differ_by_one_step():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    index = hilbert_shards.hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_shards_are_even_gapless_and_narrow_in_every_dimension(spark, sf001):
    rows = hilbert_shards.shard_documents(spark, sf001).toPandas()
    shards = rows.groupby("shard")
    assert (shards["size"].sum() - rows["size"].sum() / 40).abs().max() <= rows["size"].max()
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in shards)
    lengths = shards["size"].agg(["min", "max"])
    reading_short = (lengths["min"] < rows["size"].quantile(0.1)).mean()
    assert reading_short < 0.6


def test_texts_with_a_common_beginning_get_cells_of_their_own(spark):
    names = [f"https://example.org/source/{i:02d}" for i in range(32)]
    # Made-up sources; one holds a third of all rows.
    df = spark.createDataFrame([(n,) for n in names * 4 + names[:1] * 64 + [None]], "source string")
    rows = hilbert_shards.with_hilbert_index(df, ["source"]).distinct().collect()
    found = {r.source: r.hilbert for r in rows}
    assert len(set(found.values())) >= 20 and found[None] == 0
    assert [found[n] for n in names] == sorted(found[n] for n in names)


def test_shards_of_odd_rows(odd_docs, no_docs):
    for docs, n in ((odd_docs, odd_docs.count()), (no_docs, 0)):
        curve = hilbert_shards.with_hilbert_index(docs.drop("size"), ["source", "lang", "n_chars"])
        sized = curve.selectExpr("*", "coalesce(n_chars, 0) + 16 as size")
        rows = hilbert_shards.cut_into_shards(sized, "size", 4, "hilbert", "doc_id").collect()
        assert len(rows) == n == len({(r.shard, r.slot) for r in rows})


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    df = spark.range(100).selectExpr("id as doc_id", "id % 7 as a", "1L as size")
    sharded = hilbert_shards.cut_into_shards(df, "size", 5, "a", "doc_id")
    hilbert_shards.write_shards(sharded, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 100 and len(list((tmp_path / "shards").glob("shard=*/*.parquet"))) == 5


def test_targets_share_what_small_sources_cannot_give():
    sizes = {"a": 10, "b": 1_000, None: 990}
    targets = source_mix.mix_targets(sizes, source_mix.rotating_weights(list(sizes)))
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(2_000)
    assert targets[None] == pytest.approx(1.5 * targets["b"])
    assert source_mix.mix_targets({"a": 0}, {"a": 1.0}) == {"a": 0.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, corpus):
    folder, texts, _ = corpus
    first, again = (sorted(source_mix.mix_documents(spark, folder).collect()) for _ in range(2))
    assert first == again and len(first) == len(texts)
    taken, target = defaultdict(int), {}
    for r in first:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size) and r.size == len(texts[r.doc_id].split())
    largest = max(r.size for r in first)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)


def test_a_larger_budget_only_adds_documents(spark, corpus):
    folder, _, _ = corpus
    docs = spark.read.parquet(folder + "/documents.parquet")

    def ids(share: float) -> set:
        weights = lambda sources: {s: share if s == "src1" else 1.0 for s in sources}
        return {r.doc_id for r in source_mix.mix_sources(docs, weights).where("source = 'src1'").collect()}

    assert ids(0.2) < ids(0.5) <= ids(0.9)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = source_mix.mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert source_mix.mix_sources(no_docs).count() == 0


def test_a_short_piece_gives_way_to_two_that_fit_better():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = [1, 1, 2]
    # Greedy takes 6 and 3 and wastes one; 2 and 2 fill the gap.
    assert sorted(sequence_packing.fill_sequence(counts)[0]) == [2, 2, 6]


def best_fit_decreasing(counts: np.ndarray) -> int:
    """Sequences that plain best-fit decreasing needs."""
    gaps: list[int] = []
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(counts[length]):
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else len(counts) - 1
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
    return len(gaps)


def test_layout_places_every_piece_once():
    draw = random.Random(2)
    counts = np.zeros(65, dtype=int)
    for _ in range(3_000):
        counts[draw.randint(1, 64) if draw.random() < 0.7 else 17] += 1
    cells = defaultdict(int)
    layout = sequence_packing.packing_layout(counts)
    for length, runs in layout.groupby("length"):
        ends = [*runs["first_rank"][1:], counts[length]]
        for (_, run), end in zip(runs.iterrows(), ends):
            for rank in range(run["first_rank"], end):
                nth, within = divmod(rank - run["first_rank"], run["per_sequence"])
                start = run["offset"] + within * length
                for at in range(start, start + length):
                    cells[run["first_sequence"] + nth, at] += 1
    total = int((counts * np.arange(65)).sum())
    assert len(cells) == total and set(cells.values()) == {1} and max(at for _, at in cells) < 64
    assert len({s for s, _ in cells}) <= best_fit_decreasing(counts)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_pieces_hold_the_tokenizers_ids(spark, odd_docs, tokenizer):
    draw = random.Random(4)
    marks = [*"ab1.' \n\t\r\x0b\x1c\x1f\x85\xa0 ​﻿é!'s中\U0001f600<|endoftext|>", "<|endoftext|>", "<|endoftext|>"]
    noise = [(100 + i, "".join(draw.choice(marks) for _ in range(draw.randint(0, 40))), "web") for i in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows_of(noise), odd_docs.schema).select("doc_id", "text"))
    rows = sequence_packing.pack_texts(docs, os.environ["TOKENIZER_DIR"]).collect()

    expected = []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, (start, n) in enumerate(sequence_packing.piece_bounds(len(ids), 2048)):
            expected.append((r.doc_id, piece, start, n, zlib.crc32(ids[start : start + n].tobytes())))
    found = [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)

    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


@pytest.mark.parametrize("run", [" " * 1_000_000, "\n" * 1_000_000, " \n\t\u3000" * 2_000])
def test_long_white_space_has_the_tokenizers_ids(tokenizer, run):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.RANKS_FILE), "rb") as f:
        encoding = sequence_packing.byte_pair_encoding(f.read())
    for text in (run, f"one{run}two", f"{run}<|endoftext|>{run}.", f"a {run}'s"):
        assert sequence_packing.token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_nothing_to_pack(no_docs):
    assert sequence_packing.pack_texts(no_docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"]).count() == 0
