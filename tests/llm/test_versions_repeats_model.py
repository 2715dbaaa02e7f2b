"""Fingerprints, repeated byte strings and the language model against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from made_up_corpora import corpus, no_docs, odd_docs, prose
from pyspark.sql import functions as F

from gearwatch.llm import document_fingerprints, language_model, repeated_bytes


def test_differing_paragraphs_come_back_whatever_their_number(spark):
    draw = random.Random(1)
    pairs, expected = [], {}
    for i, (common, own_a, own_b) in enumerate([(5, 0, 0), (0, 0, 0), (9, 1, 0), (30, 4, 5), (3, 60, 40), (200, 300, 280), (0, 1, 1)]):
        digests = [draw.randint(-(2**63), 2**63 - 1) for _ in range(common + own_a + own_b)]
        a, b = digests[: common + own_a], digests[:common] + digests[common + own_a :]
        pairs.append((i, a, b))
        expected[i] = {**{d: 1 for d in digests[common : common + own_a]}, **{d: -1 for d in digests[common + own_a :]}}
    rows = document_fingerprints.differing_paragraphs(spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>")).collect()
    assert {r["pair"]: {c.digest: c.n for c in r.found} for r in rows} == expected
    likeness = {r["pair"]: r.likeness for r in rows}
    assert likeness[0] == likeness[1] == 1 and likeness[6] == 0 and likeness[3] == pytest.approx(30 / 39)


@pytest.mark.parametrize("range_bytes", [10**9, 4_000])
def test_every_row_is_followed_by_the_next_id(spark, corpus, monkeypatch, range_bytes):
    monkeypatch.setattr(document_fingerprints, "RANGE_BYTES", range_bytes)
    folder, texts, _ = corpus
    rows = {r.doc_id: r for r in document_fingerprints.compare_versions(spark, folder).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        half, following = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert sum(r.near_edited > r.near_next for r in rows.values()) > 0.8 * len(rows)
    prints = {text: {rows[i].fingerprint for i in texts if texts[i] == text} for text in texts.values()}
    assert all(len(p) == 1 for p in prints.values())


def test_short_texts_share_a_piece_with_their_edited_version(spark):
    text, other = (" ".join(prose(seed, 100).split())[:400] for seed in (1, 2))
    docs = spark.createDataFrame([(text, text[:200] + other[:200])], "a string, b string")
    a, b = docs.select(*[document_fingerprints.paragraph_digests(F.col(c)) for c in "ab"]).first()
    assert set(a) & set(b) and set(a) != set(b)


def test_order_of_odd_rows(odd_docs, no_docs):
    rows = document_fingerprints.with_following(odd_docs, "doc_id").collect()
    assert len(rows) == odd_docs.count()
    ids = sorted((r.doc_id is not None, r.doc_id or 0) for r in rows)
    followed = sorted((r.following.doc_id is not None, r.following.doc_id or 0) for r in rows)
    assert ids == followed
    assert {r.following.doc_id for r in rows if r.doc_id == 9} == {10}
    assert document_fingerprints.with_following(no_docs, "doc_id").count() == 0


def plain_removal(texts: list[bytes], length: int = 400) -> list[tuple]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(t, dtype=np.uint8)[~gone].tobytes()
        out.append((len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("stretch", [1 << 20, 1_000])
def test_removed_bytes_equal_a_plain_search(spark, tmp_path, monkeypatch, stretch):
    monkeypatch.setattr(repeated_bytes, "STRETCH", stretch)
    passage, other = prose(1, 300), prose(2, 300)
    texts = [
        prose(10, 50) + passage[:400] + prose(11, 50),
        passage[:399] + "#",
        prose(12, 90) + passage[200:900],
        passage[100:1000] + "é" + other[:700],
        other[300:800] + other[300:800],
        other[:700],
        "z" * 900,
        "ab" * 250 + prose(13, 40),
        "é中" * 200,
        "",
        None,
        passage[150:560],
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, other[900:1_350]), (50, prose(14, 200)), (50, prose(14, 200))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = repeated_bytes.remove_repeats(spark, str(tmp_path)).collect()
    expected = plain_removal([(t or "").encode() for _, t in rows])
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == Counter(
        (i, *e) for (i, _), e in zip(rows, expected)
    )


def test_runs_of_a_batch_are_packed():
    texts = [prose(i, 500).encode() for i in range(20)] + [b"short"]
    packed = repeated_bytes.packed_runs(map(repeated_bytes.anchored_runs, texts))
    assert [[tuple(run.values()) for run in runs] for runs in packed.to_pylist()] == [
        list(repeated_bytes.anchored_runs(text)) for text in texts
    ]
    n_runs = len(packed.flatten())
    assert packed.nbytes <= 28 * n_runs + 4 * (len(texts) + 1)
    assert len(repeated_bytes.packed_runs([])) == 0


def test_no_texts_have_no_repeats(no_docs):
    assert repeated_bytes.without_repeats(no_docs).count() == 0


@pytest.fixture(scope="module")
def scored(spark, corpus):
    folder, texts, _ = corpus
    return {r.doc_id: r for r in language_model.score_documents(spark, folder).collect()}, texts


def test_base_score_and_counts_equal_a_plain_count(scored):
    rows, texts = scored
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    words = {i: [*t.lower().split(), ""] for i, t in texts.items()}
    counts = Counter(w for i in texts if i not in held_out for w in words[i])
    total = sum(counts.values())
    for i, r in rows.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[i])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held_out, len(words[i]), total)
        assert r.n_known == sum(counts[w] > 0 for w in words[i]) and r.base_score == pytest.approx(base)


def test_model_beats_the_base_on_held_out_texts(spark, sf001):
    rows = [r for r in language_model.score_documents(spark, sf001).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_probabilities_after_a_word_sum_to_one(spark, corpus):
    texts = pd.Series([t.encode() for t in corpus[1].values()])
    unseen = pd.DataFrame({"block": 1, "doc_id": 0, "text": [b"neverseen"], "training": False})
    seen = pd.DataFrame({"block": 0, "doc_id": 0, "text": texts, "training": True})
    requests = pd.concat([language_model._count_block(rows, 1).dropna(subset="shard") for rows in (seen, unseen)])
    (shard,) = language_model._merge_shard(iter([requests]))
    model = language_model.fit_words(spark.createDataFrame(shard))
    vocabulary = language_model.Vocabulary.unpack(*shard[language_model.PACKED].iloc[0])
    assert vocabulary.counts[vocabulary.words.index(b"neverseen")] == 0
    scorer = model.scorer(vocabulary, 0)
    for context in [*np.unique(vocabulary.context)[:20], 12345]:
        every_word = np.arange(len(vocabulary.words)) << language_model.CONTEXT_BITS | context
        assert (10 ** scorer.log_probability(every_word)).sum() == pytest.approx(1, abs=1e-6)


def test_a_full_block_is_counted_in_bounded_memory():
    draw = np.random.default_rng(3)
    size, texts = 0, []
    while size < language_model.BLOCK_BYTES:  # numbers made up for the test, many of them only once
        texts.append(b" ".join(b"%d" % n for n in draw.zipf(1.2, 4000) % 1_000_000))
        size += len(texts[-1])
    rows = pd.DataFrame({"block": 0, "doc_id": range(len(texts)), "text": texts, "training": True})
    tracemalloc.start()
    language_model._count_block(rows, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400_000_000


def test_fluent_text_is_likelier_than_its_words_in_another_order(spark):
    draw = random.Random(5)
    follow = {f"w{i}": [f"w{draw.randrange(60)}" for _ in range(3)] for i in range(60)}

    def fluent() -> list[str]:
        words = ["w0"]
        while len(words) < 80:
            words.append(draw.choice(follow[words[-1]]))
        return words

    rows = [(i, " ".join(fluent())) for i in range(200)]
    for i in range(200, 220):
        words = fluent()
        rows += [(i, " ".join(words)), (i + 100, " ".join(draw.sample(words, len(words))))]
    scores = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200).collect()}
    for i in range(200, 220):
        assert scores[i].score > scores[i + 100].score + 20 and scores[i].base_score == pytest.approx(scores[i + 100].base_score)


def test_scores_of_odd_rows(odd_docs, no_docs):
    for training in (F.col("doc_id") > 3, F.lit(False)):
        rows = language_model.score_texts(odd_docs, training).collect()
        assert len(rows) == odd_docs.count()
        assert all(math.isfinite(r.score) and r.score <= 0 and math.isfinite(r.spelled_score) for r in rows)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0
