"""Quality rules, the compression classifier, line dedup and near-duplicates against plain versions of themselves."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest
from made_up_corpora import corpus, no_docs, odd_docs, prose

from gearwatch.llm import line_dedup, near_dedup, quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count_on_odd_rows(spark, odd_docs):
    texts = ["a b c d e a b c d e f", "x x x x x x x", "l1 a\nl1 a\n\n \nl1 a", "# * $\x0b% &|<>", "a b c d e\x1ff a b c d e"]
    extra = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = quality_rules.with_text_counts(odd_docs.select("text").union(extra), "text").select("text", "counts.*").collect()
    assert len(rows) == odd_docs.count() + len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text or "")


def test_rules_reject_junk_and_keep_prose(spark, corpus):
    folder, texts, quality = corpus
    rows = quality_rules.judge_documents(spark, folder).collect()
    judged = {r.doc_id: r.kept for r in rows if not r.base_failed}
    assert len(rows) == len(texts)
    assert sum(kept == bool(quality[i]) for i, kept in judged.items()) >= 0.97 * len(judged)


def test_rules_without_labels_leave_the_base_rules(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(odd_docs, labels)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 7, 8, 9}
    assert quality_rules.keep_good_documents(no_docs, labels).count() == 0


def test_classifier_holds_on_documents_it_did_not_learn_from(spark, corpus):
    folder, texts, quality = corpus
    rows = quality_classifier.score_quality(spark, folder).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and len(held_out) > 30
    assert sum(r.predicted == quality[r.doc_id] for r in held_out) >= 0.9 * len(held_out)


def test_a_text_keeps_its_features_however_often_it_goes_on():
    good, bad = ("\n".join(prose(seed + i, 300) for i in range(200)).encode() for seed in (1_000, 5_000))
    text = "\n".join(prose(1_000 + i, 300)[::-1] + prose(1_000 + i, 300) for i in range(0, 200, 20))
    once, often = quality_classifier.size_features(pd.Series([text, text * 100]), good, bad)
    assert once[0] > 0.01 and often == pytest.approx(once, rel=0.1)


def test_dictionaries_take_excerpts_from_all_over_a_text(spark):
    text = "".join(chr(0x4E00 + i) for i in range(9_000))
    docs = spark.createDataFrame([(text,), (text[:1_500],)], "text string")
    long, short = (r[0] for r in docs.select(quality_classifier.spread_excerpt("text")).collect())
    assert short == text[:1_500] and text[0] in long and text[-1] in long and any(c in long for c in text[3_000:6_000])
    assert len(long) <= quality_classifier.EXCERPT_CHARS + 3


def test_classifier_scores_odd_rows_with_and_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(7, 1), (8, 0), (8, 1), (9, 0), (None, 1), (10, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality_classifier.fit_quality_model(odd_docs, known)
        scores = [r[0] for r in odd_docs.select(model.score("text")).collect()]
        assert all(0 <= s <= 1 for s in scores)
        assert no_docs.select(model.score("text")).count() == 0
    assert set(scores) == {0.5}


def plain_line_dedup(docs: dict[int, str]) -> dict[int, str]:
    seen, out = set(), {}
    for i in sorted(docs):
        lines = docs[i].split("\n")
        gone = set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            gone |= {k, k + 1, k + 2} if window in seen else set()
            seen.add(window)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_later_passages_go_and_the_first_stays(spark):
    lines = [f"line {i}" for i in range(20)]
    docs = {1: lines[:8], 2: [*lines[10:12], *lines[2:6], "own"], 3: lines[6:9], 4: [*lines[:3], *lines[:3]], 5: lines[5:7]}
    docs = {i: "\n".join(text) for i, text in docs.items()}
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == plain_line_dedup(docs)
    assert {r.doc_id: r.removed_lines for r in rows} == {1: 0, 2: 4, 3: 0, 4: 6, 5: 0}


def test_blank_lines_go_with_the_line_before():
    assert line_dedup.without_windows("a\n\nb\nc\n \nd\n", [0]) == ("d\n", 3)


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    rows = line_dedup.remove_repeated_lines(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.doc_id, []).append(r.text)
    # The repeated row is one document, the same text under another id is a copy.
    assert sorted(map(bool, by_id[8])) == [True] * 3 and by_id[9] == [""]
    assert by_id[3] == [None] and by_id[4] == [""] and by_id[5] == [" \n\t "]
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def plain_components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("block", [1_500, 3])
def test_near_duplicate_groups_equal_all_pairs(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    folder, texts, _ = corpus
    rows = near_dedup.near_duplicates(spark, folder).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_chain_of_small_edits_is_one_group(spark):
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(12):
        texts.append((i, " ".join(words)))
        words[i * 9 + 4] = f"edit{i}"
    groups = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in groups} == {0}


def test_the_corpus_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [f"edit{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()] == [1]
    assert {r.component_id for r in near_dedup.near_duplicate_groups(docs, 85).collect()} == {1, 2}


def test_near_dedup_of_odd_rows(odd_docs, no_docs):
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    # Of the repeated row and its copy one stays, and so does the other text of that id.
    assert ids[8] == 2 and ids[9] == 0 and ids[3] == ids[4] == ids[5] == ids[7] == 1
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_estimate_is_near_the_true_similarity():
    import numpy as np

    draw = np.random.default_rng(3)
    shared, own = (draw.integers(0, 2**64, n, dtype=np.uint64) for n in (900, 200))
    a, b = (np.frombuffer(near_dedup.packed_bits(near_dedup.minima(np.concatenate([shared, x]))), np.uint64)[None] for x in (own[:100], own[100:]))
    assert abs(near_dedup.estimated_similarity(a, b)[0, 0] - 900 / 1100) < 0.15
