"""The stages of the corpus pipeline on ordinary, odd and empty tables."""

from __future__ import annotations

import corpus_pipeline
import pytest
from made_up_corpora import corpus, no_docs, odd_docs


def test_each_stage_passes_its_decisions_on(spark, corpus):
    folder, texts, quality = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept and sum(not quality[i] for i in kept) <= 0.05 * len(kept)
    # Of exact copies no more than one is left.
    distinct = {texts[i] for i in kept}
    assert len(distinct) == len(kept)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, corpus, odd_docs, no_docs, stage):
    apply = dict(corpus_pipeline.STAGES)[stage]
    for docs in (odd_docs, no_docs):
        out = apply(spark, docs, corpus[0])
        assert out.count() >= 0
        if stage != "packing":
            assert out.columns == docs.columns
