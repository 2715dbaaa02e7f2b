"""Small corpora for the operators, as fixtures that test files import; all their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Names that the operators use for their own columns, as columns of the caller.
CLASHING = "row string, hash string, counts string, text_key string, starts string, kept_id string, size string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def prose(seed: int, n_words: int, per_line: int = 12) -> str:
    """Invented words in lines."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ta", "ri", "mon", "el", "ship", "or"]) for _ in range(draw.randint(1, 4))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))


def rows_of(texts: list[tuple]) -> list[tuple]:
    return [(i, t, "en", s, len(t or ""), "a", "b", "c", "d", "e", "f", "g") for i, t, s in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and repeated ids."""
    texts = [
        (None, prose(1, 60), "web"),
        (None, None, None),
        (3, None, "web"),
        (4, "", "web"),
        (5, " \n\t ", None),
        (6, "one", "books"),
        (7, prose(2, 30_000), "books"),
        (8, prose(3, 80), "web"),
        (8, prose(3, 80), "web"),
        (8, prose(4, 80), "web"),
        (9, prose(3, 80), "books"),
        (10, "é中😀 " * 40, "web"),
        (-1, "x" * 3_000, "web"),
    ]
    return spark.createDataFrame(rows_of(texts) + [(None,) * 12], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """A folder with a documents and a labels table: clean prose, copies, near copies and two kinds of junk."""
    draw = random.Random(5)
    docs, labels = [], []
    for i in range(240):
        text, good = prose(100 + i, draw.randint(30, 400)), 1
        if i % 6 == 1:
            text, good = " | ".join(prose(100 + i, 90).split()), 0
        elif i % 10 == 2:
            text = docs[i - 2][1]
        elif i % 10 == 4:
            words = docs[i - 4][1].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        if i % 10 in (2, 4) and i % 6 != 1:
            good = 0 if " | " in text else 1
        docs.append((i, text, f"src{i % 4}"))
        labels.append((i, good, 0))
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows_of(docs), SCHEMA).repartition(3).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), {i: t for i, t, _ in docs}, {i: q for i, q, _ in labels}
