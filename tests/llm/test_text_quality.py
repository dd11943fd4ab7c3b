"""The quality model: its features against a plain version, held-out accuracy on an invented corpus, and odd rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from retentio.llm import text_quality

DOCUMENTS = "doc_id long, text string, score string, held_out int"


def plain_features(text: str) -> list[tuple]:
    """Words (a repeated one as such) and character n-grams inside words, blanks around them included."""
    words = text.split()
    found = [("again",) if i and words[i - 1] == w else ("word", w) for i, w in enumerate(words)]
    line = f" {' '.join(words)} "
    for n in text_quality.SIZES:
        found += [("gram", line[i : i + n]) for i in range(len(line) - n + 1) if " " not in line[i + 1 : i + n - 1]]
    return sorted(found)


@pytest.mark.parametrize("piece", [4, 50, 1 << 18])
def test_features_equal_plain_ones(piece, monkeypatch):
    monkeypatch.setattr(text_quality, "PIECE", piece)
    rng = random.Random(2)
    for _ in range(60):
        text = " ".join(rng.choice(["a", "ab", "abc", "ba", "ß!", "|"]) for _ in range(rng.randrange(1, 60)))
        got = Counter(np.concatenate(list(text_quality.hashed_grams(f" {text}\n", 40))).tolist())
        expected = Counter(plain_features(text))
        assert sorted(got.values()) == sorted(expected.values())
    assert list(text_quality.hashed_grams(None, 10)) == list(text_quality.hashed_grams(" \n", 10)) == []


@pytest.fixture(scope="module")
def corpus():
    """Invented sentences; every third text is menu scraps, shouting or one word over and over."""
    rng = random.Random(6)
    words = "the stone river walks under green light and nobody counts what it takes along".split()
    rows = []
    for i in range(600):
        line = rng.choices(words, k=30)
        junk = [" | ".join(line), " ".join(line).upper() + "!!", " ".join([line[0]] * 30)][i % 9 // 3]
        rows.append((i, junk if i % 3 == 0 else " ".join(line) + ".", "x", 7))
    return rows


def test_quality_of_unseen_documents(spark, corpus, tmp_path):
    odd = [(1000, None, None, None), (1001, "", "", 0), (1002, "ha " * 400_000, "", 0), (1003, "x" * 300_000, "", 0), (None, "stone", "", 0), (1001, "", "", 0)]
    labels = [(i, int(i % 3 > 0)) for i in range(600)] + [(1000, 0), (1002, None), (1003, 5), (None, 1)]
    spark.createDataFrame(corpus + odd, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = text_quality.score_quality(spark, str(tmp_path)).collect()
    assert len(rows) == 606 and rows[0].asDict().keys() == {"doc_id", "held_out", "score", "predicted"}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 600]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in known)
    unseen = [r.predicted == int(r.doc_id % 3 > 0) for r in known if r.held_out]
    assert len(unseen) > 100 and sum(unseen) >= 0.97 * len(unseen)


def test_too_few_labels(spark, corpus):
    documents = spark.createDataFrame(corpus[:20], DOCUMENTS)
    for labels, expected in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)):
        model = text_quality.fit_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {r[0] for r in documents.select(text_quality.quality_of(model)("text")).collect()} == {expected}
