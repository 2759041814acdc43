"""Removed byte strings against a search over all positions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kawasan.llm import repeated_bytes


def made_up_texts() -> list[str | None]:
    """Passages in whole and in part, between other text (made up for the test)."""
    random.seed(4)
    pool = ["".join(random.choice("abé cd") for _ in range(random.randint(5, 900))) for _ in range(12)]
    texts: list[str | None] = [None, "", "short", pool[0], pool[0], "ab" * 500, "z" * 399, "y" * 400, "w" * 401]
    for _ in range(100):
        parts = []
        for _ in range(random.randint(0, 5)):
            passage, cut = random.choice(pool), random.randint(0, 900)
            parts.append(random.choice([passage, passage[cut:], passage[:cut], "x" * random.randint(1, 700),
                                        "".join(random.choice("qwerty") for _ in range(300))]))
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("length, chunk", [(400, 1 << 18), (40, 500)])
def test_cut_texts_equal_a_search_over_all_positions(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(repeated_bytes, "CHUNK", chunk)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "doc_id row", "'a' `b.c`")
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    rows = repeated_bytes.remove_repeated_bytes(docs, length=length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.doc_id]
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        assert row.kept == bytes(c for c, cut in zip(text, covered) if not cut)
        assert [tuple(run) for run in row.removed] == [
            (i, i + (covered[i:] + b"\0").index(0)) for i, cut in enumerate(covered) if cut and not (i and covered[i - 1])]
        assert row.n_bytes == len(text) and row.row == row.doc_id and row["b.c"] == "a"


def test_an_empty_table_stays_empty(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
