"""Periodic runs against a word-by-word search."""

from __future__ import annotations

import random

from kawasan.llm.periodic_runs import collapse_periodic_runs, strongest_run


def search(words: list[str], repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if end > start and len(run) >= max(shortest, repeats * period) and not any(
                    run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


def made_up_texts() -> list[str | None]:
    """Random words over small alphabets, with periodic parts (made up for the test)."""
    random.seed(5)
    texts: list[str | None] = [None, "", " \t\n ", "one", "no " * 5000, "a\tb\n" * 9 + "a", "é ü  é ü é ü é ü", "x x x x x"]
    for _ in range(150):
        words: list[str] = []
        while len(words) < random.randint(0, 150):
            part = [random.choice("abcdefgh"[:random.randint(1, 8)]) for _ in range(random.randint(1, 15))]
            words += (part * random.randint(1, 8))[:random.randint(1, 90)]
        texts.append(random.choice([" ", "  ", "\n"]).join(words))
    return texts + texts[-3:]


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' runs", "1 `a.b`")
    for repeats in (4, 3):
        rows = collapse_periodic_runs(docs, repeats=repeats).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = (texts[row.doc_id] or "").split()
            expected = search(words, repeats, 6)
            assert [tuple(run) for run in row.runs] == expected
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
            assert row["a.b"] == 1


def test_long_periods_are_followed_back_to_their_first_word(spark):
    texts = [[f"before{i}" for i in range(lead)] + [f"word{i}" for i in range(130)] * 5 for lead in (3, 70, 150, 250)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: [tuple(run) for run in row.runs] for row in collapse_periodic_runs(docs).collect()}
    assert found == {i: [(len(words) - 650, 650, 130)] for i, words in enumerate(texts)}


def test_the_strongest_run_has_most_repetitions_and_comes_first(spark):
    runs = "array(struct(0L start, 8L length, 2L period), struct(9L start, 13L length, 3L period), struct(30L start, 26L length, 6L period))"
    row = spark.sql(f"select {runs} runs, slice({runs}, 1, 0) none").select(
        strongest_run("runs").alias("best"), strongest_run("none").alias("none")).first()
    assert tuple(row.best) == (9, 13, 3)
    assert row.none is None


def test_an_empty_table_has_no_runs(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
