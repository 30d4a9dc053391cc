"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesline.llm.periodic_runs import collapse_runs, lyndon_lengths, run_report, strongest

SCHEMA = "doc_id bigint, text string, runs string, n_words string"


def longest_lyndon(words: list[int]) -> list[int]:
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))
    return [max(n for n in range(1, len(words) - i + 1) if is_lyndon(words[i:i + n])) for i in range(len(words))]


def runs_by_period(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(seed: int) -> list[str]:
    pick, words = random.Random(seed), []
    while len(words) < pick.randrange(160):
        phrase = pick.choices("abcdefghijkl"[:pick.choice([2, 3, 12])], k=pick.randrange(1, 14))
        words += (phrase * pick.randrange(1, 7))[:pick.randrange(1, 70)]
    return words


def test_lyndon_words():
    pick = random.Random(1)
    for _ in range(400):
        words = [pick.randrange(pick.choice([2, 3, 4])) for _ in range(pick.randrange(20))]
        assert lyndon_lengths(words) == longest_lyndon(words)


def test_runs_and_collapsed_texts(spark):
    texts = {i: repetitive(i) for i in range(400)}
    documents = spark.createDataFrame([(i, "\n ".join(w), "x", None) for i, w in texts.items()], SCHEMA).repartition(4)
    for least, times in ((24, 3), (6, 2)):
        for row in collapse_runs(documents, least=least, times=times).collect():
            words = texts[row.doc_id]
            runs = runs_by_period(words, least, times)
            assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "é " * 50_000), (4, "é " * 50_000), (None, "a b " * 12), (6, "no run here")]
    found = collapse_runs(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in found] == [
        (None, "a b", [(0, 24, 2)]), (1, "", []), (2, "", []), (3, "", []), (4, "é", [(0, 50_000, 1)]), (4, "é", [(0, 50_000, 1)]),
        (6, "no run here", [])]
    assert run_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_strongest_run_is_the_first_of_equals(spark):
    runs = "array(named_struct('start', 0L, 'length', 25L, 'period', 8L), named_struct('start', 40L, 'length', 50L, 'period', 16L))"
    assert spark.range(1).select(strongest(F.expr(runs)).alias("r")).first().r.start == 0
