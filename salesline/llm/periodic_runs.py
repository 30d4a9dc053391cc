"""Periodic runs of words: stretches that repeat one phrase three times or more.

The longest Lyndon word at each place is the root of a run that passes there, if any does. Baier's
grouping, the first phase of his suffix sorter, finds these words in linear time: places are
grouped by their first word, and from the highest group down each one lengthens the words of
lower groups that end where its own begin. This is done under an order of the words and under its
reverse, since every run has its root under one of the two. Common prefixes and suffixes of a
root's neighbours then give the ends of its run.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.llm.common import map_batches, mix, sequence_hashes, text_bytes, word_hashes

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; the end counts as lowest."""
    n = len(ranks)
    by_rank = defaultdict(list)
    for place, rank in enumerate(ranks):
        by_rank[rank].append(place)
    groups = [by_rank[r] for r in sorted(by_rank)]
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    group_of = [0] * n
    for g, places in enumerate(groups):
        for place in places:
            group_of[place] = g
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]  # the places not yet settled, linked
    lengths = [0] * n
    g = len(groups) - 1
    while g >= 0:
        followers = defaultdict(int)
        for place in groups[g]:
            if group_of[place] == g:
                before, after = left[place], right[place]
                lengths[place] = after - place
                right[before], left[after] = after, before
                followers[before] += 1
        followers.pop(-1, None)
        moved = defaultdict(list)
        for place, times in followers.items():
            moved[times, group_of[place]].append(place)
        # Among words that were equal so far, those followed more often rank higher.
        for times, old in sorted(moved, reverse=True):
            new, higher = len(groups), above[old]
            groups.append(moved[times, old])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in groups[new]:
                group_of[place] = new
        g = below[g]
    return lengths


class Extensions:
    """Longest common extensions of places in a sequence, from hashes of power-of-two stretches."""

    def __init__(self, words: np.ndarray):
        self.size, self.levels = len(words), [words]
        while 2 << len(self.levels) - 1 <= len(words):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + mix(last[half:])))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from places a and b (a < b) on."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(b + total + (1 << k) <= self.size)
            x, level = total[fits], self.levels[k]
            total[fits[level[a[fits] + x] == level[b[fits] + x]]] += 1 << k
        return total

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree before places a and b (a < b)."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(a - total - (1 << k) >= 0)
            x, level = total[fits] + (1 << k), self.levels[k]
            total[fits[level[a[fits] - x] == level[b[fits] - x]]] += 1 << k
        return total


def runs_of(words: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows of start, length and period of the runs in a sequence of word hashes."""
    ranks = np.unique(words, return_inverse=True)[1]
    place = np.tile(np.arange(len(words)), 2)
    period = np.array(lyndon_lengths(ranks.tolist()) + lyndon_lengths((-ranks).tolist()))
    short = period * times <= len(words)
    place, period = place[short], period[short]
    same = Extensions(words)
    start = place - same.backward(place, place + period)
    length = place + period + same.forward(place, place + period) - start
    return np.unique(np.stack([start, length, period], 1)[length >= np.maximum(least, times * period)], axis=0)


def stretches(hashes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Parts of a text made up of windows of ``size`` words that occur in it again, as (start, end)."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    at = np.flatnonzero(np.isin(hashes, twice))
    breaks = np.flatnonzero(np.diff(at) > size)
    return list(zip(at[np.r_[0, breaks + 1]].tolist(), (at[np.r_[breaks, len(at) - 1]] + size).tolist()))


def text_runs(words: np.ndarray, least: int, times: int) -> np.ndarray:
    """The runs of a whole text.

    A run of ``least`` words and ``times`` periods consists of windows that occur in it twice, so
    only stretches of windows that recur in the text, and then in the stretch itself, are looked
    at. Most texts have none.
    """
    window = max(1, least - least // times)
    found = [np.empty((0, 3), np.int64)]
    for start, end in stretches(sequence_hashes(words, window), window):
        for a, b in stretches(sequence_hashes(words[start:end], window), window):
            found.append(runs_of(words[start + a:start + b], least, times) + [start + a, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(documents: DataFrame, *, least: int = 24, times: int = 3) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut down to its first period.

    A run has ``least`` words and ``times`` periods or more, its period is its smallest, and no
    neighbouring word extends it. Words are stretches without ASCII white space. Returns doc_id,
    n_words, runs (start, length and period in words, by start and then period) and text, whose
    words are joined by single spaces. A null text counts as empty. Repeated rows and rows without
    an id are treated like all others, and other columns are not read.
    """
    def make():
        hashes = word_hashes()

        def run(batch):
            sizes, runs, texts = [], [], []
            for text in text_bytes(batch.column("text")):
                words = text.split()
                found = text_runs(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), least, times)
                if len(found):
                    inside = np.zeros(len(words) + 1, np.int64)
                    np.add.at(inside, found[:, 0] + found[:, 2], 1)
                    np.add.at(inside, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
                sizes.append(len(inside) - 1 if len(found) else len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                texts.append(b" ".join(words))
            return {"doc_id": batch.column("doc_id"), "n_words": sizes, "runs": runs,
                    "text": pa.array(texts, pa.binary()).cast(pa.string())}
        return run

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make,
                       f"doc_id bigint, n_words bigint, runs {RUNS}, text string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, the first of them where several have as many; null without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(documents).withColumn("best", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
