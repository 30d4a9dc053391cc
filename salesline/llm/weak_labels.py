"""A quality classifier without hand-made labels.

Simple rules vote on each document: good, bad or no opinion. Expectation-maximisation estimates
how far each rule can be trusted from how often they agree or stay silent together, over the
counts of all vote patterns in the corpus. The labels that follow train a linear scorer over hashed word features, which
also judges documents on which the rules are silent.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import WordCache, map_batches, text_bytes, word_hashes
from salesline.llm.line_labels import line_features, measure
from salesline.sources.sinks import materialize
from salesline.sources.tables import read_table

GOOD, BAD, SILENT = 1, 0, 2
RULES = ("plain prose", "length", "symbols", "capitals", "repetition", "repeated lines", "sentence ends", "variety")
BUCKETS = 1 << 14
_SHAPE = bytes(ord("a") if 97 <= c <= 122 or c >= 128 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c for c in range(256))


def votes(text: bytes, hashes) -> list[int]:
    """One vote for each of ``RULES``: the first speaks for a document, the others against it.

    Each rule looks at one thing. So plain prose is judged without its length, which has a rule of its own.
    """
    m = measure(text, hashes)
    n = m["n_words"]
    if not n:
        return [SILENT, BAD] + [SILENT] * (len(RULES) - 2)
    lines, _ = line_features(text)
    symbols, again = m["n_symbols"] / n, m["n_repeat_words"] / n
    capitals, ends = lines[:, 5].mean(), lines[:, 10].mean()
    plain = symbols < 0.02 and capitals < 0.1 and again < 0.2 and ends > 0.5
    against = (n < 15, symbols > 0.1, capitals > 0.5, again > 0.4, m["n_dup_lines"] > 0.3 * len(lines),
               ends < 0.3, len(set(text.split())) < 0.2 * min(n, 2000))
    return [GOOD if plain else SILENT, *(BAD if x else SILENT for x in against)]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How often each rule is right when it speaks, and how likely each vote pattern is good.

    For good and for bad documents each rule has its own shares of votes for, against and of
    silence: a rule that is silent where the others see trouble says something too. The first
    guess is the majority of the votes, so "good" keeps its meaning.
    """
    cast = np.stack([patterns == vote for vote in (BAD, GOOD, SILENT)], -1).astype(float)
    p = 0.5 + 0.4 * np.sign((patterns == GOOD).sum(1) - (patterns == BAD).sum(1))
    spoken = np.full((2, patterns.shape[1], 3), 0.1)
    for _ in range(rounds if len(patterns) else 0):
        weight = np.stack([1 - p, p]) * counts
        spoken = np.einsum("cp,pro->cro", weight, cast) + 0.1
        share = np.log(spoken / spoken.sum(-1, keepdims=True))
        chance = np.log(weight.sum(1) + 1)[:, None] + np.einsum("cro,pro->cp", share, cast)
        p = 1 / (1 + np.exp(np.clip(chance[BAD] - chance[GOOD], -30, 30)))
    right = spoken[BAD, :, BAD] + spoken[GOOD, :, GOOD]
    return right / spoken[:, :, :SILENT].sum((0, 2)), p


def _buckets(word: bytes) -> tuple[int, int]:
    """Hashed features of one word: itself, and its shape with runs of one kind cut short."""
    shape = word.translate(_SHAPE)
    short = bytes(c for i, c in enumerate(shape) if i < 1 or c != shape[i - 1])
    return xxhash.xxh3_64_intdigest(word) % BUCKETS, xxhash.xxh3_64_intdigest(b"\0" + short) % BUCKETS


def train(rows: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = 15, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer over (buckets, values, chance of good); the last one is the bias."""
    weights, speed = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, y = rows[i]
            step = (1 / (1 + np.exp(-np.clip(weights[at] @ x, -30, 30))) - y) * x + 1e-5 * weights[at]
            speed[at] += step * step
            weights[at] -= rate * step / np.sqrt(speed[at])
    return weights


def features(text: bytes, known: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """Filled buckets and their share of the text's words, with the bias."""
    words = text.split()
    pairs = np.fromiter((b for w in words for b in known[w]), np.int64, 2 * len(words))
    at, n = np.unique(pairs, return_counts=True)
    return np.append(at, BUCKETS), np.append(np.sqrt(n / max(1, len(words))), 1.0)


def classify(documents: DataFrame, max_training: int = 6000) -> DataFrame:
    """doc_id, score (chance that the text is good) and kept (score >= 0.5).

    Rule accuracies come from all documents; the scorer is trained on about ``max_training`` of
    them, chosen by a hash of the id. A null or empty text is judged by the bias and is not kept.
    Repeated rows count, and are judged, one by one.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def voter():
        hashes = word_hashes()
        return lambda batch: {"doc_id": batch.column("doc_id"), "votes": [votes(t, hashes) for t in text_bytes(batch.column("text"))]}

    voted = materialize(map_batches(documents, voter, "doc_id bigint, votes array<int>"), "votes")
    seen = voted.groupBy("votes").count().collect()  # three to the power of the number of rules at most
    patterns = np.array([r["votes"] for r in seen], np.int64).reshape(-1, len(RULES))
    _, chance = estimate(patterns, np.array([r["count"] for r in seen], float))
    label = {tuple(p): float(c) for p, c in zip(patterns.tolist(), chance)}
    total = sum(r["count"] for r in seen)

    def trainer():
        known, hashes = WordCache(_buckets), word_hashes()

        def run(batch):
            texts = text_bytes(batch.column("text"))
            found = [features(t, known) for t in texts]
            return {"at": [f[0].astype(np.int32).tobytes() for f in found], "x": [f[1].astype(np.float32).tobytes() for f in found],
                    "y": [label.get(tuple(votes(t, hashes)), 0.5) for t in texts]}
        return run

    part = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 30)) < min(1.0, max_training / max(total, 1)) * (1 << 30)
    rows = map_batches(documents.where(part), trainer, "at binary, x binary, y double").collect()
    rows = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32), r["y"]) for r in rows]
    shared = documents.sparkSession.sparkContext.broadcast(train(rows))

    def scorer():
        weights, known = shared.value, WordCache(_buckets)

        def run(batch):
            texts = text_bytes(batch.column("text"))
            found = [features(t, known) for t in texts]
            scores = [float(1 / (1 + np.exp(-np.clip(weights[at] @ x, -30, 30)))) for at, x in found]
            return {"doc_id": batch.column("doc_id"), "score": scores,
                    "kept": [s >= 0.5 and not (t.isspace() or not t) for s, t in zip(scores, texts)]}
        return run

    return map_batches(documents, scorer, "doc_id bigint, score double, kept boolean")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly supervised quality of every document."""
    return classify(read_table(spark, folder, "documents"))
