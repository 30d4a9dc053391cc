"""Quality rules by line labels: a linear-chain conditional random field marks content lines.

Each line is described by a few features; the field weighs them, and how labels follow each
other, to find the most likely sequence of content and boilerplate lines (Viterbi). A document
stays if most of its words stand in content lines and it passes two base rules. The field is
trained on lines that inherit the quality label of their document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import map_batches, sequence_hashes, text_bytes, word_hashes
from salesline.sources.tables import read_table

_SYMBOLS, _CAPITALS, _DIGITS = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789"
_SMALL = bytes(range(97, 123)) + bytes(range(128, 192))  # non-ASCII letters count by their second byte
FEATURES = 12


def measure(text: bytes, hashes) -> dict[str, int]:
    """Counts of a whole text; words are runs of anything but ASCII white space."""
    words = text.split()
    white = len(text) - sum(map(len, words))
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    windows, repeated = sequence_hashes(numbers, 3), 0
    if len(windows) > 1:
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            again = np.zeros(len(words), bool)
            for shift in range(3):
                again[order[1:][same] + shift] = True
                again[order[:-1][same] + shift] = True
            repeated = int(again.sum())
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return {"n_words": len(words), "word_chars": len(text.decode("utf-8", "replace")) - white,
            "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated}


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of features, and the number of words, for each line that has a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, k = len(line), len(words)
        symbols = (n - len(line.translate(None, _SYMBOLS))) / k
        capitals = n - len(line.translate(None, _CAPITALS))
        small = n - len(line.translate(None, _SMALL))
        rows.append((1.0, k < 5, k > 20, symbols > 0.1, symbols > 0.5, capitals > small, capitals > k,
                     n - len(line.translate(None, _DIGITS)) > n / 5, line in seen, len(set(words)) < 0.6 * k,
                     words[-1][-1:] in b".!?:;\"", n / k > 15))
        sizes.append(k)
        seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES), np.array(sizes, np.int64)


@dataclass
class LineField:
    """Weights of the field: features by label, and how well each label follows the other."""

    weights: np.ndarray  # FEATURES x 2; label 1 is content
    follow: np.ndarray   # 2 x 2

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines; content wins ties."""
        if not len(features):
            return np.empty(0, np.int64)
        (f00, f01), (f10, f11) = self.follow.tolist()
        scores = (features @ self.weights).tolist()
        bad, good = scores[0]
        back = []
        for b, g in scores[1:]:
            from_bad, from_good = bad + f00 > good + f10, bad + f01 > good + f11
            back.append((not from_bad, not from_good))
            bad, good = b + (bad + f00 if from_bad else good + f10), g + (bad + f01 if from_good else good + f11)
        out = [int(good >= bad)]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return np.array(out[::-1])


def train(sequences: list[tuple[np.ndarray, int]], rounds: int = 120, rate: float = 0.3, decay: float = 1e-3) -> LineField:
    """Fit the field by its likelihood over (features, label of all lines), with forward-backward sums."""
    field = LineField(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    sequences = sorted((s for s in sequences if len(s[0])), key=lambda s: -len(s[0]))
    if len({y for _, y in sequences}) < 2:
        return field  # nothing to tell apart: every line is content
    lengths = np.array([len(x) for x, _ in sequences])
    y = np.array([y for _, y in sequences])
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())  # both labels weigh the same
    steps = [np.flatnonzero(lengths > t) for t in range(lengths[0])]
    x = [np.stack([sequences[i][0][t] for i in alive]) for t, alive in enumerate(steps)]
    total = float((share * lengths).sum())
    moved = [np.zeros((FEATURES, 2)), np.zeros((2, 2))]
    normal = lambda v: v / v.sum(1, keepdims=True)
    for _ in range(rounds):
        jump = np.exp(field.follow)
        local = [np.exp(np.clip(f @ field.weights, -30, 30)) for f in x]
        ahead = [normal(local[0])]
        for t in range(1, len(x)):
            ahead.append(normal(ahead[-1][:len(x[t])] @ jump * local[t]))
        behind = np.ones((len(y), 2))
        slope, turn = np.zeros((FEATURES, 2)), np.zeros((2, 2))
        for t in reversed(range(len(x))):
            n = len(x[t])
            w = share[:n, None]
            slope += x[t].T @ ((np.eye(2)[y[:n]] - normal(ahead[t] * behind[:n])) * w)
            if t:
                right = local[t] * behind[:n]
                both = ahead[t - 1][:n, :, None] * jump * right[:, None, :]
                both /= both.sum((1, 2), keepdims=True)
                turn += (np.eye(2)[y[:n]][:, :, None] * np.eye(2)[y[:n]][:, None, :] * w[:, :, None] - both * w[:, :, None]).sum(0)
                behind[:n] = normal(right @ jump.T)
        for i, (value, step) in enumerate(((field.weights, slope), (field.follow, turn))):
            step = step / total - decay * value
            moved[i] = 0.9 * moved[i] + step
            value += rate * moved[i]
    return field


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 4000) -> LineField:
    """Train on about ``max_documents`` labelled documents at most, chosen by a hash of the id."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    n = known.count()
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < min(1.0, max_documents / max(n, 1)) * (1 << 30)
    chosen = documents.select("doc_id", "text").join(F.broadcast(known.where(part)), "doc_id")

    def make():
        return lambda batch: {"quality": batch.column("quality"), "features": [
            line_features(t)[0].astype(np.uint8).tobytes() for t in text_bytes(batch.column("text"))]}

    rows = map_batches(chosen, make, "quality int, features binary").collect()
    return train([(np.frombuffer(r["features"], np.uint8).reshape(-1, FEATURES).astype(float), int(r["quality"] > 0)) for r in rows])


def judge(documents: DataFrame, field: LineField, least_content: float = 0.5) -> DataFrame:
    """Counts, base rules and verdict of every whole text; a null or empty one fails the base rules.

    ``content_share``: words in content lines by all words, 0 without words. Repeated rows are
    judged each; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def make():
        field, hashes = shared.value, word_hashes()

        def run(batch):
            texts = text_bytes(batch.column("text"))
            rows = [measure(t, hashes) for t in texts]
            out = {k: [r[k] for r in rows] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
            shares = []
            for t in texts:
                features, sizes = line_features(t)
                shares.append(float(sizes @ field.labels(features)) / max(1, int(sizes.sum())))
            return out | {"doc_id": batch.column("doc_id"), "content_share": shares}
        return run

    counted = map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make,
                          "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                          "n_repeat_words bigint, content_share double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("content_share") >= least_content))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "content_share"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = read_table(spark, folder, "documents")
    return judge(documents, fit(documents, read_table(spark, folder, "labels")))
