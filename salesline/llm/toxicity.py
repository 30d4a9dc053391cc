"""Toxicity by nearest labelled examples.

Labelled texts become TF-IDF vectors over the terms that tell the two labels apart. An inverted
index keeps, for each term and block of examples, the highest weight in that block. A text visits
blocks in order of the similarity they could reach at most, and stops when no block can better
the neighbours found so far: the nearest examples are exact. They vote by similarity, each label
weighted back to its share among all labelled texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import WORD_CACHE, WordCache, map_batches, slices
from salesline.sources.sinks import materialize
from salesline.sources.tables import read_table

#: Characters that end a term, besides white space.
_BREAKS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))

SCORE_SCHEMA = "doc_id bigint, score double, predicted int, neighbours array<bigint>, terms array<string>"


#: Lengths of the word beginnings that count as terms, so that one stem serves all its forms.
_STEMS = range(4, 9)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of letters and digits."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BREAKS).split()


def terms_of(word: bytes) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    word = word.decode("utf-8", "replace")
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) >= n)]


@dataclass
class ExampleIndex:
    """A block-max inverted index over labelled examples; its size is bounded by ``fit``."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray          # document of each example
    labels: np.ndarray
    votes: np.ndarray        # what each example's vote weighs
    base: float              # share of label 1 where nothing else is known
    block: int
    block_max: np.ndarray    # terms x blocks
    starts: np.ndarray       # (terms x blocks) + 1, into the postings
    posting: np.ndarray      # example numbers
    weight: np.ndarray
    neighbours: int = 15

    def __post_init__(self):
        self.names = list(self.terms)
        self.known = WordCache(self._known, WORD_CACHE // 2)

    def __getstate__(self):
        return self.__dict__ | {"known": None}

    def __setstate__(self, state):
        self.__dict__ = state | {"known": WordCache(self._known, WORD_CACHE // 2)}

    def _known(self, word: bytes) -> tuple[int, ...]:
        return tuple(self.terms[t] for t in terms_of(word) if t in self.terms)

    @classmethod
    def build(cls, terms, idf, vectors, ids, labels, votes, base, block=64, neighbours=15):
        """``vectors``: for each example a dict of term number to term count."""
        order = sorted(range(len(ids)), key=lambda i: (max(vectors[i], key=lambda t: (idf[t], t), default=-1), ids[i]))
        blocks = max(1, -(-len(order) // block))
        rows = []
        for place, i in enumerate(order):
            w = {t: (1 + np.log(c)) * idf[t] for t, c in vectors[i].items()}
            norm = np.sqrt(sum(x * x for x in w.values())) or 1.0
            rows += [(t, place, x / norm) for t, x in w.items()]
        rows.sort()
        t = np.array([r[0] for r in rows], np.int64)
        place = np.array([r[1] for r in rows], np.int64)
        weight = np.array([r[2] for r in rows], np.float64)
        cell = t * blocks + place // block
        highest = np.zeros(len(terms) * blocks)
        np.maximum.at(highest, cell, weight)
        starts = np.searchsorted(cell, np.arange(len(terms) * blocks + 1))
        take = np.array(order, np.int64)
        return cls(terms, np.asarray(idf, float), np.asarray(ids, np.int64)[take], np.asarray(labels)[take],
                   np.asarray(votes, float)[take], base, block, highest.reshape(len(terms), blocks),
                   starts, place, weight, neighbours)

    def nearest(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines; equal ones in the index's order."""
        t = np.fromiter(counts, np.int64, len(counts))
        q = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[t]
        q /= np.sqrt(q @ q)
        reach = q @ self.block_max[t]
        blocks, k = self.block_max.shape[1], self.neighbours
        found, cosines = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-reach, kind="stable"):
            if reach[b] <= 0 or len(found) == k and reach[b] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(self.block)
            for term, x in zip(t, q):
                i, j = self.starts[term * blocks + b], self.starts[term * blocks + b + 1]
                scores[self.posting[i:j] - b * self.block] += x * self.weight[i:j]
            hit = np.flatnonzero(scores > 0)
            found = np.concatenate([found, hit + b * self.block])
            cosines = np.concatenate([cosines, scores[hit]])
            best = np.lexsort((found, -cosines.round(12)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, text: str | None) -> tuple[float, list[int], list[str]]:
        """Probability of label 1, the documents that count most for it, and the shared terms."""
        counts = Counter(chain.from_iterable(map(self.known.__getitem__, words_of(text))))
        if not counts:
            return self.base, [], []
        near, cosines = self.nearest(counts)
        votes = cosines * self.votes[near]
        # The share without evidence counts as one weak vote, so that a single far neighbour decides little.
        prior = 0.25 * float(np.mean(self.votes[near])) if len(near) else 1.0
        p = (votes @ self.labels[near] + prior * self.base) / (votes.sum() + prior)
        return float(p), self.ids[near[:3]].tolist(), [self.names[t] for t in sorted(counts)[:10]]


def fit(documents: DataFrame, labels: DataFrame, *, label: str = "toxic", max_examples: int = 6000,
        max_terms: int = 2000, least_lift: float = 5.0, least_chi2: float = 25.0) -> ExampleIndex:
    """Build the example index from labelled documents.

    At most about ``max_examples`` examples of each label are used, chosen by a hash of the id.
    Rows without an id or label are left out; where labels of one document disagree, 1 wins.
    Terms must occur ``least_lift`` times as often under one label as under the other and pass a
    chi-square test. Without any labelled text, every score is 0.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not totals:
        return ExampleIndex.build({}, [], [], [], [], [], 0.0)
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 40)) / float(1 << 40)
    rate = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, max_examples / n))])
    chosen = known.where(place < rate[F.col("label")])
    # The chosen ids are bounded by max_examples, so they may be broadcast to the texts.
    # Copies of one text count once, or their chance words would look telling.
    examples = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .groupBy(F.xxhash64("text"), "label").agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("d"))
                .select("d.*", "label"))

    def counter():
        def count(batch):
            out = {"doc_id": [], "label": [], "term": [], "n": []}
            for doc, text, y in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "label"))):
                counts = Counter(t for w in words_of(text) for t in terms_of(w)) or {"": 1}
                out["doc_id"] += [doc] * len(counts)
                out["label"] += [y] * len(counts)
                out["term"] += counts.keys()
                out["n"] += counts.values()
            return out
        return count

    counted = materialize(map_batches(examples, counter, "doc_id bigint, label int, term string, n int"), "toxic-terms")
    seen = {r["label"]: r["n"] for r in counted.groupBy("label").agg(F.countDistinct("doc_id").alias("n")).collect()}
    n1, n0 = seen.get(1, 0), seen.get(0, 0)
    total = sum(totals.values())
    share = totals.get(1, 0) / total
    if not n1 or not n0:
        return ExampleIndex.build({}, [], [], [], [], [], share)
    a, b = F.col("a"), F.col("b")
    high, low = (a + 0.5) / n1, (b + 0.5) / n0
    chi2 = (F.pow(a * (n0 - b) - b * (n1 - a), F.lit(2)) * (n0 + n1)
            / ((a + b) * (n0 + n1 - a - b + 0.5) * float(n0) * float(n1)))
    picked = (counted.where(F.length("term") > 0)
              .groupBy("term").agg(F.sum((F.col("label") == 1).cast("double")).alias("a"),
                                   F.sum((F.col("label") == 0).cast("double")).alias("b"))
              .where((chi2 >= least_chi2) & (F.greatest(high / low, low / high) >= least_lift))
              .orderBy(chi2.desc(), "term").limit(max_terms).collect())
    terms = {r["term"]: i for i, r in enumerate(picked)}
    weight1, weight0 = totals.get(1, 0) / n1, totals.get(0, 0) / n0
    idf = [np.log(total / (r["a"] * weight1 + r["b"] * weight0)) + 1 for r in picked]
    vectors: dict[int, tuple[int, dict[int, int]]] = {}
    number = counted.sparkSession.createDataFrame([(w, i) for w, i in terms.items()], "term string, t int")
    for r in counted.join(F.broadcast(number), "term").select("doc_id", "label", "t", "n").collect():
        vectors.setdefault(r["doc_id"], (r["label"], {}))[1][r["t"]] = r["n"]
    # Examples without a chosen term are near nothing; they give the share for such texts.
    empty1 = (n1 - sum(y == 1 for y, _ in vectors.values())) * weight1
    empty0 = (n0 - sum(y == 0 for y, _ in vectors.values())) * weight0
    base = (empty1 + share) / (empty1 + empty0 + 1)
    ids = sorted(vectors)
    ys = np.array([vectors[i][0] for i in ids], float)
    return ExampleIndex.build(terms, idf, [vectors[i][1] for i in ids], ids, ys,
                              np.where(ys == 1, weight1, weight0), base)


def score(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score every whole text: doc_id, score, predicted, nearest examples and shared terms.

    A null or empty text gets the share of toxic texts among those without telling terms.
    Repeated rows are scored each; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scorer():
        index = shared.value

        def run(batch):
            scored = [index.score(t) for t in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "score": [s[0] for s in scored],
                    "predicted": [int(s[0] >= 0.5) for s in scored],
                    "neighbours": [s[1] for s in scored], "terms": [s[2] for s in scored]}
        return run

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scorer, SCORE_SCHEMA)


def drop_toxic(documents: DataFrame, index: ExampleIndex, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def keep(batches):
        index = shared.value
        for batch in chain.from_iterable(map(slices, batches)):
            yield batch.filter([index.score(t)[0] < threshold for t in batch.column("text").to_pylist()])

    return documents.mapInArrow(keep, documents.schema)


def is_held_out(doc_id):
    """A fifth of all documents, which training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score(documents, fit(documents, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted",
                         "neighbours", "terms")
