"""Language identification by words first, then by ever shorter character n-grams.

A word that the training texts know counts with the logarithm of its frequency in each language.
An unknown word is judged by its longest known n-grams. The words of a whole text add up.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import WORD_CACHE, map_batches
from salesline.sources.tables import read_table

_BREAKS = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(256))
LONGEST = 5


def words_of(text: str) -> list[bytes]:
    """Lower-case runs of letters; characters outside ASCII count as letters."""
    return text.lower().encode("utf-8", "replace").translate(_BREAKS).split()


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    word = f" {word} "
    return [word[i:i + n] for i in range(len(word) - n + 1)]


def key_of(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"))


def part_counts(languages: list[int], words: list[str], times: list[int]) -> dict[str, list]:
    """Counts of words and of their n-grams by key, from words counted by language."""
    counts = Counter()
    for lang, word, n in zip(languages, words, times):
        counts[lang, True, word] += n
        for size in range(1, LONGEST + 1):
            for g in grams(word, size):
                counts[lang, False, g] += n
    keys = np.array([key_of(k[2]) for k in counts], np.uint64).view(np.int64)
    return {"lang": [k[0] for k in counts], "is_word": [k[1] for k in counts], "key": keys, "n": list(counts.values())}


class Frequencies:
    """Counts by language of words or n-grams: sorted 64-bit keys beside one row of numbers each."""

    def __init__(self, counts: pa.Table, languages: int):
        keys, at = np.unique(counts.column("key").to_numpy().view(np.uint64), return_inverse=True)
        self.keys, self.rows = keys, np.zeros((len(keys), languages), np.float32)
        np.add.at(self.rows, (at, counts.column("lang").to_numpy()), counts.column("n").to_numpy())

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the texts are known, and the rows of those."""
        wanted = np.array([key_of(t) for t in texts], np.uint64)
        at = np.searchsorted(self.keys, wanted)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == wanted[known]
        return known, self.rows[at[known]]


@dataclass
class LanguageModel:
    """Log frequencies, by language, of known words and n-grams."""

    languages: list[str]
    words: Frequencies | None = None
    grams: Frequencies | None = None

    @classmethod
    def build(cls, languages: list[str], parts: pa.Table) -> "LanguageModel":
        """From a table of part counts, whose languages are places in ``languages``."""
        words = parts.column("is_word")
        model = cls(languages, Frequencies(parts.filter(words), len(languages)), Frequencies(parts.filter(pc.invert(words)), len(languages)))
        totals = model.words.rows.sum(0, dtype=float) + 1.0
        # The same for every language, so that what none of its texts hold does not speak for a small one.
        unseen = 0.1 / totals.max(initial=1.0)
        for table, times in ((model.words, 1.0), (model.grams, 5.0)):
            table.rows = np.log((table.rows / totals.astype(np.float32) + np.float32(unseen)) / np.float32(times))
        return model

    def say(self, words: list[bytes]) -> np.ndarray:
        """What each word says for each language."""
        texts = [w.decode("utf-8", "replace") for w in words]
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        known, rows = self.words.find(texts)
        out[known] = rows
        for i in np.flatnonzero(~known):
            for n in range(LONGEST, 0, -1):
                if len(rows := self.grams.find(grams(texts[i], n))[1]):
                    out[i] = rows.mean(0)
                    break
        return out


class Scorer:
    """Adds up a text's words; keeps what frequent words say in one table."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.zeros((WORD_CACHE + 1, len(model.languages)), np.float32)  # row 0 says nothing

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ties go to the first by name."""
        if not self.model.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        words = words_of(text)
        rows = self.rows
        at = [rows.get(w, 0) for w in words]
        total = np.zeros(len(self.model.languages))
        if 0 in at:
            times = Counter(w for w, i in zip(words, at) if not i)
            said = self.model.say(list(times))
            total += np.array(list(times.values())) @ said
            room = WORD_CACHE - len(rows)
            for w, row in zip(list(times)[:room], said):
                rows[w] = len(rows) + 1
                self.table[rows[w]] = row
        total += self.table[at].sum(0, dtype=float)
        p = np.exp(total - total.max())
        best = int(np.argmax(p))
        return self.model.languages[best], float(p[best] / p.sum())


def fit(documents: DataFrame, max_documents: int = 3000) -> LanguageModel:
    """Learn from documents with a language: about ``max_documents`` of each at most, chosen by a hash.

    All their words and n-grams make up the model, which therefore has a bounded size. Rows without text or language are left out.
    """
    known = documents.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    rate = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_documents / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)

    languages = sorted(sizes)

    def count_words():
        def run(batch):
            counts = Counter()
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                counts.update((lang, w) for w in words_of(text))
            return {"lang": [languages.index(k[0]) for k in counts], "word": [k[1].decode("utf-8", "replace") for k in counts], "n": list(counts.values())}
        return run

    def count_parts():
        return lambda batch: part_counts(*(batch.column(c).to_pylist() for c in ("lang", "word", "n")))

    texts = known.where(place < rate[F.col("lang")]).select("text", "lang")
    words = map_batches(texts, count_words, "lang int, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    parts = (map_batches(words, count_parts, "lang int, is_word boolean, key bigint, n bigint")
                        .groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")))
    # The counts are bounded by the texts chosen above.
    return LanguageModel.build(languages, parts.toArrow())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text; ``und`` and 0 for a text without a letter."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer = Scorer(shared.value)

        def run(batch):
            found = [scorer.score(t) for t in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return run

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make,
                       "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(documents, fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
