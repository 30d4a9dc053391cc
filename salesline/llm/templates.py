"""Benchmark decontamination by question templates.

Words become template tokens: numbers, names and units are replaced by typed placeholders, other
words lose case and punctuation. A document that repeats a window of template tokens of a
benchmark item is a candidate; it counts as a leak if the slots behind the placeholders fit
together, each value of the item standing for one value of the document and the other way round.
So questions with new numbers or names are found as well as plain copies.
"""

from __future__ import annotations

import re
import string

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import WordCache, map_batches, sequence_hashes, text_bytes
from salesline.sources.sinks import materialize
from salesline.sources.tables import read_table

#: Words that name a measure; what follows a number in a question and may be exchanged with it.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    mg g kg lb lbs oz gram grams pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons
    s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    $ € £ dollar dollars euro euros cent cents % percent degrees""".split())

_EDGE = string.punctuation.replace("$", "").replace("%", "").encode()
_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,/:]*%?")
_SLOTS = {"<number>": 1, "<name>": 2, "<unit>": 3}
#: Bits of the filter that keeps most windows of no benchmark item from leaving a task.
FILTER_BITS = 1 << 25


def template_token(word: bytes) -> str:
    """The placeholder or plain form of one word; empty for a word of punctuation alone."""
    plain = word.strip(_EDGE).decode("utf-8", "replace")
    if not plain:
        return ""
    if _NUMBER.fullmatch(plain):
        return "<number>"
    if plain.lower() in UNITS:
        return "<unit>"
    if plain[0].isupper() and plain[1:].islower():
        return "<name>"
    return plain.lower()


def _token(word: bytes) -> tuple[int, int, int]:
    """Hash of a word's template token, the kind of its slot (0: none, 4: no token), and a hash that tells slot words apart."""
    token = template_token(word)
    template, slot = xxhash.xxh3_64_intdigest(token.encode()), _SLOTS.get(token, 0) if token else 4
    return template, slot, xxhash.xxh3_64_intdigest(b"=" + word.strip(_EDGE)) if 0 < slot < 4 else template


def _windows(text: bytes, tokens: WordCache, size: int, literals: int, short: bool):
    """Hash and start of each window, and the words that count.

    A window with fewer than ``literals`` plain words is hashed with the words in its slots, so it meets exact copies only.
    ``short``: a text of fewer words than a window gives one window of all its words.
    """
    words = text.split()
    found = np.array([tokens[w] for w in words] or np.empty((0, 3)), np.uint64)
    used = np.flatnonzero(found[:, 1] < 4)
    found = found[used]
    if short:
        size = min(size, len(found))
        literals = min(literals, size)
    if not size or len(found) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), words, used
    plain = np.concatenate([[0], np.cumsum(found[:, 1] == 0)])
    hashes = sequence_hashes(found[:, 0], size)
    if (few := plain[size:] - plain[:-size] < literals).any():
        hashes = np.where(few, sequence_hashes(found[:, 2], size), hashes)
    return hashes, np.arange(len(hashes)), words, used


def _template_windows(texts: DataFrame, size: int, literals: int, short: bool, wanted=None) -> DataFrame:
    """id, window hash, its place, and the words in its slots; ``wanted``: a filter of hashes by length."""
    def make():
        tokens = WordCache(_token)
        filters = None if wanted is None else wanted.value

        def run(batch):
            out = {"id": [], "window": [], "size": [], "at": [], "slots": []}
            for key, text in zip(batch.column("id").to_pylist(), text_bytes(batch.column("text"))):
                for n, bits in (filters or {size: None}).items():
                    hashes, at, words, used = _windows(text, tokens, n, min(literals, n), short)
                    if bits is not None:
                        place = hashes % np.uint64(FILTER_BITS)
                        hit = (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        hashes, at = hashes[hit], at[hit]
                    n = min(n, len(used))
                    for h, i in zip(hashes.view(np.int64).tolist(), at.tolist()):
                        slots = [words[j] for j in used[i:i + n]]
                        out["id"].append(key)
                        out["window"].append(h)
                        out["size"].append(n)
                        out["at"].append(i)
                        out["slots"].append([w.strip(_EDGE).decode("utf-8", "replace") for w in slots if tokens[w][1]])
            return out
        return run
    return map_batches(texts, make, "id bigint, window bigint, size int, at int, slots array<string>")


def _filters(windows: DataFrame) -> dict[int, np.ndarray]:
    """For each window length a bitmap of its hashes, of fixed size however many there are."""
    place = F.pmod(F.col("window"), F.lit(FILTER_BITS))  # the sizes are powers of two, so the sign drops out
    rows = (windows.select("size", F.bitmap_bucket_number(place + 1).alias("part"), F.bitmap_bit_position(place + 1).alias("bit"))
            .groupBy("size", "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out: dict[int, np.ndarray] = {}
    for r in rows:
        whole = out.setdefault(r["size"], np.zeros(FILTER_BITS // 8, np.uint8))
        start = (r["part"] - 1) * len(r["bits"])
        whole[start:start + len(r["bits"])] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return out


def leaks(documents: DataFrame, benchmark: DataFrame, *, window: int = 13, literals: int = 7) -> DataFrame:
    """Documents that hold ``window`` template tokens in a row of a benchmark item, with fitting slots.

    Items of fewer tokens must stand there whole. Returns doc_id, item_id, n_windows and ``exact``
    (every slot holds the item's own word), one row for each pair. Windows with fewer than
    ``literals`` plain words say too little with other words in their slots: only exact copies of them count. Null or empty texts, on either side,
    match nothing; repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null")
    asked = materialize(_template_windows(items, window, literals, True), "benchmark-windows")
    wanted = documents.sparkSession.sparkContext.broadcast(_filters(asked))
    if not wanted.value:
        return asked.selectExpr("id as doc_id", "id as item_id", "window as n_windows", "true as exact").where("false")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    held = _template_windows(texts, window, literals, False, wanted).withColumnRenamed("id", "doc_id").withColumnRenamed("slots", "found")
    both = held.join(asked.select(F.col("id").alias("item_id"), "window", "size", "slots").distinct(), ["window", "size"])
    kinds = lambda *c: F.size(F.array_distinct(F.arrays_zip(*c)))
    fits = (kinds("found", "slots") == kinds("slots")) & (kinds("found", "slots") == kinds("found"))
    return (both.where(fits).groupBy("doc_id", "item_id")
            .agg(F.countDistinct("window").alias("n_windows"), F.min(F.col("found") == F.col("slots")).alias("exact")))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document gives away."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
