"""Joining documents whose sets of word shingles are alike, by parity sketches.

A set becomes a sketch of words of 64 bits: each shingle's hash is XORed into one of them. One
shingle more or less changes one word of the sketch at most, so the number of words in which two
sketches differ never exceeds the symmetric difference of their sets. Sets with a similarity of
0.8 differ in a quarter of the smaller one's shingles at most. So among the first quarter-and-one
of a sketch's filled words, in an order that all documents share, one is the same in both
(pigeonhole). Documents meet on those words, band by band of similar sizes, and exact set
comparisons decide. Words filled by very common shingles come last in the order, so that a
passage many documents hold brings few of them together. Parities of the same hashes, one bit
each, bound the difference of a pair from below and spare most unlike pairs the exact comparison.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesline.llm.common import map_batches, mix, sequence_hashes, text_bytes, word_hashes
from salesline.llm.components import connected_components
from salesline.session import Scratch
from salesline.sources.sinks import materialize
from salesline.sources.tables import read_table

SHINGLE = 5
#: Bits of a document's parity sketch.
PARITIES = 1024
#: Parts in which sketch words and pairs are shuffled, one after the other, so that a part of them is on disk at a time.
PARTS = 4


def shingle_set(text: bytes, hashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of the whole sequence if it has fewer words."""
    words = text.lower().split()
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if 0 < len(words) < SHINGLE:
        return sequence_hashes(numbers, len(words)) + np.uint64(len(words))
    return np.unique(sequence_hashes(numbers, SHINGLE))


def sketch_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The sketch words by which a set meets all sets with a similarity of 0.8 or more.

    ``common``: sorted hashes of shingles to keep for last.
    """
    n = len(shingles)
    if not n:
        return np.empty(0, np.int64)
    band = n.bit_length() - 1
    out = []
    # A set may meet slightly smaller ones of the band below.
    for b in (band, band - 1) if 4 * n < 5 << band and band else (band,):
        size = max(64, -(-6 * (1 << b) // 10))
        differ = min(n, (2 << b) - 1) // 4  # from the smaller set of any pair in this band
        place = (shingles >> np.uint64(20)) % np.uint64(size)
        order = np.argsort(place, kind="stable")
        place = place[order]
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        filled = np.bitwise_xor.reduceat(shingles[order], starts)
        keys = mix(filled + place[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b)) >> np.uint64(1)
        if len(keys) <= differ:
            # Too few filled words to be sure of a common one: such rare sets all meet each other.
            keys = np.append(keys, np.uint64(b))
        elif len(common):
            at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            last = np.logical_and.reduceat((common[at] == shingles)[order], starts)
            keys = keys[np.lexsort((keys, last))[:differ + 1]]
        else:
            keys = np.partition(keys, differ)[:differ + 1]
        out.append(keys)
    return np.concatenate(out).astype(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``PARITIES`` parts of the hash range holds an odd number of shingles, as 64-bit words.

    A shingle more or less flips one bit, so no more bits differ than shingles do.
    """
    part = ((shingles >> np.uint64(8)) % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


def _arrays(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts).astype(np.int64))


def _sets(documents: DataFrame) -> DataFrame:
    """doc_id and its shingle hashes."""
    def make():
        hashes = word_hashes()
        return lambda batch: {"doc_id": batch.column("doc_id"), "shingles": _arrays(
            [shingle_set(t, hashes).view(np.int64) for t in text_bytes(batch.column("text"))])}
    return map_batches(documents, make, "doc_id bigint, shingles array<bigint>")


def common_shingles(documents: DataFrame, sample: int = 10000, least: int = 4) -> np.ndarray:
    """Hashes of shingles found in ``least`` of about ``sample`` documents, chosen by a hash of the id.

    They only order the work: any set gives the same links. ``sample`` bounds their number.
    """
    n = documents.count()
    if not n:
        return np.empty(0, np.uint64)
    chosen = documents.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < min(1.0, sample / n) * (1 << 30))
    found = (_sets(chosen).select(F.explode("shingles").alias("s")).groupBy("s").count()
             .where(F.col("count") >= least).select("s").toArrow())
    return np.sort(found.column("s").to_numpy().view(np.uint64))


def _in_part(column: str, i: int):
    """Whether a row belongs to part ``i`` of ``PARTS``."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS)) == i


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with whether their exact shingle sets are alike.

    ``near``: b holds at least half of a's shingles; then ``only_a`` and ``only_b`` are what they do not share.
    """
    with Scratch(documents.sparkSession):
        pairs = materialize(pairs, "candidates")
        # Stored, so that Spark knows how few they are before it decides whether to move the texts.
        ends = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ends")
        sets = materialize(_sets(documents.join(ends, "doc_id", "left_semi")), "shingles")
        sides = [sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab"]
        na, nb, both = F.size("a_set"), F.size("b_set"), F.size(F.array_intersect("a_set", "b_set"))
        parts = []
        for i in range(PARTS):
            some = materialize(pairs.where(_in_part("b", i)), "candidates")
            seconds = sides[1].join(some.select("b").distinct(), "b", "left_semi")
            compared = some.join(sides[0], "a").join(seconds, "b").select(
                "*", (both * 100 >= (na + nb - both) * 80).alias("alike"), (both * 2 >= na).alias("near"))
            parts.append(materialize(compared.select(
                "a", "b", "alike", "near", na.alias("na"), F.when(F.col("near"), F.array_except("a_set", "b_set")).alias("only_a"),
                F.when(F.col("near"), F.array_except("b_set", "a_set")).alias("only_b")), "verified", lasting=True))
        return reduce(DataFrame.union, parts)


def _through_changes(tested: DataFrame) -> DataFrame:
    """Pairs (x, y) of documents near one first document that may be alike though x is not like it.

    Take x and y as changes to the first document f: the shingles they add and those they remove.
    If x is like y but not like f, the two share more than ``|y - f| / 2 + |f - y| / 2 + (|f| - |y|) / 18``
    changes. So they share a shingle that y adds or, as that leaves few of those y removes to miss,
    one of the first few of these.
    """
    added, removed = F.size("only_a"), F.size("only_b")
    shared = F.floor((added + removed) / 2 + (removed - added) / 18 + 1e-9) + 1
    few = F.greatest(F.lit(0), removed - shared + 1).cast("int")
    near = tested.where("near")
    # Half the sum of both needs is the number of changes to share; those that y leaves out may be among them.
    need = added + removed - F.col("na") / 9
    x = near.where("not alike").select("b", F.col("a").alias("x"), need.alias("x_need"), F.explode(F.concat("only_a", "only_b")).alias("t"))
    y = near.select("b", F.col("a").alias("y"), (need - 2 * (removed - few)).alias("y_need"),
                    F.explode(F.concat("only_a", F.slice(F.array_sort("only_b"), 1, few))).alias("t"))
    return (x.join(y, ["b", "t"]).where("x <> y").groupBy("b", "x", "y", "x_need", "y_need").agg(F.count("*").alias("n"))
            .where("2 * n >= x_need + y_need - 1e-6").select("x", "y").distinct())


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents that chains of similar shingle sets connect.

    Words are runs of anything but ASCII white space, with A-Z in lower case. One row for each
    row of ``documents``: doc_id, n_shingles, component_id (the smallest doc_id reached). A null
    or wordless text has no shingles and no links; rows that share a doc_id count as one
    document; a null doc_id has no component. Other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(documents.sparkSession):
        return materialize(_grouped(documents), "groups", lasting=True)


def _sketched(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's size, fingerprint and parities; and the sketch words that documents share, with their number."""
    shared = documents.sparkSession.sparkContext.broadcast(common_shingles(documents))

    def make():
        hashes, common, seen = word_hashes(), shared.value, set()

        def run(batch):
            sets = [shingle_set(t, hashes) for t in text_bytes(batch.column("text"))]
            prints = [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s)))) if len(s) else None for s in sets]
            keys = []
            for s, p in zip(sets, prints):
                # A copy of a set that this task has met is linked by its fingerprint alone.
                keys.append(np.empty(0, np.int64) if p in seen else sketch_keys(s, common))
                if p:
                    seen.add(p)
            return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets], "bits": _arrays([parities(s) for s in sets]),
                    "print": [p and b"%016x%016x" % p for p in prints]} | {
                        f"keys{i}": _arrays([k[k % PARTS == i] for k in keys]) for i in range(PARTS)}
        return run

    with Scratch(documents.sparkSession):
        sketched = materialize(map_batches(
            documents, make, "doc_id bigint, n_shingles bigint, print binary, bits array<bigint>, "
            + ", ".join(f"keys{i} array<bigint>" for i in range(PARTS))), "sketches")
        known = sketched.where("doc_id is not null")
        met = [materialize(known.select("doc_id", F.col("n_shingles").cast("int").alias("size"), F.explode(f"keys{i}").alias("key"))
                           .withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"), "met", lasting=True)
               for i in range(PARTS)]
        return materialize(sketched.select("doc_id", "n_shingles", "print", "bits"), "sizes", lasting=True), reduce(DataFrame.union, met)


def _grouped(documents: DataFrame) -> DataFrame:
    """``similar_documents`` of documents with a whole number as doc_id."""
    sketched, met = _sketched(documents)
    sizes = sketched.where("doc_id is not null and print is not null")
    copies = sizes.groupBy("print").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    copies = sizes.join(copies, "print").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    # Of the documents that hold a sketch word, the one that meets others most often stands first:
    # in a family of edited copies that is the text they stem from, which is like nearly all of them.
    busy = met.groupBy("doc_id").agg(F.sum("n").alias("busy"))
    place = F.max(F.struct("busy", (-F.col("doc_id")).alias("id"), "size")).over(Window.partitionBy("key"))
    met = materialize(met.join(busy, "doc_id").withColumn("place", place)
                      .select("key", "doc_id", "size", (-F.col("place.id")).alias("first"), F.col("place.size").alias("first_size")), "met")

    def possible(pairs: DataFrame, by_bits: bool = False) -> DataFrame:
        """Without pairs that are copies, or too different in size or, ``by_bits``, in their parities."""
        for x in "ab":
            pairs = pairs.join(sizes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n{x}"),
                                            F.col("print").alias(f"p{x}"), F.col("bits").alias(f"bits_{x}")), x)
        if by_bits:
            flips = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
            # Sets with a similarity of 0.8 differ in a ninth of their summed sizes at most.
            pairs = pairs.where(F.aggregate(flips, F.lit(0), lambda n, x: n + x) * 9 <= F.col("na") + F.col("nb"))
        return pairs.where("pa <> pb and 5 * na >= 4 * nb and 5 * nb >= 4 * na").select("a", "b").distinct()

    # Each document is compared with the first that holds the same sketch word.
    tested = _verified(possible(met.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()), documents)
    links = copies.union(tested.where("alike").select("a", "b"))
    groups = materialize(connected_components(links), "groups")
    # One that differs from the first, if only in size, may still be like another: it meets those not yet in its group.
    changed = reduce(DataFrame.union, [materialize(_through_changes(tested.where(_in_part("b", i))), "changes") for i in range(PARTS)])
    far = tested.where("not near").select(F.col("a").alias("doc_id"), F.col("b").alias("first"))
    alike_in_size = "5 * size >= 4 * first_size and 5 * first_size >= 4 * size"
    far = met.join(far, ["doc_id", "first"], "left_semi").unionByName(met.where(f"not ({alike_in_size})"))
    rest = (far.select("key", F.col("doc_id").alias("x"), F.col("size").alias("nx"))
            .join(met.where("doc_id <> first").select(F.col("key").alias("held"), F.col("doc_id").alias("y"), F.col("size").alias("ny")),
                  F.expr("key = held and x <> y and 5 * nx >= 4 * ny and 5 * ny >= 4 * nx"))
            .select("x", "y").union(changed).where("x <> y"))
    for end in "xy":
        rest = (rest.join(groups.withColumnRenamed("node", end).withColumnRenamed("component", f"g{end}"), end, "left")
                .withColumn(f"g{end}", F.coalesce(f"g{end}", end)))
    rest = rest.where("gx <> gy").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    more = _verified(possible(rest, by_bits=True), documents).where("alike").select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    out = sketched.select("doc_id", "n_shingles")
    return (out.join(groups, out["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(read_table(spark, folder, "documents"))
