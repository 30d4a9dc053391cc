"""License wording in texts, found by diagonal voting.

All runs of three words of every text are joined by hash to the places where the license templates
hold them. Each match votes for its diagonal, the place in the text less the place in the template:
a whole copy puts all its votes on one diagonal, and words put in or left out move the rest to a
neighbouring one. Neighbouring diagonals are therefore merged, and the span under them counts if it
holds enough of the template's words and is not much longer. Everything runs in Spark's own
expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesline.llm.license_texts import NOTICES, PHRASES
from salesline.sources.tables import read_table

#: What separates words in a lower-cased text: all of ASCII but its digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a run that is looked up; no template may be shorter.
GRAM = 3


def template_places(spark: SparkSession, templates: list[tuple[str, str, float]]) -> DataFrame:
    """Every run of words of every template: its hash, its words and where it stands.

    ``templates`` are (label, text, least share of its words). Its size is that of the texts given.
    """
    rows = []
    for number, (label, text, share) in enumerate(templates):
        words = [w for w in re.split(BETWEEN, text.lower()) if w]
        if len(words) < GRAM:
            raise ValueError(f"a template needs {GRAM} words: {text!r}")
        rows += [(number, label, float(share), len(words), i, *words[i:i + GRAM]) for i in range(len(words) - GRAM + 1)]
    names = [f"t{i}" for i in range(GRAM)]
    schema = "template int, label string, share double, size int, at int, " + ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame(rows, schema).select(
        F.xxhash64(*names).alias("gram"), F.array(*names).alias("run"), "template", "label", "share", "size", "at")


def license_spans(documents: DataFrame, templates: list[tuple[str, str, float]], *, drift: float = 0.125, longer: float = 1.25) -> DataFrame:
    """License wording in every whole text: doc_id, n_words and ``spans``, by place.

    A span has template (its number in ``templates``), label, start and end in words, and share, the
    part of the template's words that it holds. Diagonals are merged while they are no further apart
    than ``drift`` of the template's length, and a span may be ``longer`` than the template by that
    factor. Each row has its own result, repeated rows and rows without an id too; a null text
    counts as empty. Other columns are not read.
    """
    places = template_places(documents.sparkSession, templates)
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BETWEEN), "")
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
             .withColumn("row", F.monotonically_increasing_id()))
    document, template = ["row", "doc_id", "n_words"], ["template", "label", "share", "size"]
    run = [F.get("words", F.col("place") + i) for i in range(GRAM)]
    grams = (texts.select("row", "doc_id", F.size("words").alias("n_words"), "words", F.posexplode_outer("words").alias("place", "word"))
             .withColumn("gram", F.xxhash64(*run)))
    # A document's first word is kept without a match too, so that every document has a result.
    same = F.array(*run) == F.col("run")
    votes = (grams.join(F.broadcast(places), "gram", "left")
             .withColumns({c: F.when(same, F.col(c)) for c in (*template, "at")})
             .where(F.col("template").isNotNull() | (F.coalesce("place", F.lit(0)) == 0)))
    diagonals = (votes.groupBy(*document, *template, (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.min("place").alias("start"), F.max("place").alias("end"), F.collect_list("at").alias("found")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("size") * drift
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("part", F.sum("apart").over(along))
              .groupBy(*document, *template, "part")
              .agg(F.min("start").alias("start"), (F.max("end") + GRAM).alias("end"),
                   _words_covered(F.flatten(F.collect_list("found"))).alias("covered")))
    held = F.col("covered") / F.col("size")
    verified = (held >= F.col("share")) & (F.col("end") - F.col("start") <= F.col("size") * longer)
    span = F.struct("start", "end", "template", "label", held.alias("share"))
    return (merged.groupBy(*document).agg(F.array_sort(F.collect_list(F.when(verified, span))).alias("spans"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "spans"))


def _words_covered(runs: Column) -> Column:
    """How many template words stand in the runs that start at the given places."""
    return F.size(F.array_distinct(F.flatten(F.transform(runs, lambda at: F.sequence(at, at + (GRAM - 1))))))


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes, and the places of the short phrases among them."""
    templates = [(label, text, 1.0) for label, text in PHRASES] + [(label, text, 0.8) for label, text in NOTICES]
    found = license_spans(read_table(spark, folder, "documents"), templates)
    base = F.filter("spans", lambda s: s["template"] < len(PHRASES))
    starts = F.transform("base", lambda s: s["start"].cast("long"))
    return (found.withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    _labels(F.col("base")).alias("base_labels"), _labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"), "spans"))
