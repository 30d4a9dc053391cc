"""Accuracy on held-out documents, and the whole pipeline on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F
from salesline.llm import language, toxicity, weak_labels
from salesline.sources.tables import read_table


def test_languages_of_held_out_documents(spark, sf_medium):
    known = read_table(spark, sf_medium, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, sf_medium).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_few_clean_documents_count_as_toxic(spark, sf_medium):
    known = read_table(spark, sf_medium, "labels").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, sf_medium).join(known, "doc_id").cache()
    rate = lambda toxic: found.where(F.col("toxic") == toxic).agg(F.avg("predicted")).first()[0]
    assert rate(0) < 0.03 and rate(1) > 0.6


def test_documents_marked_bad_are_dropped_without_having_seen_the_marks(spark, sf_medium):
    known = read_table(spark, sf_medium, "labels").select("doc_id", "quality")
    found = weak_labels.document_classes(spark, sf_medium).join(known, "doc_id").cache()
    kept = lambda quality: found.where(F.col("quality") == quality).agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert kept(0) < 0.1 and kept(1) > 0.95
