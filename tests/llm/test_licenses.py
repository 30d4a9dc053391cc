"""License wording: exact phrases against a plain search, and notices with small changes."""

from __future__ import annotations

import random
import re

import pytest

from salesline.llm.license_texts import NOTICES, PHRASES
from salesline.llm.licenses import document_licenses, license_spans

SCHEMA = "doc_id bigint, text string, words string, template string"


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    pick = random.Random(4)
    pieces = ["under the", "MIT License", "license", "Apache License, Version", "2", "2.0", "cc", "BY-NC", "CC BY-NC", "é", "the", "x\ty"]
    texts = {i: " ".join(pick.choices(pieces, k=pick.randrange(40))) for i in range(300)}
    found = license_spans(spark.createDataFrame([(i, t, "x", "x") for i, t in texts.items()], SCHEMA).repartition(4),
                          [(label, text, 1.0) for label, text in PHRASES]).collect()
    assert len(found) == 300
    for row in found:
        words = words_of(texts[row.doc_id])
        expected = sorted((i, i + len(p), n) for n, (_, text) in enumerate(PHRASES)
                          for p in [words_of(text)] for i in range(len(words)) if words[i:i + len(p)] == p)
        assert row.n_words == len(words) and [(s.start, s.end, s.template) for s in row.spans] == expected


def test_changed_notices_count_and_parts_do_not(spark):
    notice = next(t for label, t in NOTICES if label == "isc").split()
    changed = [*notice[:9], "really", *notice[9:20], *notice[21:]]  # a word put in, another left out
    rows = [(1, " ".join(["before"] * 7 + changed + ["after"])), (2, " ".join(notice[:len(notice) // 2])),
            (3, " ".join(notice + ["between"] * 9 + notice))]
    found = {r.doc_id: r.spans for r in license_spans(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA),
                                                      [(label, text, 0.8) for label, text in NOTICES]).collect()}
    assert [(s.label, s.start, s.end) for s in found[1]] == [("isc", 7, 7 + len(words_of(" ".join(changed))))]
    assert found[2] == [] and [s.label for s in found[3]] == ["isc", "isc"]


def test_odd_texts_and_short_templates(spark):
    long = "word " * 60_000 + "under the MIT License"
    rows = [(1, None), (2, ""), (3, "..."), (4, long), (4, long), (None, "cc by nc"), (5, "½ \U0001f600 日本語")]
    templates = [(label, text, 1.0) for label, text in PHRASES]
    found = license_spans(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA), templates)
    assert sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in found.collect()) == [
        (0, 3, 1), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 60_004, 1), (4, 60_004, 1), (5, 3, 0)]
    assert license_spans(spark.createDataFrame([], SCHEMA), templates).collect() == []
    with pytest.raises(ValueError):
        license_spans(found.select("doc_id"), [("x", "two words", 1.0)])


def test_report_over_the_documents(spark, sf_small):
    found = document_licenses(spark, sf_small).collect()
    assert any(r.n_base for r in found)
    assert all((r.first_word is None) == (r.n_base == 0) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
               for r in found)
