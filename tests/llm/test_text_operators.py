"""The text operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from salesline.llm import (bpe, common, language, line_labels, ngram_join, pseudonyms, templates, toxicity,
                           weak_labels, web_archive)
from salesline.session import checkpoint_root

SCHEMA = "doc_id bigint, text string, lang string, score string, ids string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ver") for b in ("den", "pa", "ro", "stin", "gal", "u", "ming")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def odd_rows() -> list[tuple]:
    """Null and empty texts, white space only, one word, a repeated row, a null id, a very long text."""
    twice = (5, " ".join(prose(5, 80)), "aa", "x", None)
    return [(1, None, "aa", None, "x"), (2, "", None, "x", "x"), (3, " \n\t ", "bb", "x", "x"), (4, "one", "aa", "x", "x"),
            twice, twice, (None, " ".join(prose(6, 90)), "bb", "x", "x"), (7, " ".join(prose(7, 60_000)), "bb", "x", "x"),
            (8, "½ 日本語 \U0001f600 \x00", None, "x", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 1, 0), (5, 0, 1), (7, 0, 1), (None, 1, 1), (8, None, None)],
                                 "doc_id bigint, quality int, toxic int")


def test_tokens_equal_the_tokenizer_library(odd):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_text()
    library, codec, pick = Tokenizer.from_str(definition), bpe.BpeCodec(definition), random.Random(3)
    texts = [r[1] or "" for r in odd_rows()] + ["a<|endoftext|> b", "  x\n \n y ", "aaaaaaaaaaaa", "don't 'LL 's", "a\x1c\x85　b"]
    texts += ["".join(chr(pick.choice([pick.randrange(32, 127), pick.randrange(97, 102), pick.randrange(1, 0x3000)]))
                      for _ in range(pick.randrange(40))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)


def test_idle_workers_keep_no_codec(spark, odd):
    def codecs(_):
        import gc
        return [sum(type(x).__name__ == "BpeCodec" for x in gc.get_objects())]
    bpe.encode(odd, bpe.tokenizer_text()).write.format("noop").mode("overwrite").save()
    assert spark.sparkContext.parallelize(range(8), 8).mapPartitions(codecs).sum() == 0


def test_groups_equal_all_pairs_compared(spark):
    pick, texts = random.Random(1), []
    for base in range(12):
        words = prose(base, pick.choice([3, 8, 40, 150, 400]))
        for _ in range(9):
            copy = list(words)
            for _ in range(pick.randrange(7)):
                at = pick.randrange(len(copy) + 1)
                copy[at:at + pick.randrange(2)] = pick.choices(WORDS, k=pick.randrange(2))
            texts.append(" ".join(copy))
    texts += ["", "  ", None, texts[0]]
    rows = list(enumerate(texts))

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]))[::-1]
            group = [new if g == old else g for g in group]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i, _ in rows}


def test_grouping_keeps_nothing_but_its_result(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    rows = [(i, " ".join(prose(i // 3, 80)) + f" end{i}") for i in range(60)]
    before = set(os.listdir(folder))
    groups = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert len(set(os.listdir(folder)) - before) == 1
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(i, i - i % 3) for i in range(60)}


def test_parities_never_differ_in_more_bits_than_sets_in_shingles():
    draw = np.random.default_rng(3)
    for n, changed in itertools.product((0, 1, 40, 3000), (0, 1, 25, 900)):
        shared, extra = (draw.integers(0, 1 << 63, k, np.uint64) for k in (n, changed))
        a, b = (ngram_join.parities(np.unique(x)) for x in (shared, np.concatenate([shared, extra])))
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= changed


def test_line_counts_by_hand():
    text = b"a b c\na b c\nx #|\n\n\xc3\xa9 a b"
    counts = line_labels.measure(text, common.word_hashes())
    # The windows "a b c", "b c a" and "c a b" do not all repeat: only the first is found twice.
    assert counts == {"n_words": 11, "word_chars": 12, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6}
    assert line_labels.measure(b"a a a a", common.word_hashes())["n_repeat_words"] == 4


def test_viterbi_finds_the_best_of_all_label_sequences():
    pick = np.random.default_rng(2)
    for n in range(1, 8):
        field = line_labels.LineField(pick.normal(size=(line_labels.FEATURES, 2)), pick.normal(size=(2, 2)))
        x = pick.normal(size=(n, line_labels.FEATURES))
        local = x @ field.weights
        total = lambda y: sum(local[i, v] for i, v in enumerate(y)) + sum(field.follow[a, b] for a, b in zip(y, y[1:]))
        assert tuple(field.labels(x)) == max(itertools.product((0, 1), repeat=n), key=total)


def test_languages_of_unseen_words(spark):
    rows = [(i, " ".join(a + b for a, b in zip(random.Random(i).choices(stems, k=60), random.Random(-i).choices(ends, k=60))), lang)
            for i in range(60) for lang, stems, ends in [(("aa", ["kor", "tul", "mav"], ["en", "est", "ung"]), ("bb", ["sil", "por", "nad"], ["ao", "eiro", "inha"]))[i % 2]]]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(documents.where("doc_id < 40"))
    new = spark.createDataFrame([(1, "zulung mavestung"), (2, "vilinha poreiro"), (3, "123 ..")], "doc_id bigint, text string")
    assert [r.lang_pred for r in language.identify(new, model).orderBy("doc_id").collect()] == ["aa", "bb", "und"]


def test_nearest_examples_are_exact():
    pick, n, t = random.Random(4), 500, 30
    vectors = [{pick.randrange(t): pick.randrange(1, 4) for _ in range(pick.randrange(1, 6))} for _ in range(n)]
    idf = [1 + pick.random() for _ in range(t)]
    index = toxicity.ExampleIndex.build({str(i): i for i in range(t)}, idf, vectors, list(range(n)), [i % 2 for i in range(n)], [1.0] * n, 0.5, block=16)

    def unit(v):
        w = np.zeros(t)
        for k, c in v.items():
            w[k] = (1 + np.log(c)) * idf[k]
        return w / np.linalg.norm(w)
    everything = np.array([unit(v) for v in vectors])
    for query in vectors[:60]:
        _, cosines = index.nearest(query)
        assert np.allclose(cosines, np.sort(everything @ unit(query))[::-1][:15])


def test_pseudonyms_keep_format_link_equal_values_and_can_be_undone():
    # Card, telephone and account numbers, addresses and credentials are made up for the test.
    permutation = pseudonyms.Permutation(b"secret")
    text = ("card 4041894974608795, again 4041-8949-7460-8795; +1 (255) 555-8013, 555-8013; 1980-02-29; a.b@mail8.example.com; "
            "password=b7db7aa4a5fc; 10.0.0.1; GB82 WEST 1234 5698 7654 32")
    new, kinds = pseudonyms.replace_personal(text, permutation)
    assert kinds == ["card", "card", "phone", "phone", "date", "mail", "secret", "address", "account"]
    assert pseudonyms.replace_personal(new, permutation, inverse=True)[0] == text
    first, second = new.split(";")[0].removeprefix("card ").split(", again ")
    assert first == second.replace("-", "") != "4041894974608795" and pseudonyms._luhn(first[:-1]) == first[-1]
    stays = "card 4041894974608796, day 1980-02-30, version 300.1.1.1"
    assert pseudonyms.replace_personal(stays, permutation) == (stays, [])
    for size in (1, 2, 7, 100, 731):
        assert sorted(permutation.apply(i, size) for i in range(size)) == list(range(size))


def test_leaks_with_new_numbers_and_names_but_not_with_slots_that_do_not_fit(spark):
    item = "the shop of Anna sells 12 red apples and Anna gives 12 more of them away to every child"
    texts = [item, item.replace("Anna", "Berta").replace("12", "40"), item.replace("12", "40", 1), " ".join(item.split()[:9])]
    documents = spark.createDataFrame([(i, f"so it begins {t} and so it ends") for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id bigint, text string")
    whole = templates.leaks(documents, benchmark, window=18).collect()
    assert {(r.doc_id, r.exact) for r in whole} == {(0, True), (1, False)}


def test_archive_records_refer_to_their_response_and_survive_a_file(spark):
    page = "<html lang=en><head><title>A &amp; B</title></head><body><p>One<br>two</p><script>x()</script><a href='/c'>three</a></body></html>"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id bigint, url string, html string")
    responses = web_archive.responses_of(pages, "2024-01-01T00:00:00Z")
    source = {r.page_id: r.record_id for r in responses.collect()}
    records = web_archive.derive(responses).collect()
    assert len(records) == 4 and all(r.refers_to == source[r.page_id] for r in records)
    text = next(r for r in records if r.page_id == 1 and r.record_type == "conversion")
    assert text.content == "One\ntwo\nthree"
    stored = b"".join(web_archive.to_bytes(r.asDict()) for r in records)
    for r, (fields, block) in zip(records, web_archive.read_records(stored), strict=True):
        assert fields["WARC-Refers-To"] == r.refers_to and fields["WARC-Block-Digest"] == web_archive.digest(block)
        assert block.decode() == r.content


def test_rules_that_agree_with_the_rest_are_trusted(spark):
    pick = np.random.default_rng(5)
    truth = pick.random(4000) < 0.7
    right = np.array([0.95, 0.9, 0.65])
    cast = np.where(pick.random((4000, 3)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    accuracy, chance = weak_labels.estimate(patterns, counts.astype(float))
    assert accuracy[0] > accuracy[2] and accuracy[1] > accuracy[2]
    good = {tuple(p): c >= 0.5 for p, c in zip(patterns.tolist(), chance)}
    assert np.mean([good[tuple(v)] == y for v, y in zip(cast.tolist(), truth)]) > 0.9


def test_a_single_objection_counts_where_good_texts_raise_none():
    silent, good, bad = weak_labels.SILENT, weak_labels.GOOD, weak_labels.BAD
    patterns = np.array([[good, silent, silent, silent], [silent, bad, silent, silent], [silent, silent, bad, bad],
                         [good, silent, silent, bad]])
    accuracy, chance = weak_labels.estimate(patterns, np.array([8000.0, 700.0, 400.0, 20.0]))
    assert (chance >= 0.5).tolist() == [True, False, False, True]
    assert accuracy.min() > 0.9
    assert len(weak_labels.estimate(patterns[:0], np.empty(0))[1]) == 0


def test_short_texts_cut_at_several_lengths_meet_without_their_longest_version(spark):
    rows = []
    for family in range(40):
        words = [f"f{family}w{i}" for i in range(19)]
        rows += [(3 * family + i, " ".join(words[:n])) for i, n in enumerate((19, 14, 13))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - (i % 3 == 2) for i, _ in rows}


def test_exact_copies_of_items_with_few_plain_words_are_leaks(spark):
    items = ["What is the capital of France?", " ".join(f"Anna {i} Berta {i * 7} km" for i in range(4))]
    texts = [f"they asked: {items[0]} and left", f"a list {items[1]} as it was", "What is the capital of Spain?", items[1].replace("7", "8")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.exact) for r in templates.leaks(documents, benchmark).collect()} == {(0, 0, True), (1, 1, True)}


def test_cards_beside_other_digits_are_replaced():
    # The card numbers, expiry dates and security codes are made up for the test.
    permutation = pseudonyms.Permutation(b"secret")
    alone = pseudonyms.replace_personal("4111111111111111", permutation)[0]
    for text in ("4111 1111 1111 1111 12/27", "4111111111111111 123", "no 55 4111-1111-1111-1111", "4111111111111111 4111111111111111 999"):
        new, kinds = pseudonyms.replace_personal(text, permutation)
        assert set(kinds) == {"card"} and alone in new.replace("-", "").replace(" ", ""), text
        assert pseudonyms.replace_personal(new, permutation, inverse=True)[0] == text


def test_a_language_with_few_texts_is_learned_beside_large_ones(spark):
    def word(letters, i):
        return "".join(letters[i // len(letters) ** k % len(letters)] for k in range(5))
    rows = [(i, " ".join(word(letters, (i * 260 + j) * 7) for j in range(260)) + " common", lang)
            for i in range(130) for lang, letters in (("aa", "abcdefghijk"), ("bb", "lmnopqrstuv"))]
    rows += [(999, "wyz zyw yzz common", "zz")]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    scorer = language.Scorer(model)
    assert [scorer.score(t)[0] for t in ("zyw yzz", rows[0][1], rows[1][1], "common " + rows[5][1][:60])] == ["zz", "aa", "bb", "bb"]


def test_small_languages_do_not_win_by_words_they_do_not_know():
    large = [("aa", f"{a}{b}", 1000) for a in WORDS for b in WORDS[:24]]
    names, words, times = zip(*large, ("zz", "wyz", 12), ("zz", "zyw", 8))
    model = language.LanguageModel.build(["aa", "zz"], pa.table(language.part_counts([int(n == "zz") for n in names], words, times)))
    assert language.Scorer(model).score(" ".join(w for _, w, _ in large[:30]))[0] == "aa"


def test_pages_with_an_open_head_keep_their_text():
    head = "<html><head><meta charset=utf-8><title>T</title><script>'<p>no</p>'</script>"
    for rest in ("<body><p>One</p>two</body></html>", "<p>One</p>two", "One<br>two", "</head><body>One<p>two"):
        assert web_archive.page_text(head + rest) == "One\ntwo"


@pytest.mark.parametrize("piece", ["<a x ", "<head ", "<head>", "<head><title>", "<title>", "<html ", "<p ", "<!-- ", "<script ", "</head ", "<a href='"])
def test_pages_of_open_tags_take_little_time(piece):
    # Made up for the test: no real page looks like this.
    for page in (piece * 100_000, "<p>One</p></head>" + piece * 100_000 + ">"):
        start = time.process_time()
        web_archive.page_text(page)
        web_archive.page_metadata(page, "")
        assert time.process_time() - start < 1


def test_pseudonyms_of_long_values_and_common_notations():
    """Invented credentials, mail names and dates."""
    permutation = pseudonyms.Permutation(b"secret")
    for text in ["12/25/1980", "5/4/1980", "25.12.1980", "25/12/1980", "1980-12-25", "+14155552671", "+491701234567", "31/1/2001",
                 "password=" + "aB3" * 33_000, "x" * 100_000 + "@example.com"]:
        new, kinds = pseudonyms.replace_personal(f"on {text} it", permutation)
        assert len(kinds) == 1 and new != f"on {text} it" and len(new) == len(text) + 6, text[:40]
        assert pseudonyms.replace_personal(new, permutation, inverse=True)[0] == f"on {text} it"
    assert pseudonyms.replace_personal("1" + "x" * 100_000, permutation)[1] == []
    for text in ("13/13/1980", "1.2.3", "30/2/1999"):
        assert pseudonyms.replace_personal(text, permutation) == (text, [])


def test_numbers_are_no_language(spark):
    model = language.fit(spark.createDataFrame([(i, " ".join(prose(i, 50)), "aa") for i in range(5)], "doc_id bigint, text string, lang string"))
    scorer = language.Scorer(model)
    assert [scorer.score(t)[0] for t in ("½ ² Ⅷ 12", "", None, "é")] == ["und", "und", "und", "aa"]
