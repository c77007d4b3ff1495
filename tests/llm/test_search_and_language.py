"""Hard negatives and source reports against plain computations, languages by held-out texts.

All texts and vectors are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.llm import hard_negatives, language_id, source_divergence

VECTORS = "vec_id long, embedding array<float>, label int"


def _vectors(count=300, size=20):
    """Clustered vectors with equal scores, and rows that take no part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, size))
    found = centres[draw.integers(0, 6, count)] + 0.4 * draw.normal(size=(count, size))
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    found[50:60] = found[40]
    rows = [(i, [float(x) for x in v], int(i * 7 % 5)) for i, v in enumerate(found)]
    bad = [float("nan"), float("inf"), None]
    return rows + [(1000, None, 1), (1001, rows[0][1], None), (None, rows[0][1], 1), (1100, [], 2),
                   (1002, rows[3][1][:5], 1), (1003, [1e30] * size, 1), (1200, [-3e38] * size, 2),
                   *[(1300 + i, [x] + rows[0][1][1:], 1) for i, x in enumerate(bad)]]


def _plain_negatives(rows, positives, negatives):
    rows = [(i, hard_negatives.whole_components(_list_array([v]), 20)[0].astype(np.int64), y)
            for i, v, y in rows
            if None not in (i, v, y) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in rows:
        if anchor % 20:
            continue
        scored = sorted((-int(vector @ v), i, y) for i, v, y in rows if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, y in scored
                    if y != label and 30 * -best <= 100 * -s <= 90 * -best]
            found += [(anchor, positive, n + 1, i, -best, s)
                      for n, (i, s) in enumerate(fits[:negatives])]
    return sorted(found)


def _list_array(vectors):
    import pyarrow as pa

    return pa.array(vectors, pa.list_(pa.float64()))


def test_hard_negatives_are_those_of_a_full_comparison(spark, monkeypatch):
    rows = _vectors()
    table = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("x")).repartition(5)
    expected = _plain_negatives(rows, 5, 10)
    assert len(expected) > 200
    for anchors_at_once in (8192, 6):  # in one pass and in several
        monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", anchors_at_once)
        found = hard_negatives.mine(table, F.col("vec_id") % 20 == 0)
        assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_an_empty_table_and_of_repeated_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0
    one, near = [1.0, 0.0], [0.5, 0.5]
    rows = [(0, one, 1), (0, one, 1), (1, one, 1), (2, near, 2), (2, near, 2)]
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]


def test_intervals_hold_every_inner_product():
    draw = np.random.default_rng(1)
    for size in (1, 3, 64, 100):
        rows = np.floor(256 * draw.normal(size=(200, size)))
        rows[0] = 0
        none = np.zeros((50, 1), np.int64)
        anchors = hard_negatives.Anchors(none[:, 0], none[:, 0], rows[:50] + 3, none, none, none, none)
        low, high = anchors.intervals(hard_negatives.Codes.of(rows @ anchors.turn))
        exact = hard_negatives.inner_products(rows, anchors.vectors)
        assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 1.4 * np.sqrt((rows ** 2).sum(axis=1).mean() * (rows ** 2).sum(axis=1).mean())


def _plain_report(rows, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[x or "" for x in row] for row in rows]:
        terms = [t.translate(lower) for t in re.findall(source_divergence.TERM, text)]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    found = []
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= least]
        share = {}
        for group in [g for g in counts if g[0] == lang]:
            total = sum(counts[group][t] for t in terms) + 2 * len(terms)
            share[group[1]] = [1 + 10 ** 9 * (counts[group][t] + 2) // total for t in terms]
        usual = share.pop(None)
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, own in share.items():
            pairs = [(-sum(map(apart, own, share[s])), s.encode()) for s in share if s != source]
            more = [(-apart(p, q), t.encode()) for t, p, q in zip(terms, own, usual)
                    if counts[lang, source][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank + 1)
                          for rank, (value, item) in enumerate(items)]
    return sorted(found)


@pytest.mark.parametrize("compared", [1 << 20, 40])
def test_source_report_equals_plain_counts(spark, monkeypatch, compared):
    monkeypatch.setattr(source_divergence, "COMPARED_COUNTS", compared)
    draw = random.Random(2)
    words = ["the", "The,", "the-end", "END", "É", "é", "x1y", "42", "日本", "a b", "rare"]
    rows = [(" ".join(draw.choices(words, draw.choices(range(1, 9), k=11), k=draw.randint(0, 40))),
             draw.choice(["en", "de"]), draw.choice("abcd")) for _ in range(200)]
    rows += [(None, "en", "empty"), ("the end", None, None), ("", "fr", "a"), ("42", "fr", "b"),
             ("the " * 50_000, "en", "a"), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "text string, lang string, source string")
    table = table.withColumn("term", F.lit(1)).withColumn("count", F.lit(None)).repartition(4)
    found = source_divergence.audit_sources(table, least_documents=8, top_terms=3)
    assert sorted(map(tuple, found.collect())) == _plain_report(rows, 8, 3)
    assert source_divergence.audit_sources(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_word_chances_sum_over_all_segmentations(pieces):
    import pyarrow as pa

    vocabulary = language_id.Vocabulary(language_id.read_pieces(pieces))
    chances = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    model = language_id.LanguageModel(["a", "b"], vocabulary, chances, np.ones(2))
    number = {p: i for i, p in enumerate(vocabulary.pieces)}
    words = ["there", "é", "zqx", "under", "a"]
    expected = []
    for word in words:
        text, total = b" " + word.encode(), 0
        for cuts in product([False, True], repeat=len(text) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(text)]
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in number for p in parts):
                total = total + np.prod([chances[number[p]] for p in parts], axis=0)
        expected.append(np.log(total))
    found = model.word_scores(pa.array(words).cast(pa.large_binary()))
    np.testing.assert_allclose(found, expected, rtol=1e-9)


def test_languages_of_new_texts_and_odd_ones(spark, pieces):
    draw = random.Random(4)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "ung", "er"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy", "yy"] * 40)]
    odd = [(200, None, "xx"), (201, "words", None), (202, "", "yy"), (203, "12 !", "xx"), rows[0]]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.train(table, pieces)
    assert model.languages == ["xx", "yy"]
    asked = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 50)]
    asked += [(None, "x" * 300_000 + " schein", "yy"), (500, None, "und"), (501, "", "und"),
              (502, "42 € ☂ _", "und"), (503, "scheinung", "yy"), (503, "scheinung", "yy"),
              (504, "SCHEINUNG. " * 100_000, "yy")]
    probe = spark.createDataFrame(asked, "doc_id long, text string, language string").withColumn(
        "true_language", F.col("language"))
    found = language_id.identify(probe, model).collect()
    wrong = [r for r in found if r["language"] != r["true_language"] and r["doc_id"] is not None]
    assert len(found) == len(asked) and not wrong
    assert all(0 <= r["language_score"] <= 1 for r in found)
    assert {r["language_score"] for r in found if r["language"] == "und"} == {0.0}


def test_nothing_to_learn_languages_from(spark, pieces):
    table = spark.createDataFrame([(1, None, "xx"), (2, "words", None)], "doc_id long, text string, lang string")
    model = language_id.train(table, pieces)
    assert model.languages == []
    found = language_id.identify(table.drop("lang"), model).collect()
    assert {r["language"] for r in found} == {"und"}
    assert language_id.identify(table.limit(0), model).count() == 0
