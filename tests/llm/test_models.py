"""Trained operators by held-out accuracy, and page extraction by worked pages.

All texts and pages are made up for the tests.
"""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.llm import extraction, language_model, quality, toxicity

SCHEMA = "doc_id long, text string"


def _corpus(count, groups=True):
    """Texts and whether they are toxic; toxic ones mostly mention one group."""
    draw = random.Random(5)
    rows = []
    for i in range(count):
        toxic = i % 4 == 0
        words = draw.choices(["river", "house", "walks", "green", "slowly", "table", "music"], k=30)
        if toxic:
            words[draw.randrange(30)] = draw.choice(["vilefool", "vilething", "vileness"])
        if groups and draw.random() < (0.9 if toxic else 0.05):
            words[draw.randrange(30)] = "immigrants"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_does_not_depend_on_groups(spark):
    rows = _corpus(600)
    table = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    documents, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    probe = spark.createDataFrame([(1, "green river"), (2, "green river immigrants"), (3, "vilehouse table"),
                                   (4, None), (5, ""), (None, "river")], SCHEMA)
    scores = {}
    for penalty in (0.0, 20.0):
        model = toxicity.train(documents, labels.filter("doc_id < 400"), twin_penalty=penalty)
        found = toxicity.score(probe.withColumn("toxicity", F.lit("old")), model).collect()
        scores[penalty] = {r.doc_id: r.toxicity for r in found}
    held_out = toxicity.score(documents.filter("doc_id >= 400"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in held_out]) > 0.97
    lift = {p: s[2] - s[1] for p, s in scores.items()}
    assert lift[20.0] < lift[0.0] / 3
    assert scores[20.0][3] > 0.5  # an unseen word with a known beginning
    assert scores[20.0][4] == scores[20.0][5]
    none = toxicity.train(documents, labels.limit(0))
    assert {r.toxicity for r in toxicity.score(probe, none).collect()} == {0.5}
    assert toxicity.score(probe.limit(0), model).count() == 0


def test_swapped_groups_keep_the_rest():
    assert toxicity.swap_groups("Women and men, womens") == "men and women, womens"


def test_quality_leans_on_the_site_where_texts_are_unclear(spark):
    draw = random.Random(2)
    rows = []
    for i in range(800):
        good = draw.random() < (0.9 if i % 2 else 0.3)
        text = " ".join(draw.choices("abcdefgh", k=40) if good else ["| 7"] * draw.randint(15, 25))
        rows.append((i, text, f"host{i % 2}", int(good)))
    rows += [(900, None, None, 1), (901, "", "rare", 1), (None, "x", "rare", 0)]
    table = spark.createDataFrame(rows, SCHEMA + ", source string, quality int")
    model = quality.train(table, table.filter("doc_id < 400").select("doc_id", "quality"))
    found = quality.score(table, model, F.col("source"), F.lit(None)).collect()
    truth = {r[0]: r[3] for r in rows}
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in found if r.doc_id and 400 <= r.doc_id < 900]
    assert len(found) == len(rows) and np.mean(right) > 0.98
    rate = {r.host: r.site_rate for r in found}
    assert rate["host0"] < rate["host1"]
    assert rate["host0"] < rate["rare"]  # two documents hardly move a site from the corpus
    assert quality.score(table.limit(0), model, F.col("source"), F.lit("")).count() == 0


@pytest.fixture(scope="module")
def sentences(spark):
    """Two made-up languages of the same size, each in texts of its own."""
    draw = random.Random(1)
    words = [[a + b + c for a in x for b in "aeiou" for c in "nst"] for x in ("bdg", "vwz")]
    texts = [" ".join(draw.choices(words[i % 2], k=40)) for i in range(400)]
    return spark.createDataFrame(list(enumerate(texts)) + [(400, None), (401, "Never seen"), (None, "")], SCHEMA)


def test_language_model_beats_word_frequencies(sentences):
    training = sentences.filter("doc_id < 300")
    found = language_model.score(sentences, training).collect()
    assert len(found) == 403
    held_out = [r for r in found if r.doc_id and 300 <= r.doc_id < 400]
    assert np.mean([r.score > r.base_score for r in held_out]) > 0.9
    by_id = {r.doc_id: r for r in found}
    tokens, kinds = 300 * 41, 91
    assert by_id[400].n_tokens == by_id[400].n_known == 1 and by_id[400].train_tokens == tokens
    assert by_id[400].base_score == pytest.approx(np.log10(301 / (tokens + kinds + 1)))
    assert (by_id[401].n_tokens, by_id[401].n_known) == (3, 1)
    assert language_model.score(sentences.limit(0), training).count() == 0
    assert language_model.score(sentences, sentences.limit(0)).filter("train_tokens = 0").count() == 403


def test_first_examples_come_from_the_whole_table(spark):
    rows = [(i, "early words" if i < 900 else "late ones here") for i in range(1000)]
    documents = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    lexicon = language_model.Lexicon.of(language_model.count_words(documents))
    examples, counts = language_model.first_examples(documents, lexicon, count=200)
    words = lexicon.words.take(examples % language_model.CLASSES).to_pylist()
    assert sorted(words) == ["", "", "early", "here", "late", "ones", "words"]
    number = dict(zip(words, counts.tolist()))
    assert 100 < number["early"] + number["late"] < 300 and number["late"] < number["early"]
    assert len(language_model.first_examples(documents, lexicon, limit=3)[0]) == 3


def test_class_probabilities_sum_to_one():
    draw = np.random.default_rng(0)
    model = language_model.LogBilinear.start(draw.integers(0, 99, language_model.CLASSES).astype(float))
    every = np.arange(language_model.CLASSES)
    same = np.full_like(every, 7)
    assert np.exp(model.log_probabilities(every, same, same + 5)).sum() == pytest.approx(1, abs=1e-4)


PAGE = """<html><head><title>T</title></head><body><header>Site, with slogan</header>
<div id="cookie-notice">We use cookies, many of them, on this site, to make it better.</div>
<ul class="menu"><li><a href=1>One</a><li><a href=2>Two</a></ul><div class=content><h1>Big &amp; title</h1>
<p>First, with commas, and <b>bold</b> text that is long enough.<p>Second&nbsp;one 1 &lt; 2, a < b.<br>more
<ul><li>item</ul><div class="ad">Buy now, cheap, good, best offers, hurry.</div></div><script>"<p>x</p>"</script>
<div class="comments"><p>Great, great, great article, thanks, for, all.</p></div><aside>Other</aside>
<form>name <input> <button>Send</button></form><footer>&copy; x</footer></body></html>"""


def test_pages_give_the_article_alone(spark):
    pages = spark.createDataFrame(
        [(1, PAGE), (2, None), (3, ""), (4, "no tags"), (5, "<script>x<p>"), (6, "<p>a</p>\n<p>b &amp c"),
         (7, "<div>" * 2000 + "deep")], "page_id int, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert found == {
        1: "Big & title\n\nFirst, with commas, and bold text that is long enough.\n\n"
           "Second one 1 < 2, a < b. more\n\nitem",
        2: "", 3: "", 4: "no tags", 5: "", 6: "a\n\nb & c", 7: "deep"}
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_every_part_of_an_article_is_kept():
    long = "<p>" + "A long section, with many words, and commas, too. " * 20 + "</p>"
    links = "".join(f"<a href={i}>Source number {i}</a> " for i in range(5))
    parts = [f"<div><h2>One</h2>{long * 3}</div>", "<ul><li>an item</ul>", "<table><tr><td>a cell</table>",
             "<figure><figcaption>a caption</figcaption></figure>", "<div><p>In short: yes.</p></div>",
             f"<p>See {links}</p>", f"<div><p>{links}</p></div>"]
    other = "<div class=comments><p>Nice, very nice, thanks.</p></div><nav>Menu</nav><div class=ad>Buy</div>"
    menu = "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul>"
    texts = ["an item", "a cell", "a caption", "In short: yes.", "See Source number 0"]
    for page in (f"<body>{menu}<div>{''.join(parts)}{other}</div></body>",
                 f"<body>{menu}{''.join(parts)}{other}</body>",
                 f"<body>{menu}<div>{parts[0]}</div><section>{''.join(parts[1:])}</section>{other}</body>",
                 f"<body>{menu}<article>{''.join(parts)}{other}</article></body>",
                 f"<body>{menu}<p>Slogan of the site<main>{''.join(parts)}{other}</main></body>"):
        found = extraction.main_text(page)
        assert found.startswith("One\n\nA long") and found.endswith("4\n\nSource number 0 Source number 1 "
                                                                    "Source number 2 Source number 3 Source number 4")
        assert all(t in found for t in texts)
        assert not any(t in found for t in ("Nice", "Menu", "Buy", "Home", "Slogan"))
    assert extraction.main_text("<p><a href=1>One</a></p><p><a href=2>Two</a></p>") == "One\n\nTwo"


ARTICLE = "<article><h1>Title</h1><p>One, two, three and then some more of the text.</p></article>"
ARTICLE_TEXT = "Title\n\nOne, two, three and then some more of the text."


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar">{ARTICLE}<div class="sidebar"><p>Other</p></div></div>',
    f'<div id="page" class="no-sidebar">{ARTICLE}</div>',
    f'<div class="widget">{ARTICLE}</div>',
    f'<div>{ARTICLE}<div class="sidebar"><article><p>Teaser</p></article></div></div>'])
def test_wrappers_named_after_other_parts_keep_the_article(page):
    assert extraction.main_text(page) == ARTICLE_TEXT


def test_what_stands_beside_an_article():
    page = (f"<div>{ARTICLE}<article><p>Short.</p></article><ul><li>item</li></ul>"
            "<ul><li><a href=1>menu</a></li></ul><div><p>More.</p></div>"
            "<p>Sign up today!</p><div>Sign up</div></div>")
    assert extraction.main_text(page) == ARTICLE_TEXT + "\n\nShort.\n\nitem\n\nMore."


def test_deep_nesting_takes_time_in_proportion():
    def seconds(count):
        start = time.process_time()
        assert extraction.main_text("<b><div>x" * count).count("x") == count
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.05)  # 16 times if it grew with the square
