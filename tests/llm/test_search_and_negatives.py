"""Ranked search and hard negatives against brute force, and page texts of invented pages."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives, html_text, ranked_search
from panelcast.llm.textbuffers import hash_words
from tests.llm.samples import documents, odd_documents, prose

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def ranked(rows, items, top):
    """Every document scored by the definition, in plain Python."""
    counts = [(i, Counter(terms(t))) for i, t in rows]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    pooled = {}
    for item, text in items:
        pooled.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in pooled.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) for t in own}
        scores = []
        for doc, c in counts:
            norm = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in own if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, k + 1, None if none else doc, -score) for k, (score, none, doc) in enumerate(sorted(scores)[:top])]
    return out


@pytest.mark.parametrize("top", [3, 50])
def test_search_matches_brute_force(spark, top):
    rows = odd_documents() + [(100 + k, prose(k, 15 + 40 * (k % 9))) for k in range(400)]
    items = [(1, prose(3, 30)), (2, None), (3, "..."), (4, "one TWO naïve 東京"), (4, "ka ka"), (None, prose(8, 12)), (5, "unheardof")]
    found = ranked_search.search(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(ranked(rows, items, top), key=repr)


def test_search_in_blocks_of_items_and_over_nothing(spark):
    rows, items = [(k, prose(k, 40)) for k in range(60)], [(k, prose(k, 10)) for k in range(12)]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(documents(spark, rows), table, 5, block_terms=50)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(rows, items, 5))
    assert ranked_search.search(documents(spark, []), table).count() == 0
    assert ranked_search.search(documents(spark, rows), table.limit(0)).count() == 0


def test_regular_words_have_hashes_of_their_own():
    """The two words mirror each other in a pattern that plain sums modulo a power of two can't tell apart."""
    a, b = b"a", b"b"
    for _ in range(11):
        a, b = a + b, b + a
    data = np.frombuffer(a + b + a, dtype=np.uint8)
    first, second, third = hash_words(data, np.arange(3) * len(a), np.arange(1, 4) * len(a))
    assert first == third != second


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 90), (33, 129, 65), (5, 0, 7)])
def test_strassen_gives_exact_products(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-(2**25), 2**25, (m, k)), rng.integers(-(2**25), 2**25, (k, n))
    assert (hard_negatives.strassen(a, b, leaf=8) == a @ b).all()


def expected_negatives(rows, every):
    best = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and None not in vector and np.isfinite(vector).all():
            best[i] = min(best.get(i, (label, vector)), (label, vector))
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in best.items()}
    out = []
    for i in (i for i in vectors if i % every == 0):
        label, own = vectors[i]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), j, other) for j, (other, v) in vectors.items() if j != i)
        for positive, j, _ in [x for x in scores if x[2] == label][:5]:
            window = [x for x in scores if x[2] != label and 50 * -positive <= 100 * -x[0] <= 95 * -positive][:3]
            out += [(i, j, k + 1, x[1], -positive, -x[0]) for k, x in enumerate(window)]
    return out


def test_hard_negatives_match_brute_force(spark):
    pick = random.Random(5)
    rows = [(k, pick.choice((1, 1, 2, 3)), [pick.gauss(0.3, 0.5) for _ in range(9)]) for k in range(300)]
    rows += [(400 + k, 1 + k % 2, rows[0][2]) for k in range(40)]  # many ties
    rows += [(500, None, rows[1][2]), (510, 1, None), (520, 1, [math.nan] * 9), (530, 1, [None] * 9), (None, 1, rows[1][2]), (540, 2, []), (550, 3, [1.0, 2.0]), (560, 1, [0.0] * 9), rows[10], (10, 0, rows[3][2])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<double>, tile int, rank int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, tile_rows=100, anchor_rows=20)
    expected = expected_negatives(rows, 10)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


ARTICLE = "<h1>A title</h1><p>The first paragraph of this invented page, long enough to be an article.<p>Short.</p><p>Another &amp; <b>last</b>\n paragraph with <a href='x'>a link</a>&nbsp;and<br>a break, long enough as well.</p>"
TEXT = "A title\nThe first paragraph of this invented page, long enough to be an article.\nShort.\nAnother & last paragraph with a link and a break, long enough as well."
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News of the day</a><li><a href='/c'>Contact</a></ul>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><script>var x = '</p>';</script></head><body><nav>{MENU}</nav><article>{ARTICLE}</article><footer>(c) all rights are reserved by the owners of this page</footer>",
    f"<body class='has-sidebar'><div class='site-header'>The name of the site</div><main>{ARTICLE}<section id='comments'><p>I have read this text from its beginning to its end and I like it.</p></section></main>",
    f"<div><div>{MENU}</div><div>{ARTICLE}</div><div><p>Buy now!</p></div></div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Some advert</table>",
    f"<article><header>{ARTICLE}</header><aside>Read this too, it is good.</aside><form><label>Your name</label></form></article><article>Another teaser</article>",
    f"<div class='cookie-notice'>We store cookies to make this page better for all of our readers and partners, who are many.</div>{MENU}<div class='post'>{ARTICLE}<div class='share-buttons'>Tell your friends</div></div>",
])
def test_article_text_of_invented_pages(page):
    assert html_text.main_text(page) == TEXT


def test_odd_pages_have_texts_too(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (None, "u", "<p>a < b</p><"), (4, "u", "<script>never closed"), (4, "u", "<div>" * 3000 + "deep"), (5, "u", f"<article><p>{'long ' * 200_000}</article>"), (6, "u", "</p></div><br/>&#0;&#xD800;&bogus;")]
    pages = spark.createDataFrame([(*r, 0, "x") for r in rows], "page_id long, url string, html string, n_chars int, text string")
    found = [tuple(r) for r in html_text.extract_texts(pages).collect()]
    texts = ["", "", "plain text", "a < b\n<", "", "deep", ("long " * 200_000).strip(), "��&bogus;"]
    assert found == [(i, u, t, len(t)) for (i, u, _), t in zip(rows, texts)]
    assert html_text.extract_texts(pages.limit(0)).count() == 0
