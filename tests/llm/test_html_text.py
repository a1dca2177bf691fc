import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from seedtopic.llm.html_text import Page, _layout, extract_text, train_page_model
from seedtopic.llm.trees import boost
from tests.llm.conftest import prose

#: Made-up pages with the text that belongs to their article.
PAGES = [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    (
        """<html><head><title>No</title><style>p{}</style></head><body><header class="site-header"><a href="/">Home</a></header>
        <div id="content"><h1>Storm  over\n the coast</h1><p>Waves of five metres &amp; more hit the coast, and trains stopped.<br>Ferries, too.
        <p>Schools stay <b>closed</b> on Monday, as the <a href="#">council</a> said.</p><ul><li>Stay inside.<li>Call for help.</ul></div>
        <section class="comments"><p>I saw it all from my window, it was frightening.</p></section><form>Mail <input><button>Send</button></form>
        <footer>&copy; 2020</footer><script>var x = "<p>no</p>";</script></body></html>""",
        "Storm over the coast\n\nWaves of five metres & more hit the coast, and trains stopped. Ferries, too.\n\n"
        "Schools stay closed on Monday, as the council said.\n\nStay inside.\n\nCall for help.",
    ),
    (
        """<div class="cookie-notice">We use cookies, as all others do.</div><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
        <article><h2>Unclosed <i>tags</h2><p>The first paragraph has some words, and then a few more of them.<p>The second one ends here</article>
        <aside><p>Read this next, it is very good.</p></aside>""",
        "Unclosed tags\n\nThe first paragraph has some words, and then a few more of them.\n\nThe second one ends here",
    ),
]


@pytest.fixture(scope="module")
def filler(spark):
    rows = [(k, f"<body><p>{prose(k, 200)}</p></body>") for k in range(60)] + [(61, None), (62, "")]
    return spark.createDataFrame(rows, "page_id long, html string")


def test_articles_of_odd_and_usual_pages(spark, filler):
    model = train_page_model()
    rows = [(k, html, "x") for k, (html, _) in enumerate(PAGES)] + [(99, "<p>" * 20_000 + "deep", "x"), (98, f"<article><p>{prose(1, 100_000)}</p></article>", "x")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, page string"), model).select("page.page_id", "text").collect()}
    assert [found[k] for k in range(len(PAGES))] == [text for _, text in PAGES]
    assert found[98] == " ".join(prose(1, 100_000).split())
    assert extract_text(filler.limit(0), model).count() == 0


def test_unseen_layouts():
    """Words of the article that are kept, and words kept that are not from it, over layouts the model hasn't seen."""
    model = train_page_model()
    draw, texts = random.Random(99), [prose(k, 300) for k in range(100, 130)]
    shared = missed = extra = 0
    for _ in range(150):
        html, good = _layout(draw, texts)
        page = Page(html)
        marks = ["", "body", *re.findall(r'data-mark="(m\d+)"', html)]
        wanted = Counter(page.text(np.array([m in good or not m or m == "body" for m in marks])).split())
        found = Counter(page.text(page.article_blocks(np.append(50, model.log_odds(page.features()[1:])))).split())
        shared += (wanted & found).total()
        missed += (wanted - found).total()
        extra += (found - wanted).total()
    assert missed < 0.05 * shared
    assert extra < 0.05 * shared


@pytest.mark.parametrize("part", ["<div>", "<p><div>x", "<li><b>x", "<b>x</i>", "<td>x<table>", "<div></p>"])
def test_unclosed_tags_take_linear_time(part):
    """A page of 1 MB takes seconds, not minutes."""
    start = time.process_time()
    page = Page(part * (1_000_000 // len(part)))
    assert page.features().shape[0] == len(page.tag)
    assert time.process_time() - start < 20


def test_head_without_end_tag():
    """Whatever a head can't hold ends it; what it can hold stays hidden."""
    head = "<html><head><meta charset='utf-8'><title>No</title><noscript><div>no</div></noscript><style>p{}</style>\n"
    for start in ("<body>", "<body><article>", "<div>", "<p>", "<span>", "", "</head><body>", "<noscript><body>"):
        page = Page(f"{head}{start}Waves hit the coast.<p>Trains stopped.")
        assert page.text(np.ones(len(page.tag), bool)) == "Waves hit the coast.\n\nTrains stopped.", start


def test_choice_is_consistent():
    page = Page("<div><p>a</p><div><p>b</p></div></div>")
    kept = page.article_blocks(np.array([50.0, 2, 3, -9, 4]))
    assert kept.tolist() == [True, True, True, False, False]


def test_boosting_learns_a_rule():
    x = np.random.default_rng(0).uniform(size=(3000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = boost(x[:2000], y[:2000])
    assert ((model.log_odds(x[2000:]) > 0) == y[2000:]).mean() > 0.97
