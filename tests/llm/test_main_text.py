import numpy as np
import pytest

from rosterhouse.llm.html_blocks import read_blocks
from rosterhouse.llm.layouts import PageMaker
from rosterhouse.llm.main_text import extract_main_text, main_texts, trained_labeller
from tests.llm.rows import with_clashing_columns
from tests.llm.site_pages import PAGES

ARTICLE = "<article><h1>Old  mills&nbsp;of the &lt;coast&gt;</h1><p>Water drove <b>twelve</b> mills here,\n and the last closed in 1931.<br><p>Two remain.</article>"
PAGE = ('<html><head><title>Mills</title><style>p{}</style><script>var t="</p>";</script></head><body>'
        '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad --><div class="ad">Buy boots now.</div>'
        f'{ARTICLE}<div class="comments"><p>Nice read.</p></div><form class="search"><label>Search</label><button>Go</button></form>'
        '<footer>&copy; Mill society</footer></body></html>')
TEXT = "Old mills of the <coast>\nWater drove twelve mills here, and the last closed in 1931.\nTwo remain."


def test_unseen_layouts_are_labelled_right():
    maker, w = PageMaker(12345), trained_labeller()
    right = []
    for _ in range(200):
        html = maker.page()
        want = "\n".join(b.text for b in read_blocks(html) if b.keep)
        right.append(main_texts([html.replace(" data-keep", "")], w)[0] == want)
    assert np.mean(right) > 0.8


def test_pages_with_odd_html(spark):
    long_body = "".join(f"<p>Paragraph {i} tells what happened on that day in the old town.</p>" for i in range(3000))
    rows = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "u", ""), (3, "u", "<div><p"), (4, "u", f"<body><article>{long_body}</article>")]
    pages = with_clashing_columns(spark.createDataFrame(rows, "page_id long, url string, html string"), "text", "n_chars")
    got = extract_main_text(pages).collect()
    assert [r.text for r in got if r.page_id == 1] == [TEXT, TEXT]
    assert all(r.text == "" for r in got if r.page_id in (None, 2, 3)) and all(r.n_chars == len(r.text) for r in got)
    assert next(r.text for r in got if r.page_id == 4).count("\n") == 2999
    assert extract_main_text(pages.limit(0)).count() == 0


# Without an article tag or a telling name, paragraphs after a heading are still lost on some pages.
HARD = ("plain blog", "no classes")


@pytest.mark.parametrize("name", [pytest.param(n, marks=pytest.mark.xfail(reason="page tells nothing by its tags", strict=False))
                                  if n in HARD else n for n in PAGES])
def test_pages_in_the_manner_of_common_sites(name):
    html, article = PAGES[name]
    assert main_texts([html], trained_labeller()) == [article]
