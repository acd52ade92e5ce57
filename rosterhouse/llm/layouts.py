"""Made-up page layouts with known main text, to train the block labeller on."""

from __future__ import annotations

import re

import numpy as np

from rosterhouse.llm.html_blocks import KEEP_MARK

SYLLABLES = "an be co da en fi ga ho in jo ka le mo nu or pa qui re sa ti un ver wa ex yo za ción eur lich ß".split()
WORDS = 5000

# How sites mark what surrounds an article. {} is the text.
MENUS = ['<nav class="{c}"><ul>{items}</ul></nav>', '<header class="{c}"><ul>{items}</ul></header>', '<div class="{c}"><ul>{items}</ul></div>',
         '<div id="{c}">{items}</div>', '<ul class="{c}">{items}</ul>']
MENU_NAMES = "menu nav navbar navigation breadcrumb breadcrumbs topbar main-menu site-nav links pagination tags share social toc".split()
ASIDES = ['<aside>{}</aside>', '<aside class="{c}">{}</aside>', '<div class="{c}">{}</div>', '<section class="{c}">{}</section>', '<div id="{c}">{}</div>']
ASIDE_NAMES = ("sidebar side-bar widget related recommended promo ad ads advert advertisement sponsored banner cookie cookie-notice "
               "notice consent newsletter subscribe popup modal disclaimer alert").split()
COMMENT_NAMES = "comments comment comment-list replies responses reader-comments discussion disqus".split()
FOOTERS = ['<footer>{}</footer>', '<footer class="{c}">{}</footer>', '<div class="{c}">{}</div>', '<div id="{c}">{}</div>']
FOOTER_NAMES = "footer site-footer copyright legal bottom colophon".split()
FORMS = '<form class="{c}"><p>{}</p><label>{}</label><input name="q"><button>{}</button></form>'
FORM_NAMES = "search login signup contact form subscribe".split()
BODIES = [('<article{k}>', '</article>'), ('<main{k}>', '</main>'), ('<main><article{k}>', '</article></main>'),
          ('<div class="{c}"{k}>', '</div>'), ('<article class="{c}"{k}>', '</article>'), ('<div id="{c}"{k}>', '</div>'),
          ('<section class="{c}"{k}>', '</section>'), ('<div role="main"{k}>', '</div>')]
BODY_NAMES = "content article post entry story text body main article-body post-content entry-content story-body".split()
# Names that say nothing of what is inside; many sites use only these or names of their own.
PLAIN_NAMES = "wrapper container row col inner outer block box section region layout pane wrap grid holder cell page columns".split()
PLAIN_PAGES = 0.3
# Boxes that may stand between a page's parts and their text.
NESTS = ['<div class="{c}">{{}}</div>', '<div id="{c}">{{}}</div>', '<div>{{}}</div>', '<section class="{c}">{{}}</section>']
BRANDS = ['<div class="{c}"><a href="/">{t}</a></div>', '<header><p>{t}</p></header>', '<header class="{c}"><div>{t}</div></header>',
          '<div class="{c}">{t}</div>', '<header><a href="/">{t}</a><span>{u}</span></header>']
BRAND_NAMES = "brand logo site-title masthead site-name top head".split()


class PageMaker:
    """Pages with random layouts and nonsense words, the same for the same seed."""

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)
        self.plain = False
        self.known = ["".join(SYLLABLES[i] for i in self.rng.integers(len(SYLLABLES), size=n))
                      for n in self.rng.integers(1, 5, size=WORDS)]

    def pick(self, options: list) -> object:
        return options[int(self.rng.integers(len(options)))]

    def words(self, low: int, high: int) -> str:
        drawn = self.rng.integers(WORDS, size=int(self.rng.integers(low, high + 1)))
        text = " ".join(self.known[i] + "," * (i % 10 == 0) for i in drawn.tolist()).rstrip(",")
        return text.capitalize() + "." * (self.rng.random() < 0.9)

    def name(self, names: list[str]) -> str:
        """One of ``names``; on plain pages one that says nothing or that no other site uses."""
        if not self.plain:
            return self.pick(names)
        return self.pick(PLAIN_NAMES) if self.rng.random() < 0.5 else self.pick(self.known)

    def nested(self, html: str, names: list[str]) -> str:
        """The text within up to four boxes."""
        for _ in range(int(self.pick([0, 0, 0, 1, 2, 4]))):
            html = self.pick(NESTS).format(c=self.name(names)).format(html)
        return html

    def brand(self) -> str:
        return self.pick(BRANDS).format(c=self.name(BRAND_NAMES), t=self.words(1, 4).rstrip("."), u=self.words(2, 7))

    def menu(self) -> str:
        item = self.pick(['<li><a href="/x">{}</a></li>', '<a href="/x">{}</a> ', '<li>{}</li>'])
        items = "".join(item.format(self.words(1, 2)) for _ in range(int(self.rng.integers(2, 9))))
        return self.pick(MENUS).format(c=self.name(MENU_NAMES), items=items)

    def aside(self, names: list[str] = ASIDE_NAMES) -> str:
        inner = self.pick(["{}", "<p>{}</p>", "<h3>{}</h3><p>{}</p>", "<p>{}</p><p>{}</p>"])
        inner = inner.format(*(self.words(2, 12 if self.plain else 40) for _ in range(2)))
        # Only its name tells an aside from an article: plain pages have it in a tag of its own.
        boxes = ASIDES[:2] if self.plain else ASIDES[names is not ASIDE_NAMES and 2 or 0:]
        return self.pick(boxes).format(inner, c=self.pick(names))

    def footer(self) -> str:
        start = self.pick(["&copy; ", "", "Copyright 2020 ", "<p>"])
        return self.pick(FOOTERS).format(start + self.words(3, 25), c=self.name(FOOTER_NAMES))

    def form(self) -> str:
        return FORMS.format(self.words(2, 12), self.words(1, 3), self.words(1, 2), c=self.pick(FORM_NAMES))

    def body(self) -> str:
        start, end = self.pick(BODIES)
        blocks = [f"<h1>{self.words(1, 14)}</h1>"] * bool(self.rng.random() < 0.8)
        for _ in range(int(self.rng.integers(1, self.pick([2, 2, 4, 12, 12, 40])))):
            kind = self.pick(["<p>{}</p>"] * 8 + ["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li><li>{}</li></ul>",
                                                  "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>"])
            length = self.pick([(1, 8), (5, 40), (20, 120)])
            blocks.append(kind.format(self.words(*length), self.words(*length)))
        if self.rng.random() < 0.1:  # boilerplate within the article is no part of its text
            return (start.format(c=self.name(BODY_NAMES), k="") + f"<div {KEEP_MARK}>" + "".join(blocks) + "</div>"
                    + self.pick([self.aside, self.menu, self.form])() + end)
        inner = self.nested("".join(blocks), BODY_NAMES)
        return self.nested(start.format(c=self.name(BODY_NAMES), k=f" {KEEP_MARK}") + inner + end, BODY_NAMES)

    def page(self) -> str:
        self.plain = self.rng.random() < PLAIN_PAGES
        some = lambda chance, make: make() if self.rng.random() < chance else ""
        parts = [some(.4, self.brand), some(.8, self.menu), some(.2, self.menu), some(.2, self.form), some(.5, self.aside), self.body(),
                 some(.4, self.aside), some(.35, lambda: "".join(self.aside(COMMENT_NAMES) for _ in range(2))),
                 some(.2, self.form), some(.2, self.menu), some(.85, self.footer)]
        wrap = self.pick(["{}", "{}", '<div class="page">{}</div>', '<div id="wrapper"><div class="container">{}</div></div>'])
        body = wrap.format("".join(parts))
        if self.plain and self.rng.random() < 0.2:  # some sites name nothing
            body = re.sub(' (?:class|id)="[^"]*"', "", body)
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{body}</body></html>"
