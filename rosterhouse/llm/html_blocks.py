"""Text blocks of an HTML page, each with the tags that it stands in."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their text is never shown, or not as text of the page.
HIDDEN = frozenset("script style template noscript title svg math object iframe canvas audio video".split())
# These stand inside a line of text; every other tag starts a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var br wbr".split())
# An open tag of the first kind ends when one of the second starts.
ENDED_BY = {"p": frozenset("p div ul ol table h1 h2 h3 h4 h5 h6 article section nav aside footer header form".split()),
            "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
            "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
# Marks the blocks to keep in pages made for training; it is no input of the model.
KEEP_MARK = "data-keep"

# Buckets for the hashed tags on a block's path, for the names given to them and for its
# words. Names are apart, as those that only one site uses may fall into any bucket.
TAG_BUCKETS, NAME_BUCKETS, WORD_BUCKETS = 64, 128, 32
PATH_BUCKETS = TAG_BUCKETS + NAME_BUCKETS
WIDTH = PATH_BUCKETS + WORD_BUCKETS + 5


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int
    keep: bool


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                path = tuple(name for _, names, _ in self.open for name in names)
                self.blocks.append(Block(text, path, self.linked, any(keep for *_, keep in self.open)))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
                self.open.pop()
        if tag in VOID:
            return
        self.hidden += tag in HIDDEN
        if tag == "a":
            self.links += 1
        if tag not in INLINE:
            names = [tag]
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    names += [f".{word}" for word in re.findall(r"[a-z]+", value.lower())]
            self.open.append((tag, tuple(names), any(name == KEEP_MARK for name, _ in attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order: white space joined to one space, character references decoded."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def _bucket(name: str) -> int:
    h = crc32(name.encode())
    return TAG_BUCKETS + h % NAME_BUCKETS if name.startswith(".") else h % TAG_BUCKETS


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """The model's input: names on the tag path, words, share of links, length and punctuation."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    hashes, counts, shape = [], [], []
    for i, block in enumerate(blocks):
        paths.setdefault(block.path, []).append(i)
        words = block.text.lower().encode("utf-8", "replace").split(b" ")
        hashes += map(crc32, words)
        counts.append(len(words))
        shape.append((block.linked / len(block.text), block.text[-1] in ".!?:…\"”»", block.text.count(",") / len(words) * 4))
    for path, rows in paths.items():
        out[np.ix_(rows, [_bucket(name) for name in path])] = 1
    counts = np.array(counts)
    cells = np.repeat(np.arange(len(blocks)), counts) * WORD_BUCKETS + np.array(hashes) % WORD_BUCKETS
    words = np.bincount(cells, minlength=len(blocks) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    out[:, PATH_BUCKETS:-5] = words / counts[:, None]
    out[:, -5:-2], out[:, -2], out[:, -1] = np.minimum(shape, 1), np.log1p(counts) / 5, 1
    return out
