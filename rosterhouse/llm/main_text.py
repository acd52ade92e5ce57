"""Main text of web pages, block by block, with a recurrent labeller that sees the whole page."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.html_blocks import WIDTH, block_vectors, read_blocks
from rosterhouse.llm.layouts import PageMaker
from rosterhouse.sources.tables import read_table

HIDDEN = 16
TRAINING_PAGES = 3000
EPOCHS = 8
PAGES_AT_ONCE = 48
RATE = 0.01
SEED = 11
# A block belongs to the main text from this probability on: losing a paragraph is worse than keeping a notice.
KEEP_FROM = 0.25
# Blocks (with padding) that are labelled at a time.
BLOCKS_AT_ONCE = 20_000

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, there: np.ndarray, w: Weights, side: str, trace: list | None = None) -> np.ndarray:
    """One direction of the network: the state after each step, kept where a page has no block."""
    steps, pages, _ = x.shape
    h, c = np.zeros((2, pages, HIDDEN), x.dtype)
    inputs, out = x @ w[f"{side}x"] + w[f"{side}b"], np.empty((steps, pages, HIDDEN), x.dtype)
    for t in range(steps):
        gates = inputs[t] + h @ w[f"{side}h"]
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g, on = np.tanh(gates[:, 3 * HIDDEN:]), there[t, :, None]
        new_c = f * c + i * g
        tanh_c = np.tanh(new_c)
        if trace is not None:
            trace.append((h, c, i, f, o, g, tanh_c))
        h, c = np.where(on, o * tanh_c, h), np.where(on, new_c, c)
        out[t] = h
    return out


def _learn(x: np.ndarray, there: np.ndarray, w: Weights, side: str, trace: list, d_out: np.ndarray) -> Weights:
    """Gradients of one direction, carried back through its steps."""
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), x.dtype)
    d_h, d_c, d_hh = np.zeros_like(d_out[0]), np.zeros_like(d_out[0]), np.zeros_like(w[f"{side}h"])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh_c = trace[t]
        on, d_h = there[t, :, None], d_h + d_out[t]
        d_new_c = d_c + d_h * o * (1 - tanh_c ** 2)
        d = np.where(on, np.hstack([d_new_c * g * i * (1 - i), d_new_c * c * f * (1 - f), d_h * tanh_c * o * (1 - o),
                                    d_new_c * i * (1 - g ** 2)]), 0)
        d_gates[t] = d
        d_hh += h.T @ d
        d_h, d_c = np.where(on, d @ w[f"{side}h"].T, d_h), np.where(on, d_new_c * f, d_c)
    return {f"{side}x": np.einsum("tpi,tpg->ig", x, d_gates, optimize=True), f"{side}h": d_hh, f"{side}b": d_gates.sum(axis=(0, 1))}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    there = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[:len(page), i], there[:len(page), i] = page, True
    return x, there


def probabilities(x: np.ndarray, there: np.ndarray, w: Weights) -> np.ndarray:
    """For each block how likely it belongs to the main text; the page is read in both directions."""
    ahead, back = _read(x, there, w, "a"), _read(x[::-1], there[::-1], w, "b")[::-1]
    return _sigmoid(np.concatenate([ahead, back], axis=2) @ w["out"] + x @ w["direct"])


@cache
def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = SEED) -> Weights:
    """Weights learned from ``pages`` made-up pages, always the same for the same arguments."""
    maker, rng = PageMaker(seed), np.random.default_rng(seed)
    made = [b for b in (read_blocks(maker.page()) for _ in range(pages)) if b]
    inputs = [block_vectors(b) for b in made]
    wanted = [np.array([[x.keep] for x in b], np.float32) for b in made]
    draw = lambda *shape: rng.normal(size=shape).astype(np.float32) / np.float32(np.sqrt(shape[0]))
    w: Weights = {"out": draw(2 * HIDDEN), "direct": np.zeros(WIDTH, np.float32)}
    for side in "ab":
        w |= {f"{side}x": draw(WIDTH, 4 * HIDDEN), f"{side}h": draw(HIDDEN, 4 * HIDDEN), f"{side}b": np.zeros(4 * HIDDEN, np.float32)}
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    steps = 0
    for epoch in range(epochs):
        order = rng.permutation(len(made))
        for at in range(0, len(order), PAGES_AT_ONCE):
            chosen = order[at:at + PAGES_AT_ONCE]
            x, there = _padded([inputs[i] for i in chosen])
            y = _padded([wanted[i] for i in chosen])[0][..., 0]
            x *= rng.random(x.shape, np.float32) > 0.15  # no single name or word may decide alone
            traces: tuple[list, list] = ([], [])
            ahead = _read(x, there, w, "a", traces[0])
            back = _read(x[::-1], there[::-1], w, "b", traces[1])[::-1]
            states = np.concatenate([ahead, back], axis=2)
            # A page is right only as a whole, so the few blocks of a short one weigh more.
            weight = there / np.sqrt(there.sum(axis=0))
            error = (_sigmoid(states @ w["out"] + x @ w["direct"]) - y) * (weight / weight.sum()).astype(np.float32)
            d_states = error[..., None] * w["out"]
            slope = {"out": np.einsum("tp,tph->h", error, states), "direct": np.einsum("tp,tpi->i", error, x)}
            slope |= _learn(x, there, w, "a", traces[0], d_states[..., :HIDDEN])
            slope |= _learn(x[::-1], there[::-1], w, "b", traces[1], d_states[::-1, :, HIDDEN:])
            steps += 1
            for k, d in slope.items():  # Adam
                mean[k] += 0.1 * (d - mean[k])
                spread[k] += 0.001 * (d * d - spread[k])
                w[k] -= (RATE * (1 - epoch / epochs) * mean[k] / (1 - 0.9 ** steps)
                         / (np.sqrt(spread[k] / (1 - 0.999 ** steps)) + 1e-8)).astype(np.float32)
    return w


def main_texts(pages: list[str], w: Weights) -> list[str]:
    """The main text of each page: its chosen blocks, one a line."""
    blocks = [read_blocks(html) for html in pages]
    out = [""] * len(pages)
    # Pages of similar length are labelled together, which keeps padding and memory small.
    order, at = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: -len(blocks[i])), 0
    while at < len(order):
        chosen = order[at:at + max(1, BLOCKS_AT_ONCE // len(blocks[order[at]]))]
        at += len(chosen)
        scores = probabilities(*_padded([block_vectors(blocks[i]) for i in chosen]), w)
        for column, i in enumerate(chosen):
            out[i] = "\n".join(b.text for b, p in zip(blocks[i], scores[:, column]) if p >= KEEP_FROM)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    Menus, page headers and footers, sidebars, notices, adverts, forms and comments
    are left out. A null or empty html, or one without main text, gives an empty
    text. Repeated rows and null ids or urls get a row each; other columns are ignored.
    """
    w = trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = main_texts([html or "" for html in batch.column(2).to_pylist()], w)
                yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                      names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
