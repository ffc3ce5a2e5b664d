"""Extracts the main text of web pages with a recurrent labeller of text blocks.

A bidirectional LSTM reads a page's blocks in order. For each block it gets the elements and class
names above it and its opening words, both hashed, and a few measures. As it reads the page in both
directions, the verdict on a block draws on everything around it. The labeller is trained on example
layouts when it is first needed, which takes some seconds, and gives the same weights every time.
"""

from __future__ import annotations

import functools
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.page_blocks import Block, blocks
from teamsheet.llm.page_layouts import example_page
from teamsheet.llm.words import slices

PATH_SLOTS, WORD_SLOTS, MEASURES = 160, 64, 4
HIDDEN = 16
#: Blocks with at least so many words have equal weight in their words.
FULL_WORDS = 12
#: How much worse a lost paragraph is than a stray line of page furniture.
LOST_COST = 4
EXAMPLES, EPOCHS = 2_000, 9


@functools.lru_cache(maxsize=100_000)
def _slots(path: tuple[str, ...]) -> np.ndarray:
    return np.array(sorted({zlib.crc32(name.encode()) % PATH_SLOTS for name in path}), np.int64)


@functools.lru_cache(maxsize=100_000)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS


def block_inputs(page: list[Block]) -> np.ndarray:
    """One row per block: hashed path, shares of all hashed words, length, links, place, and a constant."""
    x = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + MEASURES), np.float32)
    for i, block in enumerate(page):
        x[i, _slots(block.path)] = 1
        words = np.bincount([_word_slot(word) for word in block.text.lower().split()], minlength=WORD_SLOTS)
        x[i, PATH_SLOTS:-MEASURES] = words * (0.6 / max(FULL_WORDS, words.sum()))
        x[i, -MEASURES:] = np.log1p(len(block.text)) / 8, block.link_share, i / len(page), 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction of the network, over padded pages (time x page x input)."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.w = rng.normal(0, 0.08, (PATH_SLOTS + WORD_SLOTS + MEASURES, 4 * HIDDEN)).astype(np.float32)
        self.u = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        given = x @ self.w
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = given[t] + h @ self.u
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            before = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep:
                steps.append((i, f, o, g, c, *before))
        return out, steps

    def backward(self, x: np.ndarray, steps: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of w and u, given that of the outputs."""
        dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        du = np.zeros_like(self.u)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in reversed(range(len(x))):
            i, f, o, g, c, h_before, c_before = steps[t]
            dh = dh + slope[t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.hstack([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
            du += h_before.T @ dz[t]
            dh, dc = dz[t] @ self.u.T, dc * f
        return np.tensordot(x, dz, ((0, 1), (0, 1))), du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side from the first block on, and the order that turns each page round in place."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    turned = np.tile(np.arange(longest)[:, None], (1, len(pages)))
    for k, page in enumerate(pages):
        x[: len(page), k] = page
        turned[: len(page), k] = np.arange(len(page))[::-1]
    return x, turned


class BlockLabeller:
    """Gives every block of a page the chance that it belongs to the main text."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng), Lstm(rng)
        self.v = rng.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32)

    def _outputs(self, x: np.ndarray, turned: np.ndarray, keep: bool = False) -> tuple:
        sides = np.arange(x.shape[1])
        (ahead, s1), (back, s2) = self.ahead.forward(x, keep), self.back.forward(x[turned, sides], keep)
        both = np.concatenate([ahead, back[turned, sides], np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return both, s1, s2

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Pages of similar length are read together, so one long page costs the others nothing."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        for at in range(0, len(order), 128):
            part = order[at : at + 128]
            scores = _sigmoid(self._outputs(*_padded([pages[i] for i in part]))[0] @ self.v)
            for k, i in enumerate(part):
                out[i] = scores[: len(pages[i]), k]
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, seed: int = 5) -> None:
        """Minimises the logistic loss of all blocks with Adam."""
        rng = np.random.default_rng(seed)
        weights = [self.ahead.w, self.ahead.u, self.back.w, self.back.u, self.v]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step, steps = 0, epochs * -(-len(pages) // 32)
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                part, step = order[at : at + 32], step + 1
                x, turned = _padded([pages[i] for i in part])
                both, s1, s2 = self._outputs(x, turned, True)
                slope = np.zeros(x.shape[:2], np.float32)
                scores = _sigmoid(both @ self.v)
                for k, i in enumerate(part):
                    slope[: len(pages[i]), k] = scores[: len(pages[i]), k] - labels[i]
                slope *= np.where(slope < 0, LOST_COST, 1)
                slope /= sum(len(pages[i]) for i in part)
                sides = np.arange(x.shape[1])
                dh = slope[:, :, None] * self.v[:-1]
                grads = [
                    *self.ahead.backward(x, s1, dh[:, :, :HIDDEN]), *self.back.backward(x[turned, sides], s2, dh[turned, sides][:, :, HIDDEN:]),
                    np.tensordot(slope, both, ((0, 1), (0, 1))),
                ]
                for w, g, m, q in zip(weights, grads, means, squares):
                    m += 0.1 * (g - m)
                    q += 0.01 * (g**2 - q)
                    w -= 0.012 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + 1e-8)


def labelled_examples(n: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Inputs and labels of n example pages. A mark in each article piece tells which blocks are main text."""
    rng, pages, labels = random.Random(seed), [], []
    for _ in range(n):
        found = blocks("".join(piece.replace(">", ">\x01", piece.startswith("<p><b>") + 1) if main else piece for piece, main in example_page(rng)))
        marks = np.array(["\x01" in b.text for b in found], np.float32)
        pages.append(block_inputs([Block(b.text.replace("\x01", ""), b.path, b.link_share) for b in found]))
        labels.append(marks)
    return pages, labels


@functools.cache
def trained_labeller() -> BlockLabeller:
    labeller = BlockLabeller()
    labeller.train(*labelled_examples(EXAMPLES, 1))
    return labeller


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` joins the main blocks in page order by a space. It is empty for a null or empty page and for
    one without main text. n_chars counts its code points.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 8 << 20, 512):
            found = [blocks(page or "") for page in batch.column("html").to_pylist()]
            chances = labeller.value.chances([block_inputs(page) for page in found])
            texts = [" ".join(b.text for b, chance in zip(page, c) if chance >= 0.5) for page, c in zip(found, chances)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    chosen = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return chosen.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
