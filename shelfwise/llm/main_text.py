"""The main text of web pages, found by a recurrent network that reads all blocks of a page in both directions.

A block is described by the names of the elements around it and by its words, both hashed, and by its length, links and
punctuation. Two LSTMs, one from each end, carry what the rest of the page looks like to every block, so a sentence is
judged by its surroundings: the same words are text in an article and none in an advert. The network is small, written
in numpy and trained on made-up pages (see ``page_layouts``).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.batches import append_columns
from shelfwise.llm.html_blocks import PATH_BUCKETS, Block, split_blocks
from shelfwise.llm.page_layouts import MAIN, made_up_page

TRAINING_PAGES = 6000
_EPOCHS = 5
_BATCH_PAGES = 60
_RATE = 0.02
_UNITS = 16
_WORD_BUCKETS = 64
_INPUTS = PATH_BUCKETS + _WORD_BUCKETS + 6
_STEP_BLOCKS = 20_000


def features(blocks: Sequence[Block]) -> np.ndarray:
    """One row a block: its elements, its words (scaled to length 1), length, links, and marks at its end and inside."""
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    paths = np.frombuffer(b"".join(block.elements for block in blocks), np.uint8).reshape(len(blocks), -1)
    out[:, :PATH_BUCKETS] = np.unpackbits(paths, axis=1)
    known: dict[str, int] = {}
    for row, block in zip(out, blocks, strict=True):
        words = block.text.split(" ")
        for word in set(words).difference(known):
            known[word] = crc32(word.lower().encode("utf-8", "replace")) % _WORD_BUCKETS
        counts = np.bincount([known[word] for word in words], minlength=_WORD_BUCKETS)
        row[PATH_BUCKETS:PATH_BUCKETS + _WORD_BUCKETS] = counts / np.sqrt(counts @ counts)
        length, text = len(block.text), block.text
        row[-6:] = (np.log(length) / 4, np.log(len(words)) / 3, block.linked / length, text[-1] in ".!?:", "," in text, "©" in text)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _mirrored(lengths: np.ndarray, steps: int) -> np.ndarray:
    """Per step and page, the step that takes its place when the page's own blocks are read backwards."""
    step = np.arange(steps)[:, None]
    return np.where(step < lengths, lengths - 1 - step, step)


class Labeller:
    """Parameters by name; each direction has the weights of its inputs, of its own last output, and a bias."""

    def __init__(self, rng: np.random.Generator, inputs: int = _INPUTS, units: int = _UNITS):
        self.units = units
        self.weights = {"out": np.zeros(2 * units, np.float32), "bias": np.zeros(1, np.float32)}
        for way in ("down", "up"):
            self.weights[way + "_in"] = (rng.standard_normal((inputs, 4 * units)) * 0.1).astype(np.float32)
            self.weights[way + "_own"] = (rng.standard_normal((units, 4 * units)) / np.sqrt(units)).astype(np.float32)
            self.weights[way + "_bias"] = np.repeat(np.float32([0, 1, 0, 0]), units)

    def _read(self, way: str, x: np.ndarray) -> dict[str, np.ndarray]:
        """Run one LSTM over ``x`` (steps x pages x inputs) and keep what training needs."""
        steps, pages = x.shape[:2]
        n, own = self.units, self.weights[way + "_own"]
        gates = x @ self.weights[way + "_in"] + self.weights[way + "_bias"]
        cells, outputs = np.zeros((steps + 1, pages, n), x.dtype), np.zeros((steps + 1, pages, n), x.dtype)
        for t in range(steps):
            z = gates[t]
            z += outputs[t] @ own
            z[:, :3 * n] = _sigmoid(z[:, :3 * n])
            z[:, 3 * n:] = np.tanh(z[:, 3 * n:])
            cells[t + 1] = z[:, n:2 * n] * cells[t] + z[:, :n] * z[:, 3 * n:]
            outputs[t + 1] = z[:, 2 * n:3 * n] * np.tanh(cells[t + 1])
        return {"gates": gates, "cells": cells, "outputs": outputs}

    def _learn(self, way: str, x: np.ndarray, ran: dict[str, np.ndarray], wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one LSTM's weights, given those of its outputs."""
        n, own = self.units, self.weights[way + "_own"]
        gates, cells, outputs = ran["gates"], ran["cells"], ran["outputs"]
        slopes = np.empty_like(gates)
        d_out, d_cell = np.zeros_like(cells[0]), np.zeros_like(cells[0])
        for t in range(len(gates) - 1, -1, -1):
            enter, keep, show, new = (gates[t][:, i * n:(i + 1) * n] for i in range(4))
            d_out = d_out + wanted[t]
            bent = np.tanh(cells[t + 1])
            d_cell = d_cell + d_out * show * (1 - bent * bent)
            slopes[t] = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * cells[t] * keep * (1 - keep),
                                        d_out * bent * show * (1 - show), d_cell * enter * (1 - new * new)], axis=1)
            d_out, d_cell = slopes[t] @ own.T, d_cell * keep
        flat = slopes.reshape(-1, 4 * n)
        return {way + "_in": x.reshape(len(flat), -1).T @ flat, way + "_own": outputs[:-1].reshape(-1, n).T @ flat,
                way + "_bias": flat.sum(axis=0)}

    def _both(self, x: np.ndarray, lengths: np.ndarray):
        back = _mirrored(lengths, len(x))
        pages = np.arange(x.shape[1])
        mirrored = x[back, pages]
        down, up = self._read("down", x), self._read("up", mirrored)
        seen = np.concatenate([down["outputs"][1:], up["outputs"][1:][back, pages]], axis=2)
        return seen, down, up, mirrored, back, pages

    def chances(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How likely each block is main text (steps x pages); beyond a page's length the values mean nothing."""
        return _sigmoid(self._both(x, lengths)[0] @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, lengths: np.ndarray, main: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all blocks, and its gradients."""
        seen, down, up, mirrored, back, pages = self._both(x, lengths)
        chance = _sigmoid(seen @ self.weights["out"] + self.weights["bias"])
        real = np.arange(len(x))[:, None] < lengths
        loss = -np.log(np.clip(np.where(main > 0.5, chance, 1 - chance), 1e-7, 1))[real].mean()
        error = np.where(real, chance - main, 0).astype(x.dtype) / real.sum()
        wanted = error[:, :, None] * self.weights["out"]
        n = self.units
        return loss, {"out": np.einsum("tp,tpu->u", error, seen), "bias": error.sum(keepdims=True)[0],
                      **self._learn("down", x, down, wanted[:, :, :n]),
                      **self._learn("up", mirrored, up, wanted[:, :, n:][back, pages])}

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Which blocks of each page are main text. Pages of like length are read together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]), reverse=True)
        while order:
            count = max(_STEP_BLOCKS // len(pages[order[0]]), 1)
            group, order = order[:count], order[count:]
            x, lengths = together([features(pages[i]) for i in group])
            chances = self.chances(x, lengths)
            for column, i in enumerate(group):
                found[i] = chances[:lengths[column], column] >= 0.5
        return found


def together(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pages' rows as one array (steps x pages x ...), filled up with zeros, and the pages' lengths."""
    lengths = np.array([len(page) for page in pages])
    out = np.zeros((lengths.max(), len(pages), *pages[0].shape[1:]), np.float32)
    for i, page in enumerate(pages):
        out[:len(page), i] = page
    return out, lengths


def marked_pages(count: int, seed: int) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Made-up pages as blocks, with 1 for those of the main text."""
    rng = np.random.default_rng(seed)
    for _ in range(count):
        blocks = split_blocks(made_up_page(rng))
        main = np.array([MAIN in block.text for block in blocks], np.float32)
        for block in blocks:
            block.text = block.text.replace(MAIN, "") or "."
        if blocks:
            yield blocks, main


def train_labeller() -> Labeller:
    """Fit the network to :data:`TRAINING_PAGES` made-up pages by Adam steps over pages of like length."""
    rng = np.random.default_rng(11)
    pages = [(features(blocks).astype(np.float16), main) for blocks, main in marked_pages(TRAINING_PAGES, seed=1)]
    pages.sort(key=lambda page: len(page[1]))
    batches = [pages[i:i + _BATCH_PAGES] for i in range(0, len(pages), _BATCH_PAGES)]
    model, step = Labeller(rng), 0
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    spread = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for epoch in range(_EPOCHS):
        for i in rng.permutation(len(batches)):
            x, lengths = together([page for page, _ in batches[i]])
            main, _ = together([main for _, main in batches[i]])
            _, slopes = model.gradients(x, lengths, main)
            step += 1
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope * slope - spread[name])
                rate = _RATE * (1 - epoch / _EPOCHS) / (1 - 0.9 ** step)
                model.weights[name] -= rate * mean[name] / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


@lru_cache(maxsize=1)
def trained_labeller(spark: SparkSession) -> Labeller:
    """The network, trained in one task: it takes half a minute and always gives the same weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train_labeller())]})

    return pickle.loads(spark.range(1, numPartitions=1).mapInArrow(run, "model binary").first().model)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add text (the main text's blocks, an empty line between them) and n_chars (its code points) to each page.

    A page that is NULL, empty or without main text gets an empty text. Own columns named text or n_chars are replaced.
    """
    model = trained_labeller(pages.sparkSession)

    def compute(values: list[bytes | None]) -> list[list]:
        split = [split_blocks(value.decode("utf-8", "replace")) if value else [] for value in values]
        texts = ["\n\n".join(block.text for block, main in zip(blocks, labels, strict=True) if main)
                 for blocks, labels in zip(split, model.label(split), strict=True)]
        return [texts, [len(text) for text in texts]]

    return append_columns(pages, html, "text string, n_chars long", compute)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
