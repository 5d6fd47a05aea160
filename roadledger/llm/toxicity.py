"""Toxicity scores from a sparse linear model over hashed word n-grams.

The features of a text are its words, word pairs and pairs with one word
skipped, hashed into a fixed number of cells.  Logistic regression is trained
with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013): every cell has its own learning rate, and the L1 penalty
keeps most weights at zero, so the model is a small array that every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged

CELLS = 1 << 20
TRAIN_ROWS = 16_000  # labelled documents that training uses at most
MIN_TEXTS = 3  # training texts that must have a feature for it to get a weight, unless told otherwise
_SLICE = 1 << 21  # bytes of text hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_PLACED = np.random.default_rng(5).integers(0, 1 << 63, (64, 256), np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word (run of letters, digits and non-ASCII bytes), ASCII case ignored."""
    codes = np.frombuffer(data.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _LETTER[codes], [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # A word's hash sums one random number per byte and place within the word.
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = codes[_LETTER[codes]]
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    return _mixed(np.add.reduceat(_PLACED[place & 63, inside], first)), starts


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, cell) of every word, word pair and skipping pair; repeats included."""
    joined = b"\n".join(texts)
    hashes, starts = word_hashes(joined)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(text_starts, starts, side="right") - 1
    owners, cells = [owner], [hashes]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][same])
        cells.append(_mixed(hashes[:-gap] * _BASE + hashes[gap:] + np.uint64(gap))[same])
    return np.concatenate(owners), (np.concatenate(cells) % np.uint64(CELLS)).astype(np.int32)


def _groups(texts: list[bytes]) -> list[np.ndarray]:
    """The texts' numbers in runs that hold a bounded amount of text (one text at least)."""
    run = np.cumsum([len(t) for t in texts]) // _SLICE
    return np.split(np.arange(len(texts)), np.flatnonzero(np.diff(run)) + 1) if texts else []


def _distinct(texts: list[bytes]) -> list[np.ndarray]:
    """The different cells of each text."""
    owner, cell = features(texts)
    pairs = np.unique(owner * CELLS + cell)
    return np.split(pairs % CELLS, np.searchsorted(pairs, np.arange(1, len(texts)) * CELLS))


@dataclass
class Model:
    """Non-zero weights of the hashed cells, and the bias."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a feature counts once per text."""
        dense = np.zeros(CELLS, np.float32)
        dense[self.cells] = self.weights
        sums = np.zeros(len(texts))
        for own in _groups(texts):
            owner, cell = features([texts[i] for i in own])
            hit = dense[cell] != 0
            pairs = np.unique(owner[hit] * CELLS + cell[hit])
            sums[own] = np.bincount(pairs // CELLS, dense[pairs % CELLS], minlength=len(own))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -35, 35)))


def train(rows: list[np.ndarray], labels: np.ndarray, min_texts: int = MIN_TEXTS, epochs: int = 3, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 6.0, l2: float = 0.0) -> Model:
    """Fit the model to the different cells of one text at a time; the last cell is the bias, which has no penalty."""
    penalty = np.full(CELLS + 1, l1)
    penalty[CELLS] = 0
    z, squares = np.zeros(CELLS + 1), np.zeros(CELLS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pulled = np.maximum(np.abs(z[at]) - penalty[at], 0) * -np.sign(z[at])
        return pulled / ((beta + np.sqrt(squares[at])) / alpha + l2)

    texts_with = np.zeros(CELLS, np.int64)
    for row in rows:
        texts_with[row] += 1
    rows = [np.append(r[texts_with[r] >= min_texts], CELLS) for r in rows]
    for _ in range(epochs):
        for at, label in zip(rows, labels, strict=True):
            weight = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(weight.sum(), -35, 35))) - label
            grown = squares[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * weight
            squares[at] = grown
    final = weights(slice(None))
    cells = np.flatnonzero(final[:CELLS])
    return Model(cells, final[cells].astype(np.float32), float(final[CELLS]))


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, min_texts: int = MIN_TEXTS) -> Model:
    """Train on at most ``train_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  NULL labels and labels
    without a document are left out; without any label every score is 0.5.
    Features found in fewer than ``min_texts`` training texts get no weight,
    since they tell more about those texts than about toxicity; 1 keeps all.
    The texts are hashed where they are read.  One task trains, on the bounded
    sample's cells only.
    """
    # Written first, so the planner knows its size and need not shuffle the texts to join it.
    chosen = staged(labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
                    .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))

    @F.pandas_udf("binary")
    def cells_of(texts: pd.Series) -> pd.Series:
        texts = list(texts)
        return pd.Series([cells.astype(np.int32).tobytes()
                          for group in _groups(texts) for cells in _distinct([texts[i] for i in group])], dtype=object)

    text = F.coalesce(column(docs, "text").cast("binary"), F.lit(b""))
    sample = docs.select(column(docs, "doc_id").alias("doc_id"), text.alias("text")).join(chosen, "doc_id").select(
        "doc_id", "toxic", cells_of("text").alias("cells"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "cells": []}), *batches])
        rows = rows.sort_values(["doc_id", "cells"]).sample(frac=1, random_state=1)
        model = train([np.frombuffer(c, np.int32) for c in rows["cells"]], rows["toxic"].to_numpy(float), min_texts)
        yield pd.DataFrame({"cell": np.append(model.cells, -1), "weight": np.append(model.weights, model.bias)})

    found = sample.repartition(1).mapInPandas(run, "cell int, weight double").toPandas()
    cells = found["cell"].to_numpy()
    return Model(cells[cells >= 0], found["weight"].to_numpy(np.float32)[cells >= 0],
                 float(found["weight"][cells < 0].sum()))


def toxicity(text: Column, model: Model) -> Column:
    """Toxicity of a text column, 0 to 1 (NULL scores as an empty text)."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t or b"" for t in texts]))

    return scores(text.cast("binary"))
