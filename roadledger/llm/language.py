"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over a window's bytes, each keeps its highest response, and a softmax layer
turns these into language probabilities.  A text's language is the one with
the highest mean probability over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
TRAIN_ROWS = 800  # expected documents per language that training uses
TRAIN_WINDOWS = 4  # of each such document, unless told otherwise
UNKNOWN = "und"
_BATCH = 256  # windows at once


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text, ASCII letters in lower case, in rows of ``WINDOW`` (zeros fill the last)."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.lower().ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class Model:
    """Languages, the filters' weights by width, place and byte, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]  # one array (width, 256, FILTERS) for each width
    layer: np.ndarray  # (filters + 1, languages); the last row is the bias

    def tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """The filters as sums of lookups by byte pair (and one by byte for odd widths)."""
        return [[(at, (taps[at][:, None] + taps[at + 1][None]).reshape(1 << 16, -1) if at + 1 < len(taps) else taps[at])
                 for at in range(0, len(taps), 2)] for taps in self.filters]

    def probabilities(self, rows: np.ndarray, tables: list) -> np.ndarray:
        """Language probabilities of each window."""
        out = np.empty((len(rows), len(self.languages)))
        for start in range(0, len(rows), _BATCH):
            part = rows[start:start + _BATCH]
            pairs = part[:, :-1].astype(np.intp) << 8 | part[:, 1:]
            best = []
            for taps, lookups in zip(self.filters, tables, strict=True):
                places = WINDOW - len(taps) + 1
                response = None
                for at, table in lookups:
                    found = table.take((pairs if len(table) > 256 else part)[:, at:at + places], axis=0)
                    response = found if response is None else np.add(response, found, out=response)
                best.append(response.max(axis=1))
            out[start:start + _BATCH] = _softmax(np.maximum(np.hstack(best), 0) @ self.layer[:-1] + self.layer[-1])
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.02) -> Model:
    """Fit the network to labelled windows with Adagrad steps on mini-batches."""
    random = np.random.default_rng(7)
    filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    layer = random.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)
    seen = [np.full_like(p, 1e-3) for p in (*filters, layer)]

    def step(weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray) -> None:
        squares += gradient * gradient
        weights -= rate * gradient / np.sqrt(squares)

    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 64):
            own = order[start:start + 64]
            part, target = rows[own], np.eye(len(languages), dtype=np.float32)[labels[own]]
            best, place = [], []
            for taps in filters:
                places = WINDOW - len(taps) + 1
                response = sum(tap[part[:, at:at + places]] for at, tap in enumerate(taps))
                place.append(response.argmax(axis=1))
                best.append(response.max(axis=1))
            hidden = np.maximum(np.hstack(best), 0)
            error = (_softmax(hidden @ layer[:-1] + layer[-1]) - target) / len(own)
            back = (error @ layer[:-1].T) * (hidden > 0)
            step(layer, seen[-1], np.vstack([hidden.T @ error, error.sum(axis=0)]).astype(np.float32))
            for k, taps in enumerate(filters):
                gradient = np.zeros_like(taps)
                for at in range(len(taps)):
                    np.add.at(gradient[at], (np.take_along_axis(part, place[k] + at, axis=1), np.arange(FILTERS)),
                              back[:, k * FILTERS:(k + 1) * FILTERS])
                step(taps, seen[k], gradient)
    return Model(languages, filters, layer)


def fit(docs: DataFrame, train_rows: int = TRAIN_ROWS, train_windows: int | None = TRAIN_WINDOWS) -> Model:
    """Train on about ``train_rows`` documents of each language in ``lang``.

    Of each of them ``train_windows`` windows are used, spread evenly from its
    first to its last, so one long text does not outweigh the others; None uses
    all.  This bounds the training only: ``identify`` reads every window.

    The sample is chosen by a hash of the texts, so its size does not grow with
    the table.  NULL languages and texts without letters are left out.
    Without any labelled text the model has no languages and knows none.
    """
    labelled = docs.select(column(docs, "text").alias("text"), column(docs, "lang").alias("lang")).filter(
        F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = staged(labelled.groupBy("lang").count())
    share = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))

    @F.pandas_udf("binary")
    def some_windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: (w := windows(t))[
            np.unique(np.linspace(0, len(w) - 1, train_windows or len(w)).astype(int))].tobytes())

    sample = (labelled.join(counts, "lang").filter(share * F.col("count") < train_rows)
              .select("lang", some_windows(F.col("text").cast("binary")).alias("windows")).toPandas())
    if sample.empty:
        return Model([], [], np.empty((0, 0), np.float32))
    sample = sample.sort_values(["lang", "windows"])
    languages = sorted(sample["lang"].unique())
    parts = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in sample["windows"]]
    labels = np.repeat(np.searchsorted(languages, sample["lang"]), [len(p) for p in parts])
    return train(np.vstack(parts), labels, languages)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, model: Model) -> Column:
    """Struct (lang, score) of a text column: the language and its mean probability.

    A text that is NULL or has no letter gets the language ``und`` and score 0,
    and so does every text if the model has no languages.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = model.tables()
        for texts in batches:
            cut = [windows(t) for t in texts]
            first = np.cumsum([0, *map(len, cut)])
            means = np.add.reduceat(model.probabilities(np.vstack(cut), tables), first[:-1]) / np.diff(first)[:, None]
            yield pd.DataFrame({"lang": np.array(model.languages, object)[means.argmax(axis=1)],
                                "score": np.minimum(means.max(axis=1), 1.0)})

    lettered = has_letter(text)
    return F.when(lettered, predicted(F.when(lettered, text).otherwise("").cast("binary"))).otherwise(unknown)


def keep_identified(docs: DataFrame, model: Model, min_score: float = 0.4) -> DataFrame:
    """The documents whose language is known with at least ``min_score``; columns stay as they are."""
    found = identify(column(docs, "text"), model)
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
