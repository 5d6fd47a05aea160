"""Near-duplicate vectors by product quantisation.

Unit vectors are filed in coarse inverted lists, and what is left after taking
off the list's centre is coded by subspace.  A query visits its own list and
those whose border lies close enough for a near-duplicate to have crossed it:
any such list if results must be exact, else those within a few times the usual
step of a difference towards a border, which is measured on the training sample.
Within a list, distances are summed from small tables of code distances.  A
vector goes on when this distance, less the coding error stored with it, is
within the radius, so coding never loses a link.  The exact cosine decides.

Equal vectors are one class and are compared once.  Lists with many vectors
and many queries are cut into blocks that meet in separate tasks, and only
link counts and a spanning forest of the links leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged
from roadledger.llm.vectors import dimension, matrix, usable
from roadledger.operators.components import connected_components

TRAIN_ROWS = 16_384  # vectors that the centres are fitted on
SUBSPACES = 8
CODES = 256
BLOCK = 2_048  # expected vectors, and queries, of a task's block
CROSSING = 4.0  # border distance, in usual steps towards a border, up to which lists are visited
_PAIRS = 1 << 16


def centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of the points (fewer when there are fewer points)."""
    found = points[np.random.default_rng(3).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = distances(points, found).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0][:, None]
    return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and of b."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1), 0)


def widest_share(rest: np.ndarray) -> float:
    """Share of a difference's length that usually lies along the direction in which the vectors vary most.

    1 / sqrt(dimensions) if they vary evenly, and near 1 if they vary in one direction.
    """
    varied = np.linalg.eigvalsh(rest.T @ rest)
    return math.sqrt(varied[-1] / varied.sum()) if varied[-1] > 0 else 1.0


@dataclass
class Quantiser:
    """List centres, for each subspace its columns and code centres, and the ``widest_share`` of what is coded."""

    lists: np.ndarray
    spaces: list[np.ndarray]
    codes: list[np.ndarray]
    share: float

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> Quantiser:
        coarse = centres(units, lists)
        rest = units - coarse[distances(units, coarse).argmin(axis=1)]
        spaces = [s for s in np.array_split(np.arange(units.shape[1]), SUBSPACES) if len(s)]
        return cls(coarse, spaces, [centres(rest[:, s], CODES) for s in spaces], widest_share(rest))

    def file(self, units: np.ndarray, crossing: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Each vector's list, the lists it visits, its codes and its coding error."""
        away = distances(units, self.lists)
        own = away.argmin(axis=1)
        gaps = np.sqrt(distances(self.lists, self.lists))[own]
        border = (away - away[np.arange(len(own)), own][:, None]) / np.maximum(2 * gaps, 1e-12)
        border[np.arange(len(own)), own] = 0
        rest = units - self.lists[own]
        codes = np.stack([distances(rest[:, s], c).argmin(axis=1) for s, c in zip(self.spaces, self.codes, strict=True)],
                         axis=1).astype(np.uint8)
        error = np.sqrt(sum(((rest[:, s] - c[codes[:, m]]) ** 2).sum(axis=1)
                            for m, (s, c) in enumerate(zip(self.spaces, self.codes, strict=True))))
        return own, [np.flatnonzero(b <= crossing) for b in border], codes, error

    def looked_up(self, units: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to the coded vectors of one list, from tables."""
        rest = units - self.lists[own]
        total = np.zeros((len(units), len(codes)))
        for m, (space, centre) in enumerate(zip(self.spaces, self.codes, strict=True)):
            total += distances(rest[:, space], centre)[:, codes[:, m]]
        return np.sqrt(total)


def forest(left: np.ndarray, right: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node, the smallest node that the links (positions in ``nodes``) connect it to."""
    label = nodes.copy()
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        if (label == before).all():
            return label


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, vector: str = "embedding", exact: bool = False) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Two vectors are linked when their labels are equal and not NULL and their
    cosine is at least ``cosine``.  ``component_id`` is the smallest ``vec_id``
    reachable by links, itself included, and ``kept`` marks that vector.
    With ``exact`` no link is missed, at the price of visiting about three times
    as many lists; without it a few links across list borders can be.
    Vectors that are NULL, zero or empty or hold NULL or non-finite components
    link with nothing, nor do rows without id.  Repeated rows are vectors of
    their own, linked with each other.  Shorter vectors are read as ending in
    zeros.
    """
    values = column(vectors, vector).cast("array<double>")
    rows = vectors.select(column(vectors, "vec_id").cast("long").alias("vec_id"),
                          column(vectors, "label").alias("label"), values.alias("vector"))
    able = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
            & F.exists("vector", lambda x: x != 0))
    rows = staged(rows.withColumn("vector", F.when(able, F.col("vector"))))
    classes = staged(rows.filter("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    links = staged(_links(classes, cosine, exact))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = staged(classes.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _links(classes: DataFrame, cosine: float, exact: bool) -> DataFrame:
    """(node, links, peer): parts of each class's link count, and links that connect what is linked."""
    schema = "node long, links long, peer long"
    count, size = classes.count(), dimension(classes, "vector")
    if not count:
        return classes.sparkSession.createDataFrame([], schema)
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(TRAIN_ROWS).select("vector").toPandas()
    radius = math.sqrt(max(0.0, 2 - 2 * cosine))
    quantiser = Quantiser.fit(_units(matrix(sample["vector"], size)), max(1, round(math.sqrt(count) / 8)))
    # The margin keeps rounding from losing a vector that lies right on the radius.
    crossing = radius * (1.0 if exact else min(1.0, CROSSING * quantiser.share)) + 1e-9

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK]
                own, visits, codes, error = quantiser.file(_units(matrix(part["vector"], size)), crossing)
                yield part.assign(list=own, visits=visits, codes=[c.tobytes() for c in codes], error=error)

    label = classes.schema["label"].dataType.simpleString()
    filed = staged(classes.mapInPandas(
        file, f"label {label}, vector array<double>, node long, copies long, list int, visits array<int>, "
              "codes binary, error double"))
    asked = filed.select("label", "vector", "node", F.explode("visits").alias("list")).toDF(
        "label", "vector", "node", "list")  # columns of its own, for the self-join below
    place = ["label", "list"]
    blocks = staged(filed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        asked.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), place))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        number = {"blocks": "block", "query_blocks": "query_block"}
        return (side.join(blocks, place)
                .withColumn(number[own], F.pmod(F.xxhash64("node"), F.col(own)))
                .withColumn(number[other], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .drop("blocks", "query_blocks").groupBy(*place, "block", "query_block"))

    def link(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(members):
            return pd.DataFrame({"node": [], "links": [], "peer": []}, dtype="int64")
        a, b = _units(matrix(queries["vector"], size)), _units(matrix(members["vector"], size))
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(b), -1)
        near = quantiser.looked_up(a, int(members["list"].iloc[0]), codes)
        near = near <= radius + members["error"].to_numpy() + 1e-9
        left, right = np.nonzero(near & (queries["node"].to_numpy()[:, None] != members["node"].to_numpy()))
        close = [np.einsum("ij,ij->i", a[left[i:i + _PAIRS]], b[right[i:i + _PAIRS]]) >= cosine
                 for i in range(0, len(left), _PAIRS)]
        linked = np.concatenate([np.zeros(0, bool), *close])
        left, right = left[linked], right[linked]
        nodes, at = np.unique(np.concatenate([queries["node"], members["node"]]), return_inverse=True)
        left, right = at[left], at[len(a) + right]
        counts = np.zeros(len(nodes), np.int64)
        copies = np.zeros(len(nodes), np.int64)
        copies[at[len(a):]] = members["copies"]
        np.add.at(counts, left, copies[right])
        used = np.unique(np.concatenate([left, right]))
        return pd.DataFrame({"node": nodes, "links": counts, "peer": forest(left, right, nodes)}).iloc[used]

    return dealt(asked, "query_blocks", "blocks").cogroup(
        dealt(filed.drop("visits"), "blocks", "query_blocks")).applyInPandas(link, schema)


def _units(rows: np.ndarray) -> np.ndarray:
    """The rows at length one; scaled first, so that very long and short ones neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
