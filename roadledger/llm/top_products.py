"""Exact search for the vectors with the highest inner products.

Vectors are grouped into buckets by length.  The longest ones give every query
a first lower bound for its k-th best product.  Divided by the query's and a
bucket's greatest length, the bound becomes a cosine that a better vector must
reach.  A bucket where that cosine exceeds one is never visited.  In the
others a high threshold prunes by coordinate: vectors that close in direction
must have nearly the query's values in its largest coordinates.  A low one
prunes by length.  What is left is verified by full products.  (The approach of
Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
2015.)
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged
from roadledger.llm.vectors import dimension, matrix, usable

BUCKET = 16_384  # expected vectors of a bucket
CHUNK = 4_096  # expected queries that meet a bucket in one task
SEED = 1_024  # longest vectors that give the first bounds
STEEP = 0.4  # local cosine from which coordinates prune better than lengths
FOCUS = 3  # coordinates compared
_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1


def products(vectors: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole-number vectors; ``bound`` is the largest possible absolute value."""
    if bound < _EXACT:
        return (vectors @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, query, strict=True)) for row in vectors]
    return np.array([max(-_LONG, min(_LONG, x)) for x in exact], np.int64)


def survivors(query: np.ndarray, length: float, least: float, directions: np.ndarray,
              lengths: np.ndarray) -> np.ndarray:
    """Positions in a bucket, sorted by falling length, whose product may reach ``least``."""
    local = least / (length * lengths[0]) if length * lengths[0] > 0 else -np.inf
    slack = 1e-9
    if local > 1 + slack:
        return np.zeros(0, np.int64)
    reach = np.searchsorted(-lengths * length, -least * (1 - slack) if least > 0 else np.inf, side="right")
    if local < STEEP:
        return np.arange(reach)
    unit = query / length
    keep = np.ones(reach, bool)
    for at in np.argsort(-np.abs(unit))[:FOCUS]:
        centre = unit[at] * local
        width = np.sqrt(max(0.0, 1 - local * local) * max(0.0, 1 - unit[at] * unit[at])) + slack
        # Above the cosine's own value the whole cap up to the pole is feasible.
        low = centre - width if unit[at] > -local else -1 - slack
        high = centre + width if unit[at] < local else 1 + slack
        keep &= (directions[:reach, at] >= low) & (directions[:reach, at] <= high)
    return np.flatnonzero(keep)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of different ids, ties to the smaller id."""
    if len(scores) > 4 * k:
        few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(np.unique(ids[few])) >= k:
            order = few[np.lexsort((ids[few], -scores[few]))]
            return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best inner products, exactly.

    ``vectors`` has ``vec_id`` and arrays of whole numbers; the rows for which
    ``is_query`` holds are queries, and each is compared with all rows but
    those of its own id.  Ties go to the smaller ``vec_id``.  Rows without id
    and vectors that are NULL or hold NULL or non-finite components take no
    part.  Vectors that share an id count as one, with the better product.
    Shorter vectors are read as ending in zeros.  Products beyond the range of
    a long are given as its limit.
    """
    rows = vectors.select(column(vectors, "vec_id").cast("long").alias("vec_id"),
                          column(vectors, vector).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = staged(rows.withColumn("length", length))
    size, count = dimension(rows, "vector"), rows.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # A range of (length, id) also splits many vectors of one length.
    buckets = staged(rows.repartitionByRange(-(-count // BUCKET) or 1, F.desc("length"), "vec_id")
                     .select("vec_id", "vector", "length", F.spark_partition_id().alias("bucket")))
    reach = buckets.groupBy("bucket").agg(F.max("length").alias("length")).orderBy("bucket").toPandas()
    numbers, reaches = reach["bucket"].to_numpy(), reach["length"].to_numpy()  # lengths fall from bucket to bucket

    longest = rows.orderBy(F.desc("length"), "vec_id").limit(SEED).select("vec_id", "vector", "length").toPandas()
    longest = longest.drop_duplicates("vec_id")
    seed, seed_ids = matrix(longest["vector"], size), longest["vec_id"].to_numpy()
    seed_reach = float(longest["length"].max()) if len(longest) else 0.0

    @F.pandas_udf("double")
    def first_bound(ids: pd.Series, queries: pd.Series, lengths: pd.Series) -> pd.Series:
        out = []
        for own, query, size_of in zip(ids, matrix(queries, size), lengths, strict=True):
            scores = products(seed, query, size_of * seed_reach)[seed_ids != own]
            out.append(float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf)
        return pd.Series(out, dtype="float64")

    @F.pandas_udf("array<int>")
    def visited(lengths: pd.Series, least: pd.Series) -> pd.Series:
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(least > 0, least.to_numpy() / (lengths.to_numpy() * (1 + 1e-9)), -np.inf)
        return pd.Series([numbers[:n] for n in np.searchsorted(-reaches, -needed, side="right")], dtype=object)

    queries = staged(rows.filter("is_query").select(
        "vec_id", "vector", "length", first_bound("vec_id", "vector", "length").alias("least")))
    asked = queries.withColumn("bucket", F.explode(visited("length", "least")))
    # A bucket is copied only as often as its own queries fill a task.
    crowds = staged(asked.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")))
    asked = asked.join(crowds, "bucket").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks")).drop("chunks")
    offered = buckets.join(crowds, "bucket").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks")

    def search(queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(bucket):
            bucket = bucket.sort_values("length", ascending=False)
            table, ids, lengths = matrix(bucket["vector"], size), bucket["vec_id"].to_numpy(), bucket["length"].to_numpy()
            directions = table / np.where(lengths > 0, lengths, 1)[:, None]
            for own, query, length, least in zip(queries["vec_id"], matrix(queries["vector"], size), queries["length"],
                                                 queries["least"], strict=True):
                at = survivors(query, length, least, directions, lengths)
                at = at[ids[at] != own]
                scores = products(table if len(at) == len(table) else table[at], query, length * lengths[0])
                top = best(ids[at], scores, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at][top], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = asked.groupBy("bucket", "chunk").cogroup(offered.groupBy("bucket", "chunk")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
