"""Shards of near-equal size for documents whose equal texts must stay together.

Groups of equal texts are indivisible, so their total sizes are balanced by
Karmarkar-Karp differencing: the two partial partitions with the largest
spread are combined, the largest part of one with the smallest of the other,
until one partition is left.

The few groups that are large against a whole shard are differenced first.
All others are dealt into blocks of bounded size, one task each.  A block
starts from its proportional share of the large groups' partition and fills
the gaps this leaves, so the blocks add up to even shards however large the
largest group is.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged

BLOCK = 4096  # expected groups that one task balances
HEAVY = 64  # a group above this fraction of an even shard is placed before the blocks
SLOT_RUN = 50_000  # expected documents numbered by one task


def combine(partitions: np.ndarray) -> np.ndarray:
    """Difference partial partitions into one.

    ``partitions`` has one row of part sizes per partial partition.  Returns,
    for each row and part, the part of the combined partition it goes to;
    combined parts are numbered from the largest to the smallest.
    """
    count, parts = partitions.shape
    where = np.argsort(-partitions, axis=1, kind="stable")  # part at each rank, largest first
    sums = list(np.take_along_axis(partitions, where, axis=1))
    heap = [(int(s[-1]) - int(s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(-total, kind="stable")
        rank = np.empty(parts, np.int64)
        rank[order] = np.arange(parts)
        merges.append((a, b, rank))
        sums[a] = sums[b] = None
        sums.append(total[order])
        heapq.heappush(heap, (int(sums[-1][-1]) - int(sums[-1][0]), len(sums) - 1))
    final = [None] * len(sums)
    final[-1] = np.arange(parts)
    for node, (a, b, rank) in reversed(list(enumerate(merges, count))):
        final[a] = final[node][rank]
        final[b] = final[node][rank[::-1]]
    out = np.empty((count, parts), np.int64)
    for i in range(count):
        out[i, where[i]] = final[i]
    return out


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every row of ``docs`` in one shard.

    ``size`` is the text's UTF-8 bytes plus 1.  Equal texts share a shard, and
    shards are as near to equal total size as such groups allow; a group
    larger than a fair share fills a shard by itself.  ``slot`` numbers a
    shard's rows from 0 without gaps.  A NULL text counts as an empty one.
    Repeated rows and rows without ``doc_id`` are placed like all others.  An
    empty table gives an empty result.
    """
    text = F.coalesce(column(docs, "text"), F.lit(""))
    rows = staged(docs.select(
        column(docs, "doc_id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_key")))
    groups = staged(rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.count("*").alias("copies")))
    placed = staged(rows.join(_place(groups, shards), "text_key").drop("text_key"))
    return _number(placed, docs_count=placed.count())


def _place(groups: DataFrame, shards: int) -> DataFrame:
    """(text_key, shard) for every group of equal texts."""
    groups_count, total = groups.agg(F.count("*"), F.sum("size")).first()
    heavy_size = (total or 0) // (shards * HEAVY)
    # At most shards * HEAVY groups can be larger than this.
    heavy = groups.filter(F.col("size") > heavy_size).select("text_key", "size").toPandas()
    sizes = np.zeros((len(heavy) + 1, shards), np.int64)
    sizes[1:, 0] = heavy["size"]
    heavy["shard"] = combine(sizes)[1:, 0]
    loads = np.bincount(heavy["shard"], heavy["size"], minlength=shards)
    rest = max(1, (total or 0) - int(heavy["size"].sum()))
    blocks = -(-groups_count // BLOCK) or 1

    def difference(items: pd.DataFrame) -> pd.DataFrame:
        sizes = np.zeros((len(items) + 1, shards), np.int64)
        sizes[0] = loads * (items["size"].sum() / rest)
        sizes[1:, 0] = items["size"]
        parts = combine(sizes)
        return pd.DataFrame({"text_key": items["text_key"], "shard": np.argsort(parts[0])[parts[1:, 0]]})

    light = (groups.filter(F.col("size") <= heavy_size)
             .withColumn("block", F.pmod(F.xxhash64("text_key"), F.lit(blocks)))
             .groupBy("block").applyInPandas(difference, "text_key binary, shard int"))
    placed = groups.sparkSession.createDataFrame(
        list(zip(map(bytes, heavy["text_key"]), map(int, heavy["shard"]), strict=True)), "text_key binary, shard int")
    return staged(light.unionByName(placed))


def _number(placed: DataFrame, docs_count: int) -> DataFrame:
    """Adds ``slot``: each shard is numbered in runs, and a run starts where the ones before it end."""
    runs = max(64, -(-docs_count // SLOT_RUN))
    spread = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    sizes = spread.groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (spread.withColumn("place", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))
