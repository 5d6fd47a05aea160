"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; a bit is set when it is set in more than
half of the hashes of the document's word shingles.  Documents are linked when
their fingerprints differ in at most two bits.

Links are found through tables instead of comparisons.  A fingerprint is cut
into segments and filed once under each of them.  Two fingerprints that differ in
few bits differ in even fewer within one of their segments.  So each looks up
the small Hamming ball around every one of its segments (with two segments: the
segment itself and its 32 single-bit changes), and the distance of the whole
fingerprints decides about what it finds.  No pair is missed.  Equal fingerprints
are one node, so copies cost nothing, and a segment that very many fingerprints
share is split over tasks like any skewed join.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged, unused_name
from roadledger.operators.components import connected_components

SEED = 42
BITS = 64
MAX_DISTANCE = 2
_CHUNK = 1 << 16  # shingles hashed at once, so that a very long text needs no more memory


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    count = len(words) - span + 1
    shingles = (joined[a:b] for a, b in zip(starts[:count].tolist(), ends[span - 1:].tolist(), strict=True))
    ones = np.zeros(BITS, dtype=np.int64)
    while len(hashes := np.fromiter(
            map(xxhash.xxh64_intdigest, islice(shingles, _CHUNK), repeat(SEED)), dtype="<u8")):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a long (NULL or no words: 0)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, segments: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through links, the
    document itself included.  Texts that are NULL, empty or blank have
    fingerprint 0 and are linked like any others.  Rows with equal ``doc_id``
    each keep a row.  A row without ``doc_id`` links nothing and has no
    component.  An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, segments).drop("text_hash")


def _grouped(docs: DataFrame, shingle_words: int, segments: int) -> DataFrame:
    """``near_duplicates`` with a hash of each text."""
    text = column(docs, "text")
    prints = staged(docs.select(column(docs, "doc_id").alias("doc_id"), fingerprint(text, shingle_words).alias("fingerprint"),
                                F.xxhash64(text).alias("text_hash")))
    # Equal fingerprints are one node, named by its smallest document.
    nodes = staged(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(_links(nodes, segments))
    named = staged(nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), "text_hash")


def _links(nodes: DataFrame, segments: int) -> DataFrame:
    """Links (a, b) of all fingerprints within ``MAX_DISTANCE`` bits of each other."""
    width = -(-BITS // segments)
    radius = MAX_DISTANCE // segments  # some segment has no more differing bits than that
    changes = [sum(-1 << bit if bit == BITS - 1 else 1 << bit for bit in bits)  # the highest bit is the sign
               for r in range(radius + 1) for bits in combinations(range(width), r)]
    mask = F.lit((1 << width) - 1 if width < BITS else -1).cast("long")
    parts = F.array(*(F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(mask) for s in range(segments)))
    filed = nodes.select(F.col("node").alias("b"), F.col("fingerprint").alias("other"), F.posexplode(parts).alias("segment", "part"))
    probes = nodes.select(F.col("node").alias("a"), "fingerprint", F.posexplode(parts).alias("segment", "own")).select(
        "a", "fingerprint", "segment", F.explode(F.transform(
            F.array(*(F.lit(c).cast("long") for c in changes)), lambda c: F.col("own").bitwiseXOR(c))).alias("part"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE
    return probes.join(filed, ["segment", "part"]).filter((F.col("a") > F.col("b")) & near).select("a", "b")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, segments: int = 2) -> DataFrame:
    """The documents that are the smallest ``doc_id`` of their near-duplicate group.

    Columns stay as they are.  If several rows have that ``doc_id``, one of those
    in the group stays, always the same text; rows without ``doc_id`` belong to
    no group and stay.
    """
    kept, text_hash = unused_name(docs, "kept_id"), unused_name(docs, "kept_text")
    chosen = staged(_grouped(docs, shingle_words, segments).filter("doc_id = component_id").groupBy("doc_id").agg(
        F.min("text_hash").alias(text_hash), F.count("*").alias("rows")).withColumnRenamed("doc_id", kept))

    def named(ids: DataFrame) -> DataFrame:
        same = (column(docs, "doc_id") == F.col(kept)) & (F.xxhash64(column(docs, "text")) == F.col(text_hash))
        return docs.join(ids.drop("rows"), same, "left_semi")

    # Only ids that repeat have rows to drop, so the texts of all others need not meet.
    repeated = named(staged(chosen.filter("rows > 1"))).dropDuplicates(["doc_id"])
    return named(chosen.filter("rows = 1")).unionByName(repeated).unionByName(docs.filter(column(docs, "doc_id").isNull()))
