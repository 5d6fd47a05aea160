"""Candidates for references that name nobody: stored keys one typing slip away.

A key is filed under itself and under every text that leaves out one of its
characters.  Keys that differ by one inserted, removed or replaced character meet
there, so no reference is compared with all keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.sources.workspace import staged


def _filed(keys: DataFrame, name: str) -> DataFrame:
    """(form, name, cut): the key with the character ``cut`` left out; 0 is the whole key."""
    cuts = keys.select(F.col(keys.columns[0]).alias(name), F.explode(
        F.sequence(F.lit(0), F.char_length(keys.columns[0]))).alias("cut"))
    form = F.expr(f"CASE WHEN cut = 0 THEN {name} ELSE concat(left({name}, cut - 1), substring({name}, cut + 1)) END")
    return cuts.select(form.alias("form"), name, F.col("cut").alias(f"{name}_cut"))


def one_slip_apart(keys: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct (key, other) of two one-column tables that differ by exactly one edited character.

    NULL and empty keys have no partners.
    """
    a, b = (_filed(t.filter(F.col(t.columns[0]) != ""), name) for t, name in ((keys, "key"), (others, "other")))
    # A form can be left by cuts at two places; only the same place is one replaced character.
    edited = ((F.col("key_cut") == 0) != (F.col("other_cut") == 0)) | (
        (F.col("key_cut") == F.col("other_cut")) & (F.col("key") != F.col("other")))
    return a.join(b, "form").filter(edited).select("key", "other").distinct()


def reference_repair_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """(parent_table, missing_key, candidate, uses) for every reference without a parent row.

    ``uses`` counts the references that hold the missing key.  References are
    counted before they meet the parents, so one that is everywhere is one row.
    """
    found = []
    for parent in ("people", "vehicles"):
        keys = tables[parent].select(F.col(S.PRIMARY_KEYS[parent]).alias("stored")).filter("stored IS NOT NULL").distinct()
        references = reduce(DataFrame.unionAll, [
            tables[t].select(F.col(c).alias("missing_key")) for t, c, p in S.FOREIGN_KEYS if p == parent])
        missing = staged(references.filter("missing_key <> ''").groupBy("missing_key").agg(F.count("*").alias("uses"))
                         .join(keys, F.col("missing_key") == F.col("stored"), "left_anti"))
        pairs = one_slip_apart(missing.select("missing_key"), keys).select(
            F.col("key").alias("missing_key"), F.col("other").alias("candidate"))
        found.append(missing.join(pairs, "missing_key").select(
            F.lit(parent).alias("parent_table"), "missing_key", "candidate", "uses"))
    return found[0].unionByName(found[1])
