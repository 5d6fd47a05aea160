"""People who are registered twice, under different ids and spellings.

Record linkage after Fellegi and Sunter: each field of a pair of entries agrees,
nearly agrees or differs, and each of these speaks for or against one person as
much as it is more or less common among true pairs than among any two people.
The second is measured on random pairs.  The first, and how many true pairs there
are, is fitted by expectation-maximisation on the counts of all patterns, a table
of a few hundred rows.

Entries are compared only if two of name, surname and birth date agree together
with the address or the email, so neither a common surname nor a block of flats
brings many pairs together.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.sources.workspace import staged

FIELDS = ("first_name", "last_name", "birth_date", "address", "email")
SILENT, DIFFERENT, NEAR, EQUAL = -1, 0, 1, 2  # how a field of two entries compares
_PASSES = 200


def _comparison(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    near = F.lit(False)
    if field.endswith("name"):
        near = F.levenshtein(a, b, 1) >= 0
    elif field == "birth_date":  # one digit of the year
        near = (F.date_format(a, "MM-dd") == F.date_format(b, "MM-dd")) & (
            F.levenshtein(F.year(a).cast("string"), F.year(b).cast("string"), 1) >= 0)
    silent = a.isNull() | b.isNull() | (a.cast("string") == "") | (b.cast("string") == "")
    return F.when(silent, SILENT).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT).alias(field)


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Distinct (a, b) of ids whose entries agree on enough fields to be compared."""
    keys = [F.concat_ws("\x1f", F.lit(str(i)), *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (*two, contact)))
            for i, (two, contact) in enumerate((two, contact) for two in combinations(FIELDS[:3], 2) for contact in FIELDS[3:])]
    filed = people.select("person_id", F.explode(F.array(*keys)).alias("key"))
    return filed.alias("a").join(filed.alias("b"), "key").filter("a.person_id < b.person_id").select(
        F.col("a.person_id").alias("a_id"), F.col("b.person_id").alias("b_id")).distinct()


def random_pairs(people: DataFrame, rows: int) -> DataFrame:
    """About as many pairs of different entries as there are rows, spread evenly."""
    def filed(seed: int) -> DataFrame:
        return people.withColumn("slot", F.pmod(F.xxhash64(F.lit(seed), "person_id"), F.lit(max(rows, 1))))

    return filed(1).alias("a").join(filed(2).alias("b"), "slot").filter("a.person_id <> b.person_id")


@dataclass(frozen=True)
class Weights:
    """Shares of the comparisons among true pairs (``true``) and any pairs (``any``), and the share of true pairs."""

    true: dict[str, np.ndarray]
    any: dict[str, np.ndarray]
    prior: float

    def odds(self, found: dict[str, np.ndarray]) -> np.ndarray:
        """How much more likely each pattern of comparisons is one person than two."""
        odds = np.full(len(next(iter(found.values()))), self.prior / (1 - self.prior))
        for field in FIELDS:
            level = found[field]
            odds = odds * np.where(level == SILENT, 1.0, self.true[field][level] / self.any[field][level])
        return odds


def fit(patterns: DataFrame, at_random: DataFrame, rows: int) -> Weights:
    """Weights from the counted patterns of candidate pairs and of random pairs."""
    def columns(counted: DataFrame) -> dict[str, np.ndarray]:
        counts = counted.groupBy(*FIELDS).count().collect()  # at most 4 comparisons to the power of 5 fields
        return {c: np.array([r[c] for r in counts], np.int64) for c in (*FIELDS, "count")}

    def shares(found: dict[str, np.ndarray], weight: np.ndarray) -> dict[str, np.ndarray]:
        levels = {f: np.bincount(found[f] + 1, weight, 4)[1:] + 0.01 for f in FIELDS}
        return {f: n / n.sum() for f, n in levels.items()}

    found, drawn = columns(patterns), columns(at_random)
    all_pairs = max(rows * (rows - 1) / 2, 2)
    weights = Weights({f: np.array([0.05, 0.15, 0.8]) for f in FIELDS}, shares(drawn, drawn["count"]), min(0.5, 1 / max(rows, 2)))
    for _ in range(_PASSES):
        odds = weights.odds(found)
        true = found["count"] * odds / (1 + odds)
        prior = float(np.clip(true.sum() / all_pairs, 1e-12, 0.5))
        done = abs(prior - weights.prior) < 1e-9 * prior
        weights = Weights(shares(found, true), weights.any, prior)
        if done:
            break
    return weights


def duplicate_people(people: DataFrame, least: float = 0.5) -> DataFrame:
    """(person_id, duplicate_id, probability) of entries that are one person with at least this probability.

    ``people`` needs an id and the fields compared.  The smaller id comes first.
    A NULL or empty field speaks neither for nor against a match.
    """
    entries = staged(people.select("person_id", *FIELDS).filter("person_id IS NOT NULL"))
    rows = entries.count()
    a, b = (entries.select(F.col("person_id").alias(f"{side}_id"), F.struct(*FIELDS).alias(side)) for side in "ab")
    compared = staged(candidate_pairs(entries).join(a, "a_id").join(b, "b_id").select("a_id", "b_id", *map(_comparison, FIELDS)))
    weights = fit(compared, random_pairs(entries, rows).select(*map(_comparison, FIELDS)), rows)
    odds = F.lit(weights.prior / (1 - weights.prior))
    for field in FIELDS:
        ratios = F.array(*map(F.lit, (weights.true[field] / weights.any[field]).tolist()))
        odds = odds * F.when(F.col(field) == SILENT, 1.0).otherwise(F.get(ratios, F.col(field)))
    return compared.select(F.col("a_id").alias("person_id"), F.col("b_id").alias("duplicate_id"),
                           (odds / (1 + odds)).alias("probability")).filter(F.col("probability") >= least)
