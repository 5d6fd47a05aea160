"""Annulling the fines of an officer or camera unit, with all that followed from them.

The scores and automatic bans of the drivers concerned are worked out again from
their remaining fines.  Fines, scores and bans are published as one version of
the registry store, so they change together or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.operators import penalties
from roadledger.sources.store import TableStore
from roadledger.sources.tables import table_path
from roadledger.sources.workspace import staged

STORE_SCHEMAS = {**S.REGISTRY_SCHEMAS, "annulled_fines": S.FINES}


def busiest_officer(fines: DataFrame) -> str | None:
    """The officer with the most fines (ties: the first in byte order)."""
    row = fines.groupBy("officer_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "officer_id").first()
    return row["officer_id"] if row else None


def _outcome(history: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Per driver the score and the number of automatic bans that a history of fines gives, and the banning fines."""
    bans = staged(penalties.running_total(history, "driver_id", "fine_id", "points", "score").filter(F.col("score") > S.BAN_THRESHOLD))
    scores = history.groupBy("driver_id").agg(F.sum("points").alias(f"{prefix}_score"))
    counts = bans.groupBy("driver_id").agg(F.count("*").alias(f"{prefix}_bans"))
    return scores.join(counts, "driver_id", "left"), bans


def annul_officer_fines(spark: SparkSession, data_dir: str, store_root: str, officer_id: str | None = None,
                        from_date: dt.date = dt.date(2026, 1, 1), to_date: dt.date = dt.date(2026, 10, 31)) -> DataFrame:
    """Annul an officer's fines of a period (both days included; default: the busiest officer).

    Everyone starts at 0 and fines count in ``fine_id`` order.  Returns one row
    per person concerned: the annulled fines, and score and automatic bans before
    and after.  Manual bans stay.  A rerun finds nothing left to annul.
    """
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    if store.version() is None:
        store.adopt({n: table_path(data_dir, n) for n in S.LOAD_ORDER}, note="adopted")
    fines, people, bans = store.read("fines"), store.read("people"), store.read("bans")
    officer = officer_id or busiest_officer(fines)
    wrong = F.coalesce((F.col("officer_id") == F.lit(officer)) & F.col("issued_on").between(from_date, to_date), F.lit(False))
    annulled = staged(fines.filter(wrong))
    counts = annulled.groupBy("driver_id").agg(F.count("*").alias("annulled"))
    drivers = staged(counts.join(people.select("person_id").distinct(), F.col("driver_id") == F.col("person_id"), "left_semi"))
    history = staged(fines.join(drivers.select("driver_id"), "driver_id", "left_semi").select(*S.FINES.names))
    before, _ = _outcome(history, "old")
    after, banning = _outcome(history.filter(~wrong), "new")
    result = staged(people.select("person_id").join(
        drivers.join(before, "driver_id", "left").join(after, "driver_id", "left").withColumnRenamed("driver_id", "person_id"),
        "person_id").fillna(0, ["old_score", "new_score", "old_bans", "new_bans"]).select(
        "person_id", "annulled", "old_score", "new_score", "old_bans", "new_bans"))

    concerned = drivers.select("driver_id", F.lit(True).alias("_concerned"))
    automatic = F.coalesce(F.col("reason") == S.AUTOMATIC_BAN_REASON, F.lit(False)) & F.col("_concerned").isNotNull()
    kept = bans.join(concerned, "driver_id", "left").filter(~automatic).select(*S.BANS.names)
    new = penalties.assign_ids(banning, "fine_id", "ban_id", penalties.max_id(bans, "ban_id"), penalties.min_order(banning, "fine_id")).select(
        "ban_id", "driver_id", "officer_id", F.lit(S.AUTOMATIC_BAN_REASON).alias("reason"),
        F.col("points_valid_for").alias("duration"), "issued_on")
    scores = result.select("person_id", "new_score").distinct()
    store.commit(note=f"annulled fines of {officer}", append={"annulled_fines": annulled}, replace={
        "fines": fines.filter(~wrong), "bans": kept.unionByName(new),
        "people": people.join(scores, "person_id", "left").withColumn("score", F.coalesce("new_score", "score")).select(*S.PEOPLE.names)})
    return result
