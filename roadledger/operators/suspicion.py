"""How closely people are tied to missing vehicles through the vehicles they and others have owned.

A random walk starts from each missing vehicle and moves between vehicles and
their owners, old and new.  Before each move it ends with a fixed probability, so
a person's score, the expected number of walks that end there, fades with
distance and is shared among the many owners or vehicles that a busy place has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.sources.workspace import staged


def network_suspicion_scores(thefts: DataFrame, vehicles: DataFrame, registrations: DataFrame,
                             ending: float = 0.5, error: float = 0.001) -> DataFrame:
    """(person_id, score) of everyone whom links join to a missing vehicle.

    Each score is short of the exact one by at most the share ``error``.  Visits
    are added up step by step.  When the last of ``n`` steps adds at most the
    share c to the visits of any vehicle, all later steps together add at most
    c * (n + 1), so remote people, whose first visits come late, are waited for.

    The links are dealt out once by vehicle and once by owner and kept that way
    until the scores are written, so a step shuffles only visits.
    """
    links = (vehicles.select("vin", "owner_id").unionByName(registrations.select("vin", "owner_id"))
             .filter("vin IS NOT NULL AND owner_id IS NOT NULL").distinct())
    links = staged(links)
    moving = F.lit(1 - ending)
    # What a visit at one end of a link passes on to the other end.
    links = staged(links.join(links.groupBy("vin").agg((moving / F.count("*")).alias("to_owner")), "vin")
                   .join(links.groupBy("owner_id").agg((moving / F.count("*")).alias("to_vin")), "owner_id"))
    missing = thefts.filter(F.col("status") == S.MISSING).select("vin").distinct()
    starts = staged(missing.join(links, "vin", "left_semi").select("vin", F.lit(1.0).alias("visits")))

    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_vin = links.select("vin", "owner_id", "to_owner").repartition(parts, "vin").persist()
    by_owner = links.select("vin", "owner_id", "to_vin").repartition(parts, "owner_id").persist()

    def at_owners(visits: DataFrame) -> DataFrame:
        return by_vin.join(visits, "vin").groupBy("owner_id").agg(F.sum(F.col("visits") * F.col("to_owner")).alias("visits"))

    visits, steps, added = starts, 0, 1.0
    while added * (steps + 1) > error:
        moved = by_owner.join(at_owners(visits), "owner_id").select("vin", (F.col("visits") * F.col("to_vin")).alias("visits"))
        total = moved.unionByName(starts).groupBy("vin").agg(F.sum("visits").alias("visits"))
        before = visits.withColumnRenamed("visits", "before")
        now = staged(total.join(before, "vin", "left").select(
            "vin", "visits", (1 - F.coalesce("before", F.lit(0.0)) / F.col("visits")).alias("added")))
        added = now.agg(F.max("added")).first()[0] or 0.0
        visits, steps = now.select("vin", "visits"), steps + 1
    scores = staged(at_owners(visits).select(F.col("owner_id").alias("person_id"), (F.col("visits") * ending).alias("score")))
    by_vin.unpersist()
    by_owner.unpersist()
    return scores
