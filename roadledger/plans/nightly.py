"""The nightly run: the whole registry from its raw tables in one published version.

The registry tables are validated, new people are taken in, the new fines are
recorded with their scores and bans, and every report is written from that one
state.  All of it becomes visible with the last step, so a failed run leaves
the previous night readable, and a rerun starts from the raw tables again and
counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators import intake, penalties, reports
from roadledger.plans import fines as fines_plan
from roadledger.plans import people as people_plan
from roadledger.plans import registry, snapshots
from roadledger.sources.store import TableStore
from roadledger.sources.tables import load_tables, read_table
from roadledger.sources.workspace import staged

OVERVIEW = T.StructType([
    T.StructField("person_id", T.StringType()), T.StructField("is_new", T.BooleanType()),
    *(T.StructField(name, T.LongType()) for name in ("score", "fines", "bans", "vehicles")),
])
STORE_SCHEMAS = {**registry.STORE_SCHEMAS, **snapshots.STORE_SCHEMAS, "people_overview": OVERVIEW,
                 "fine_quarantine": fines_plan.FINE_QUARANTINE, "person_quarantine": people_plan.PERSON_QUARANTINE}


def nightly_registry_run(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Publish tonight's registry at ``store_root``; one row per person in it.

    ``is_new`` marks people from ``person_intake``.  The counts are of all
    final fines and bans of that driver and all vehicles of that owner.
    """
    accepted, violations, summary = registry.validated_registry(load_tables(spark, data_dir))
    screened = staged(intake.screen_person_intake(read_table(spark, data_dir, "person_intake"), accepted["people"]))
    newcomers = screened.filter("accepted").select(*S.PEOPLE.names)
    recorded = penalties.record_fines_frames(
        accepted["people"].unionByName(newcomers), accepted["fines"], accepted["bans"],
        read_table(spark, data_dir, "fine_batch"))
    changed = {
        "people": recorded["people"],
        "fines": accepted["fines"].unionByName(recorded["new_fines"]),
        "bans": accepted["bans"].unionByName(recorded["new_bans"]),
    }
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    written = {name: store.write_ahead(name, changed.get(name, accepted[name])) for name in S.LOAD_ORDER}
    final = {name: rows for name, (_, rows) in written.items()}
    store.commit(note="nightly run", replace={
        **{name: segment for name, (segment, _) in written.items()},
        "violations": violations, "load_summary": summary,
        "person_quarantine": screened.filter("NOT accepted"), "fine_quarantine": recorded["quarantine"],
        snapshots.SNAPSHOT: snapshots.unresolved_thefts(final["thefts"]),
        "people_overview": people_overview(final, newcomers),
        **nightly_reports(final),
    })
    return store.read("people_overview")


def nightly_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Report name -> rows, over one state of the registry."""
    people, vehicles, thefts = tables["people"], tables["vehicles"], tables["thefts"]
    return {
        "recent_registrations": reports.recent_registrations(vehicles, tables["registrations"]),
        "missing_vehicles": reports.missing_vehicles(vehicles, thefts),
        "banned_owners": reports.banned_owners(people, vehicles, tables["bans"]),
        "vehicles_per_owner": reports.vehicles_per_owner(people, vehicles),
        "officer_theft_stats": reports.officer_theft_stats(people, thefts),
        "never_fined": reports.never_fined(people, tables["fines"]),
        "department_owners": reports.department_owners(people, vehicles),
        "recovery_rate": reports.recovery_rate(thefts),
    }


def people_overview(tables: dict[str, DataFrame], newcomers: DataFrame) -> DataFrame:
    """Each person with their score and numbers of fines, bans and vehicles."""
    out = tables["people"].select("person_id", "score").join(
        newcomers.select("person_id", F.lit(True).alias("is_new")), "person_id", "left")
    for name, key in (("fines", "driver_id"), ("bans", "driver_id"), ("vehicles", "owner_id")):
        counts = tables[name].groupBy(F.col(key).alias("person_id")).agg(F.count("*").alias(name))
        out = out.join(counts, "person_id", "left")
    return out.fillna(0, ["fines", "bans", "vehicles"]).fillna(False, ["is_new"]).select(*OVERVIEW.names)
