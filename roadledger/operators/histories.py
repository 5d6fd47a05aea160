"""Histories of vehicles and plates, and what they tell about stolen vehicles.

A registration gives a vehicle its plate and owner until the vehicle's next
registration.  Registrations are ordered by date, then id.  The windows here
run within one vehicle or one plate, which have few events each; nothing is
ordered across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.operators.components import connected_components
from roadledger.sources.workspace import staged


def vehicle_history(registrations: DataFrame, thefts: DataFrame) -> DataFrame:
    """Every registration and theft of each vehicle in order, with plate and owner at that time.

    On one date registrations come before thefts.  ``owner_no`` counts
    ownerships, so an owner who returns counts again.
    """
    registered = registrations.select(
        "vin", F.col("registered_on").alias("happened_on"), F.lit(0).alias("_kind"),
        F.col("registration_id").alias("record_id"), F.struct("plate", "owner_id").alias("_given"),
        F.lit(None).cast("string").alias("status"))
    stolen = thefts.select(
        "vin", F.col("stolen_on").alias("happened_on"), F.lit(1).alias("_kind"),
        F.col("theft_id").alias("record_id"), F.lit(None).cast(registered.schema["_given"].dataType).alias("_given"),
        "status")
    order = Window.partitionBy("vin").orderBy("happened_on", "_kind", "record_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.last("_given", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    events = registered.unionByName(stolen).select(
        "*", F.row_number().over(order).cast("long").alias("event_no"),
        F.last("_given", ignorenulls=True).over(so_far).alias("_now"), earlier.alias("_before"))
    new_owner = F.col("_given").isNotNull() & (
        F.col("_before").isNull() | ~F.col("_given.owner_id").eqNullSafe(F.col("_before.owner_id")))
    return events.withColumn("_new_owner", new_owner.cast("long")).select(
        "vin", "event_no", F.when(F.col("_kind") == 0, "registration").otherwise("theft").alias("event"),
        "record_id", "happened_on", F.col("_now.plate").alias("plate"), F.col("_now.owner_id").alias("owner_id"),
        F.sum("_new_owner").over(so_far).alias("owner_no"), "status")


def plate_reuse_chains(registrations: DataFrame) -> DataFrame:
    """The vehicles that carried each reused plate, in turn, with the period of each.

    A turn ends when another vehicle gets the plate or the vehicle gets
    another plate, whichever comes first.
    """
    latest_first = Window.partitionBy("vin").orderBy(F.desc("registered_on"), F.desc("registration_id"))
    replaced = F.when(F.lag("plate").over(latest_first) != F.col("plate"), F.lag("registered_on").over(latest_first))
    rows = registrations.select("plate", "vin", "registered_on", "registration_id", replaced.alias("_replaced")).withColumn(
        "_left_on", F.last("_replaced", ignorenulls=True).over(
            latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    order = Window.partitionBy("plate").orderBy("registered_on", "registration_id")
    starts = (~F.col("vin").eqNullSafe(F.lag("vin").over(order))).cast("long")
    turns = rows.withColumn("_starts", starts).withColumn(
        "turn", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).groupBy("plate", "turn").agg(
        F.first("vin").alias("vin"), F.min("registered_on").alias("from_date"),
        F.max(F.struct("registered_on", "registration_id", "_left_on")).alias("_last"))
    following = F.lead("from_date").over(Window.partitionBy("plate").orderBy("turn"))
    return turns.withColumn("_next", following).filter((F.col("turn") > 1) | F.col("_next").isNotNull()).select(
        "plate", "turn", "vin", "from_date", F.least("_next", "_last._left_on").alias("to_date"))


def missing_vehicle_leads(thefts: DataFrame, registrations: DataFrame, plate_lookups: DataFrame) -> DataFrame:
    """Later registrations of missing vehicles, and questions about the plates they carry.

    Only the registrations of missing vehicles are kept before anything is
    ordered.  A question counts for the vehicle that carries the plate on the
    UTC date it was asked.
    """
    missing = thefts.filter(F.col("status") == F.lit(S.MISSING)).select("theft_id", "vin", "stolen_on")
    own = registrations.join(missing.select("vin").distinct(), "vin", "left_semi")
    order = Window.partitionBy("vin").orderBy("registered_on", "registration_id")
    carried = own.select("vin", "plate", "registration_id", "registered_on",
                         F.lead("registered_on").over(order).alias("_until"))
    plates = missing.join(carried, "vin")
    registered = plates.filter("registered_on > stolen_on").select(
        "theft_id", F.lit("registration").alias("source"), F.col("registration_id").alias("record_id"), "vin",
        F.col("registered_on").alias("seen_on"))
    asked_on = F.date_from_unix_date(F.floor(F.unix_seconds("asked_at") / 86_400).cast("int"))
    asked = plate_lookups.select("lookup_id", "plate", asked_on.alias("seen_on")).join(plates, "plate").filter(
        "seen_on > stolen_on AND seen_on >= registered_on AND (_until IS NULL OR seen_on < _until)")
    return registered.unionByName(asked.select(
        "theft_id", F.lit("lookup").alias("source"), F.col("lookup_id").alias("record_id"), "vin", "seen_on"))


def theft_networks(thefts: DataFrame, vehicles: DataFrame, registrations: DataFrame) -> DataFrame:
    """People linked through stolen vehicles that they have owned, with the size of their network.

    Each vehicle links its owners to one of them, never in pairs, so a network
    costs as many links as it has ownerships.
    """
    stolen = thefts.groupBy("vin").agg(F.count("*").alias("thefts"))
    owned = staged(vehicles.select("vin", "owner_id").unionByName(registrations.select("vin", "owner_id"))
                   .filter("owner_id IS NOT NULL").join(stolen.select("vin"), "vin", "left_semi").distinct())
    first_owners = staged(owned.groupBy("vin").agg(F.min("owner_id").alias("first_owner")).join(stolen, "vin"))
    linked = connected_components(
        owned.join(first_owners, "vin").select(F.col("owner_id").alias("a"), F.col("first_owner").alias("b")))
    members = staged(owned.select(F.col("owner_id").alias("person_id")).distinct()
                     .join(linked.withColumnRenamed("node", "person_id"), "person_id", "left")
                     .select("person_id", F.coalesce("component", "person_id").alias("network_id")))
    people = members.groupBy("network_id").agg(F.count("*").alias("people"))
    by_owner = first_owners.groupBy(F.col("first_owner").alias("person_id")).agg(
        F.count("*").alias("vehicles"), F.sum("thefts").alias("thefts"))
    losses = by_owner.join(members, "person_id").groupBy("network_id").agg(
        F.sum("vehicles").alias("vehicles"), F.sum("thefts").alias("thefts"))
    return members.join(people.join(losses, "network_id"), "network_id").select(
        "person_id", "network_id", "people", "vehicles", "thefts")
