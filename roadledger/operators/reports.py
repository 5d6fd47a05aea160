"""Reports over the registry: ownership, thefts, fines and enforcement.

Every report is a plain function from DataFrames to a DataFrame.  Keys are
compared exactly (case, blanks and the slash of a birth number matter).  The
plans follow one pattern: aggregate the large event table by its foreign key
first (a partial aggregate, so a hot officer, owner or driver collapses to one
row per task before any shuffle), then join the small per-key result to
``people``.  No side is forced into a broadcast: ``people`` grows with the
data, and adaptive execution picks a broadcast at run time only when a side
has turned out to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger import schemas as S

NAME_COLUMNS = ["person_id", "first_name", "last_name"]


def recent_registrations(vehicles: DataFrame, registrations: DataFrame, after_year: int = 2000) -> DataFrame:
    """Every registration of a vehicle built strictly after ``after_year``."""
    recent = vehicles.filter(F.col("built_year") > F.lit(after_year)).select("vin", "model", "built_year")
    return registrations.select("registration_id", "vin", "registered_on", "plate").join(
        recent, "vin", "inner"
    ).select("registration_id", "model", "vin", "built_year", "registered_on", "plate")


def missing_vehicles(vehicles: DataFrame, thefts: DataFrame) -> DataFrame:
    """Every theft still marked exactly 'missing', with the vehicle's model."""
    missing = thefts.filter(F.col("status") == F.lit(S.MISSING)).select("theft_id", "vin", "place", "stolen_on")
    return missing.join(vehicles.select("vin", "model"), "vin", "inner").select(
        "theft_id", "model", "place", "stolen_on")


def _owner_ids(vehicles: DataFrame) -> DataFrame:
    """Distinct owner ids; the partial aggregate collapses a fleet owner early."""
    return vehicles.select(F.col("owner_id").alias("person_id")).distinct()


def banned_owners(people: DataFrame, vehicles: DataFrame, bans: DataFrame) -> DataFrame:
    """Owners of at least one vehicle with a ban, one row per ban duration.

    Distinct (driver, duration) pairs are formed before the join, and owners
    enter as a semi join, so neither many vehicles nor many bans multiply rows.
    """
    durations = bans.select(F.col("driver_id").alias("person_id"), "duration").distinct()
    owners = people.select(*NAME_COLUMNS).join(_owner_ids(vehicles), "person_id", "left_semi")
    return owners.join(durations, "person_id", "inner").select(*NAME_COLUMNS, "duration").distinct()


def vehicles_per_owner(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Number of vehicles each person owns; people with none are left out."""
    counts = vehicles.groupBy(F.col("owner_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("vehicle_count"))
    return people.select(*NAME_COLUMNS).join(counts, "person_id", "inner")


def officer_theft_stats(people: DataFrame, thefts: DataFrame) -> DataFrame:
    """Thefts recorded and their mean damage per recording officer."""
    stats = thefts.groupBy(F.col("officer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("theft_count"),
        F.avg(F.col("damage").cast("double")).alias("avg_damage"),
    )
    return people.select(*NAME_COLUMNS).join(stats, "person_id", "inner")


def never_fined(people: DataFrame, fines: DataFrame) -> DataFrame:
    """People, officers included, who are the driver on no fine."""
    drivers = fines.select(F.col("driver_id").alias("person_id")).distinct()
    return people.select(*NAME_COLUMNS).join(drivers, "person_id", "left_anti")


def department_owners(people: DataFrame, vehicles: DataFrame, department: str = S.DEFAULT_DEPARTMENT) -> DataFrame:
    """Officers of one department who own at least one vehicle, once each.

    ``people`` is filtered once and semi-joined to the owners; since
    ``person_id`` is the key, no second copy of ``people`` is needed.
    """
    officers = people.filter(
        (F.col("kind") == F.lit(S.OFFICER)) & (F.col("department") == F.lit(department))
    ).select(*NAME_COLUMNS)
    return officers.join(_owner_ids(vehicles), "person_id", "left_semi")


def recovery_rate(thefts: DataFrame) -> DataFrame:
    """Share of theft reports marked found, in percent, with a message.

    One scan and one partial-plus-final aggregate.  With no thefts the
    percent is NULL and the message says nothing was stolen.
    """
    counts = thefts.agg(
        F.count_if(F.col("status") == F.lit(S.FOUND)).alias("found"),
        F.count(F.lit(1)).alias("total"),
    )
    percent = F.when(F.col("total") > 0, F.col("found").cast("double") * F.lit(100.0) / F.col("total"))
    shown = F.regexp_replace(F.format_string("%.6f", F.col("percent")), r"\.?0+$", "")
    message = F.when(
        F.col("percent").isNull(), F.lit("No vehicles were stolen.")
    ).otherwise(F.concat(shown, F.lit("% of stolen vehicles were found.")))
    return counts.select("found", "total", percent.alias("percent")).withColumn("message", message)


def ambiguous_plates(registrations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Plates carried by two or more registrations of known vehicles."""
    matched = registrations.select("plate", "vin").filter(F.col("plate").isNotNull()).join(
        vehicles.select("vin"), "vin", "left_semi")
    return (
        matched.groupBy("plate")
        .agg(F.count(F.lit(1)).alias("registrations"), F.countDistinct("vin").alias("vehicles"))
        .filter(F.col("registrations") >= 2)
    )


def owner_registration_mismatch(vehicles: DataFrame, registrations: DataFrame) -> DataFrame:
    """Vehicles whose recorded owner differs from the owner on their latest registration.

    The latest registration per vehicle is a ``max`` over a struct ordered by
    (registered_on, registration_id): an ordinary aggregate, so a vehicle with
    many registrations never lands whole in one task as a window would.
    """
    latest = registrations.groupBy("vin").agg(
        F.max(F.struct("registered_on", "registration_id", "owner_id")).alias("r"))
    return vehicles.select("vin", "owner_id").join(latest, "vin", "inner").filter(
        ~F.col("owner_id").eqNullSafe(F.col("r.owner_id"))
    ).select(
        "vin", "owner_id", F.col("r.owner_id").alias("registered_owner_id"),
        F.col("r.registration_id").alias("registration_id"),
        F.col("r.registered_on").alias("registered_on"),
    )


def officer_activity(people: DataFrame, registrations: DataFrame, thefts: DataFrame, fines: DataFrame) -> DataFrame:
    """Registrations, thefts and fines recorded by each person as officer.

    The three tables are projected to (officer_id, indicator columns),
    unioned and aggregated once, so each is shuffled only after its own
    partial aggregate.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def tagged(df: DataFrame, r, t, f) -> DataFrame:
        return df.select(F.col("officer_id").alias("person_id"),
                         r.alias("registrations"), t.alias("thefts"), f.alias("fines"))

    work = (
        tagged(registrations, one, zero, zero)
        .unionByName(tagged(thefts, zero, one, zero))
        .unionByName(tagged(fines, zero, zero, one))
        .groupBy("person_id")
        .agg(*[F.sum(c).alias(c) for c in ("registrations", "thefts", "fines")])
    )
    return people.select("person_id", "kind", "department").join(work, "person_id", "inner")


def score_audit(people: DataFrame, fines: DataFrame) -> DataFrame:
    """People whose stored score differs from the points of their fines."""
    totals = fines.groupBy(F.col("driver_id").alias("person_id")).agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("fines"))
    return (
        people.select("person_id", F.col("score").alias("stored_score"))
        .filter(F.col("stored_score").isNotNull())
        .join(totals, "person_id", "left")
        .select(
            "person_id", "stored_score",
            F.coalesce(F.col("points"), F.lit(0).cast("long")).alias("expected_score"),
            F.coalesce(F.col("fines"), F.lit(0).cast("long")).alias("fines"),
        )
        .filter(F.col("stored_score") != F.col("expected_score"))
    )


def damage_quantiles_by_officer(people: DataFrame, thefts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of theft damage per recording officer.

    ``percentile_approx`` keeps a mergeable quantile sketch per officer, so a
    hot officer is summarised in parallel and never sorted in one task.  Its
    rank error is at most count/accuracy, and it is exact while an officer
    has fewer values than the sketch holds uncompressed.
    """
    stats = thefts.groupBy(F.col("officer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("theft_count"),
        F.percentile_approx("damage", [0.5, 0.9], accuracy).alias("q"),
    )
    return people.select("person_id").join(stats, "person_id", "inner").select(
        "person_id", "theft_count",
        F.col("q")[0].alias("median_damage"), F.col("q")[1].alias("p90_damage"),
    )


def fine_history_by_driver(people: DataFrame, fines: DataFrame, bans: DataFrame) -> DataFrame:
    """Per known driver and calendar year: fines, points, automatic and manual bans.

    Fines and bans are each aggregated by (driver, year) first, then combined
    with a full outer join of the two small aggregates, so a repeat offender's
    history is summed in parallel, never gathered in one task.
    """
    fined = fines.groupBy(F.col("driver_id").alias("person_id"), F.year("issued_on").alias("year")).agg(
        F.count(F.lit(1)).alias("fines"), F.sum("points").alias("points"))
    automatic = F.col("reason") == F.lit(S.AUTOMATIC_BAN_REASON)
    banned = bans.groupBy(F.col("driver_id").alias("person_id"), F.year("issued_on").alias("year")).agg(
        F.count_if(automatic).alias("automatic_bans"), F.count_if(~F.coalesce(automatic, F.lit(False))).alias("manual_bans"))
    zero = F.lit(0).cast("long")
    history = fined.join(banned, ["person_id", "year"], "full_outer").select(
        "person_id", "year",
        F.coalesce("fines", zero).alias("fines"), F.coalesce("points", zero).alias("points"),
        F.coalesce("automatic_bans", zero).alias("automatic_bans"),
        F.coalesce("manual_bans", zero).alias("manual_bans"),
    )
    return history.join(people.select("person_id").distinct(), "person_id", "left_semi")


def theft_hotspots(thefts: DataFrame) -> DataFrame:
    """Per place and year of theft: reports, vehicles found, found percent,
    mean damage and the place's share of that year's reports, in percent."""
    per_place = thefts.groupBy("place", F.year("stolen_on").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("status") == F.lit(S.FOUND)).alias("found"),
        F.avg(F.col("damage").cast("double")).alias("avg_damage"),
    )
    per_year = thefts.groupBy(F.year("stolen_on").alias("year")).agg(F.count(F.lit(1)).alias("_year_reports"))
    return per_place.join(per_year, "year", "inner").select(
        "place", "year", "reports", "found",
        (F.col("found").cast("double") * 100.0 / F.col("reports")).alias("found_percent"),
        "avg_damage",
        (F.col("reports").cast("double") * 100.0 / F.col("_year_reports")).alias("share_of_year"),
    )
