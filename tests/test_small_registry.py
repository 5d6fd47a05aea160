"""Golden results on the small hand-built registry."""

import pytest

from roadledger import jobs
from roadledger.operators import enforcement, penalties, reports, validation
from roadledger.plans import fines as fines_plan
from roadledger.plans import snapshots
from tests import registry_fixture as fx
from tests.registry_fixture import L, P, V


@pytest.fixture(scope="module")
def reg(spark):
    return fx.tables(spark)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fx.write(spark, str(tmp_path_factory.mktemp("registry")))


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_no_violations_on_clean_registry(reg):
    tables = {k: reg[k] for k in ["people", "vehicles", "registrations", "thefts", "fines", "bans"]}
    assert validation.validate_registry(tables).count() == 0


def test_driver_scores(reg):
    got = {r.person_id: r.score for r in penalties.driver_scores(reg["people"], reg["fine_batch"]).collect()}
    assert got == {P["P2"]: 11, P["P7"]: 10, P["P5"]: 3} | {P[k]: 0 for k in ["P1", "P3", "P4", "P6"]}


def test_every_fine_above_the_threshold_bans(reg):
    bans = penalties.automatic_bans(reg["people"], reg["fine_batch"]).collect()
    assert sorted((b.arrival_seq, b.driver_id, b.duration, b.reason) for b in bans) == [
        (0, P["P2"], 365, "driver score too high"), (2, P["P2"], 30, "driver score too high")]


def test_recent_registrations(reg):
    assert ids(reports.recent_registrations(reg["vehicles"], reg["registrations"]), "registration_id") == [1, 2, 3, 5, 6, 7]


def test_missing_vehicles(reg):
    assert ids(reports.missing_vehicles(reg["vehicles"], reg["thefts"]), "theft_id") == [1, 4, 5]


def test_banned_owners_collapse_equal_durations(reg):
    auto = penalties.automatic_bans(reg["people"], reg["fine_batch"]).select("driver_id", "duration")
    bans = reg["bans"].select("driver_id", "duration").unionByName(auto)
    got = sorted((r.person_id, r.duration) for r in reports.banned_owners(reg["people"], reg["vehicles"], bans).collect())
    assert got == sorted([(P["P1"], 365), (P["P6"], 120)])


def test_vehicles_per_owner(reg):
    got = {r.person_id: r.vehicle_count for r in reports.vehicles_per_owner(reg["people"], reg["vehicles"]).collect()}
    assert got == {P["P1"]: 3, P["P3"]: 1, P["P6"]: 1, P["P7"]: 1}


def test_officer_theft_stats(reg):
    got = {r.person_id: (r.theft_count, r.avg_damage)
           for r in reports.officer_theft_stats(reg["people"], reg["thefts"]).collect()}
    assert got == {P["P4"]: (3, 1700.0), P["P6"]: (2, 750.0)}


def test_never_fined(spark):
    stored = fx.tables(spark, stored_fines=True)
    assert ids(reports.never_fined(stored["people"], stored["fines"]), "person_id") == sorted(
        P[k] for k in ["P1", "P3", "P4", "P6"])


def test_department_owners_once(reg):
    assert ids(reports.department_owners(reg["people"], reg["vehicles"]), "person_id") == sorted([P["P3"], P["P6"]])


def test_recovery_rate(reg):
    row = reports.recovery_rate(reg["thefts"]).first()
    assert (row.found, row.total, row.percent) == (2, 5, 40.0)
    assert row.message == "40% of stolen vehicles were found."


def test_recovery_rate_without_thefts(reg):
    row = reports.recovery_rate(reg["thefts"].limit(0)).first()
    assert (row.found, row.total, row.percent) == (0, 0, None)
    assert row.message == "No vehicles were stolen."


def test_record_fines_then_manual_bans(spark, folder, tmp_path):
    result = fines_plan.record_fines(spark, folder, str(tmp_path / "store"))
    rows = sorted((r.arrival_seq, r.fine_id, r.new_score, r.banned) for r in result.collect())
    assert rows == [(0, 1, 11, True), (1, 2, 10, False), (2, 3, 11, True), (3, 4, 3, False)]
    store = fines_plan.open_store(spark, str(tmp_path / "store"))
    bans = sorted((r.ban_id, r.driver_id, r.reason, r.duration) for r in store.read("bans").collect())
    assert [b[1:] for b in bans] == [
        (P["P6"], "unsafe load", 120), (P["P1"], "no insurance", 365), (P["P1"], "blocked a tram", 365),
        (P["P2"], "driver score too high", 365), (P["P2"], "driver score too high", 30)]
    assert bans[3][0] > 3  # a new ban id after the stored ones (ids may leave gaps)
    scores = {r.person_id: r.score for r in store.read("people").collect()}
    assert scores[P["P2"]] == 11 and scores[P["P7"]] == 10


def test_snapshot_stays_stale_until_refresh(spark, reg, tmp_path):
    home = str(tmp_path / "snap")
    assert ids(snapshots.refresh_missing_thefts(spark, reg["thefts"], home), "theft_id") == [1, 4, 5]
    newer = reg["thefts"].unionByName(spark.createDataFrame(
        [(6, V["V3"], P["P6"], fx.D(2024, 2, 9), "Depot", 650, "missing")], reg["thefts"].schema))
    assert ids(snapshots.read_missing_thefts(spark, home), "theft_id") == [1, 4, 5]
    drift = {r.theft_id: r.change for r in snapshots.snapshot_changes(snapshots.read_missing_thefts(spark, home),
                                                                     newer).collect()}
    assert drift == {6: "added"}
    assert ids(snapshots.refresh_missing_thefts(spark, newer, home), "theft_id") == [1, 4, 5, 6]
    assert snapshots.snapshot_changes(snapshots.read_missing_thefts(spark, home), newer).count() == 0


def test_snapshot_changes_removed_and_changed(spark, reg, tmp_path):
    home = str(tmp_path / "snap2")
    snapshots.refresh_missing_thefts(spark, reg["thefts"], home)
    from pyspark.sql import functions as F
    now = reg["thefts"].withColumn(
        "status", F.when(F.col("theft_id") == 4, "found").otherwise(F.col("status"))
    ).withColumn("damage", F.when(F.col("theft_id") == 5, 11).otherwise(F.col("damage")))
    drift = {r.theft_id: r.change for r in snapshots.snapshot_changes(
        snapshots.read_missing_thefts(spark, home), now).collect()}
    assert drift == {4: "removed", 5: "changed"}


def test_jobs_run_on_written_folder(spark, folder):
    assert jobs.officer_theft_stats(spark, folder).count() == 2
    assert jobs.find_by_plate(spark, folder).count() == 2
    assert {r.table_name: r.rows_rejected for r in jobs.load_registry(spark, folder).collect()} == {
        t: 0 for t in ["people", "vehicles", "registrations", "thefts", "fines", "bans"]}


def test_plate_labels_are_valid(reg):
    assert validation.check_plate(reg["registrations"]).count() == 0
    assert L["L3"] in [r.plate for r in reg["registrations"].collect()]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ambiguous_plates_and_owner_mismatch(spark, reg):
    later = spark.createDataFrame([(8, V["V3"], P["P3"], P["P5"], fx.D(2024, 5, 5), L["L1"])], reg["registrations"].schema)
    registrations = reg["registrations"].unionByName(later)
    assert rows(reports.ambiguous_plates(registrations, reg["vehicles"])) == [(L["L1"], 2, 2)]
    assert rows(reports.owner_registration_mismatch(reg["vehicles"], registrations)) == [
        (V["V3"], P["P1"], P["P5"], 8, fx.D(2024, 5, 5))]


def test_officer_activity_and_score_audit(spark):
    stored = fx.tables(spark, stored_fines=True)
    activity = reports.officer_activity(*(stored[t] for t in ["people", "registrations", "thefts", "fines"]))
    assert {r.person_id: (r.registrations, r.thefts, r.fines) for r in activity.collect()} == {
        P["P3"]: (2, 0, 4), P["P4"]: (5, 3, 0), P["P6"]: (0, 2, 0)}
    assert rows(reports.score_audit(stored["people"], stored["fines"])) == sorted(
        [(P["P2"], 4, 7, 2), (P["P5"], 0, 3, 1), (P["P7"], 0, 10, 1)])


def test_damage_quantiles_and_hotspots(reg):
    assert rows(reports.damage_quantiles_by_officer(reg["people"], reg["thefts"])) == sorted(
        [(P["P4"], 3, 800, 4000), (P["P6"], 2, 0, 1500)])
    assert rows(reports.theft_hotspots(reg["thefts"])) == [("Car park", 2022, 5, 2, 40.0, 1320.0, 100.0)]


def test_fine_history_by_driver(spark):
    stored = fx.tables(spark, stored_fines=True)
    assert rows(reports.fine_history_by_driver(stored["people"], stored["fines"], stored["bans"])) == sorted([
        (P["P2"], 2026, 2, 7, 0, 0), (P["P5"], 2026, 1, 3, 0, 0), (P["P7"], 2026, 1, 10, 0, 0),
        (P["P6"], 2024, 0, 0, 0, 1), (P["P1"], 2025, 0, 0, 0, 2)])


def test_violation_summary_counts_rows_once(spark, reg):
    """One person with an empty name and a wrong email, named by nobody."""
    bad = list(fx.people_rows()[4])
    bad[0], bad[1], bad[3], bad[5] = "9001016060", "", None, "nobody"
    people = reg["people"].unionByName(spark.createDataFrame([tuple(bad)], reg["people"].schema))
    assert rows(validation.violation_summary(validation.validate_registry({**reg, "people": people}))) == [
        ("people", "email", 1, 1), ("people", "required", 2, 1)]


def test_department_workload(spark):
    """P4 has left, so that work has no department."""
    stored = fx.tables(spark, stored_fines=True)
    people = stored["people"].filter(f"person_id <> '{P['P4']}'")
    got = enforcement.officer_department_workload(people, stored["registrations"].limit(0), stored["thefts"], stored["fines"])
    assert rows(got) == [
        ("", fx.D(2022, 2, 1), 0, 1, 0), ("", fx.D(2022, 4, 1), 0, 1, 0), ("", fx.D(2022, 8, 1), 0, 1, 0),
        ("traffic", fx.D(2022, 6, 1), 0, 1, 0), ("traffic", fx.D(2022, 10, 1), 0, 1, 0),
        ("traffic", fx.D(2026, 10, 1), 0, 0, 4)]
