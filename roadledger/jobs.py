"""Ready-to-run jobs: each takes a Spark session and a folder of tables.

Every function here reads the registry tables it needs from ``data_dir``
(``people.parquet``, ``vehicles.parquet`` and so on, under their declared
schemas) and returns the job's result as a DataFrame.  Jobs that store tables
write them below the session's checkpoint folder (see
``roadledger.sources.workspace``).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from roadledger import schemas as S
from roadledger.operators import (
    enforcement,
    histories,
    intake,
    lookups,
    penalties,
    repairs,
    reports,
    sampling,
    surges,
    suspicion,
    validation,
)
from roadledger.plans import annulments, pseudonyms, repair, summaries
from roadledger.plans import fines as fines_plan
from roadledger.plans import people as people_plan
from roadledger.plans import deliveries, nightly, registry, snapshots
from roadledger.sources import workspace
from roadledger.sources.store import TableStore
from roadledger.sources.tables import load_tables, read_table
from roadledger.streaming import penalties as stream_pen
from roadledger.streaming import reports as stream_rep
from roadledger.streaming import roadside


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --- reports --------------------------------------------------------------------

def recent_registrations(spark: SparkSession, data_dir: str, after_year: int = 2000) -> DataFrame:
    vehicles, registrations = _t(spark, data_dir, "vehicles", "registrations")
    return reports.recent_registrations(vehicles, registrations, after_year)


def missing_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_vehicles(*_t(spark, data_dir, "vehicles", "thefts"))


def banned_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.banned_owners(*_t(spark, data_dir, "people", "vehicles", "bans"))


def vehicles_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vehicles_per_owner(*_t(spark, data_dir, "people", "vehicles"))


def officer_theft_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.officer_theft_stats(*_t(spark, data_dir, "people", "thefts"))


def never_fined(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.never_fined(*_t(spark, data_dir, "people", "fines"))


def department_owners(spark: SparkSession, data_dir: str, department: str = S.DEFAULT_DEPARTMENT) -> DataFrame:
    people, vehicles = _t(spark, data_dir, "people", "vehicles")
    return reports.department_owners(people, vehicles, department)


def recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recovery_rate(*_t(spark, data_dir, "thefts"))


def ambiguous_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ambiguous_plates(*_t(spark, data_dir, "registrations", "vehicles"))


def owner_registration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.owner_registration_mismatch(*_t(spark, data_dir, "vehicles", "registrations"))


def officer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.officer_activity(*_t(spark, data_dir, "people", "registrations", "thefts", "fines"))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_audit(*_t(spark, data_dir, "people", "fines"))


def damage_quantiles_by_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.damage_quantiles_by_officer(*_t(spark, data_dir, "people", "thefts"))


# --- plate lookups ----------------------------------------------------------------

def find_by_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_by_plate(*_t(spark, data_dir, "plate_lookups", "registrations", "vehicles"))


def find_by_plate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_by_plate_strict(*_t(spark, data_dir, "plate_lookups", "registrations", "vehicles"))


# --- validation -------------------------------------------------------------------

def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every failure to the violations table and return it as stored."""
    found = validation.validate_registry(load_tables(spark, data_dir))
    return _published(spark, "violations", registry.VIOLATIONS, found, workspace.run_dir(spark, "validation"))


def _published(spark: SparkSession, name: str, schema, rows: DataFrame, store_root: str) -> DataFrame:
    """Store the rows as the table ``name`` and return that."""
    store = TableStore(spark, store_root, {name: schema})
    store.commit(replace={name: rows}, note=name)
    return store.read(name)


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.violation_summary(validation.validate_registry(load_tables(spark, data_dir)))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_required(load_tables(spark, data_dir))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_widths(load_tables(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_primary_key(load_tables(spark, data_dir))


def check_unique_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_unique_badge(*_t(spark, data_dir, "people"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_foreign_keys(load_tables(spark, data_dir))


def check_birth_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_birth_number(*_t(spark, data_dir, "people"))


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_email(*_t(spark, data_dir, "people"))


def check_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_vin(*_t(spark, data_dir, "vehicles"))


def check_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_plate(*_t(spark, data_dir, "registrations"))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_enum(*_t(spark, data_dir, "people", "thefts"))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_non_negative(load_tables(spark, data_dir, ["thefts", "fines", "bans"]))


def check_officer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_officer_fields(*_t(spark, data_dir, "people"))


# --- person intake ----------------------------------------------------------------

def coerce_person_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = intake.coerce_person_intake(*_t(spark, data_dir, "person_intake"))
    return typed.select("intake_seq", *S.PEOPLE.names, "cast_failures")


def apply_person_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = intake.coerce_person_intake(*_t(spark, data_dir, "person_intake"))
    return intake.apply_person_defaults(typed).select("intake_seq", *S.PEOPLE.names)


def validate_person_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.validate_person_intake(*_t(spark, data_dir, "person_intake", "people"))


# --- penalties ----------------------------------------------------------------------

def quarantine_fine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new fines that cannot be recorded to a quarantine table and return it as stored."""
    found = penalties.quarantine_fine_batch(*_t(spark, data_dir, "fine_batch", "people"))
    return _published(spark, "fine_quarantine", stream_pen.QUARANTINE, found, workspace.run_dir(spark, "quarantine"))


def assign_fine_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return penalties.assign_fine_ids(*_t(spark, data_dir, "fine_batch", "fines"))


def driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    people, batch = _t(spark, data_dir, "people", "fine_batch")
    return penalties.driver_scores(people, batch)


def automatic_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    people, batch = _t(spark, data_dir, "people", "fine_batch")
    return penalties.automatic_bans(people, batch)


def penalty_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return penalties.penalty_replay(*_t(spark, data_dir, "fines", "people"))


def banned_owners_after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, people, vehicles, bans = _t(spark, data_dir, "fine_batch", "people", "vehicles", "bans")
    new = penalties.automatic_bans(people, batch).select("driver_id", "duration")
    all_bans = bans.select("driver_id", "duration").unionByName(new)
    return reports.banned_owners(people, vehicles, all_bans)


# --- stored tables ------------------------------------------------------------------

def _home(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for a job's stored tables, one per input folder and store format."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return workspace.job_dir(spark, job, f"{TableStore.FORMAT}-{tag}")


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the registry in a fresh folder; per-table counts."""
    return registry.load_registry(spark, data_dir, workspace.run_dir(spark, "registry"))


def reload_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the registry stored for this input with a fresh validated load."""
    return registry.load_registry(spark, data_dir, _home(spark, "registry", data_dir))


def append_office_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this year's registrations and thefts, sent twice, to the registry of the years before."""
    return deliveries.append_office_delivery(spark, data_dir, workspace.run_dir(spark, "deliveries"))


def append_validated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_plan.append_validated_people(spark, data_dir, workspace.run_dir(spark, "people"))


def record_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fines_plan.record_fines(spark, data_dir, workspace.run_dir(spark, "fines"))


def record_fines_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch by batch into a fresh store; the plan itself resumes in a store it is given."""
    return fines_plan.record_fines_in_batches(spark, data_dir, workspace.run_dir(spark, "fines_in_batches"))


def nightly_registry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace last night's registry, snapshot and reports of this input; one row per person."""
    return nightly.nightly_registry_run(spark, data_dir, _home(spark, "nightly", data_dir))


def missing_thefts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored snapshot of unresolved thefts and return it."""
    thefts = read_table(spark, data_dir, "thefts")
    return snapshots.refresh_missing_thefts(spark, thefts, _home(spark, "snapshot", data_dir))


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the stored snapshot from the current thefts (written first if absent)."""
    thefts = read_table(spark, data_dir, "thefts")
    home = _home(spark, "snapshot", data_dir)
    stored = snapshots.read_missing_thefts(spark, home)
    if stored is None:
        stored = snapshots.refresh_missing_thefts(spark, thefts, home)
    return snapshots.snapshot_changes(stored, thefts)


def bucketed_theft_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    people, thefts = _t(spark, data_dir, "people", "thefts")
    path = workspace.run_dir(spark, "thefts_by_officer")
    return snapshots.bucketed_theft_stats(spark, people, thefts, path, table=f"thefts_by_officer_{path[-12:]}")


# --- streams --------------------------------------------------------------------------
# Every call starts afresh, so it never answers from an earlier input.  To resume
# a stream, call the functions in roadledger.streaming with the same folder.

def stream_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_pen.stream_penalties(spark, data_dir, workspace.run_dir(spark, "stream_penalties"))


def stream_automatic_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_pen.stream_automatic_bans(spark, data_dir, workspace.run_dir(spark, "stream_penalties"))


def stream_driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_pen.stream_driver_scores(spark, data_dir, workspace.run_dir(spark, "stream_penalties"))


def stream_fine_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_pen.stream_fine_quarantine(spark, data_dir, workspace.run_dir(spark, "stream_quarantine"))


def stream_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_rep.stream_recovery_rate(spark, data_dir, workspace.run_dir(spark, "stream_recovery"))


def stream_plate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_rep.stream_plate_lookups(spark, data_dir, workspace.run_dir(spark, "stream_plates"))


# --- further reports --------------------------------------------------------------------

def fine_history_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fine_history_by_driver(*_t(spark, data_dir, "people", "fines", "bans"))


def theft_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.theft_hotspots(*_t(spark, data_dir, "thefts"))


def ban_expiry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.ban_expiry_report(*_t(spark, data_dir, "bans"))


def fines_during_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.fines_during_ban(*_t(spark, data_dir, "fines", "bans"))


def points_over_limit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.points_over_limit_periods(*_t(spark, data_dir, "fines"))


def officer_department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.officer_department_workload(*_t(spark, data_dir, "people", "registrations", "thefts", "fines"))


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.vehicle_history(*_t(spark, data_dir, "registrations", "thefts"))


def plate_reuse_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.plate_reuse_chains(*_t(spark, data_dir, "registrations"))


def missing_vehicle_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.missing_vehicle_leads(*_t(spark, data_dir, "thefts", "registrations", "plate_lookups"))


def theft_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.theft_networks(*_t(spark, data_dir, "thefts", "vehicles", "registrations"))


def reference_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.reference_repair_candidates(load_tables(spark, data_dir))


def theft_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return surges.theft_surges(*_t(spark, data_dir, "thefts"))


def audit_sample_of_fines(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 11) -> DataFrame:
    return sampling.audit_sample_of_fines(*_t(spark, data_dir, "fines"), size=size, seed=seed)


def distinct_vehicles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly summaries of the registry and answer every span of years from them."""
    tables = _t(spark, data_dir, "people", "registrations", "thefts")
    return summaries.distinct_vehicles_by_year_span(spark, *tables, workspace.run_dir(spark, "summaries"))


def annul_officer_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annul this year's fines of the busiest officer in a fresh store."""
    return annulments.annul_officer_fines(spark, data_dir, workspace.run_dir(spark, "annulments"))


def pseudonymise_registry(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write a copy without names; without a key a new random one is drawn and forgotten."""
    return pseudonyms.pseudonymise_registry(
        spark, load_tables(spark, data_dir), key or os.urandom(32), workspace.run_dir(spark, "pseudonyms"))


def repair_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelt values, store and load the corrected registry; one row per correction."""
    return repair.repair_registry(spark, load_tables(spark, data_dir), workspace.run_dir(spark, "repair"))


def network_suspicion_scores(spark: SparkSession, data_dir: str, ending: float = 0.5) -> DataFrame:
    return suspicion.network_suspicion_scores(*_t(spark, data_dir, "thefts", "vehicles", "registrations"), ending=ending)


def stream_roadside_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return roadside.stream_roadside_checks(spark, data_dir, workspace.run_dir(spark, "roadside"))
