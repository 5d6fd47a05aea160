"""Physical plans: no all-pairs joins, no Python in batch jobs, pruned and pushed-down scans."""

import contextlib
import io

import pytest

from roadledger import jobs
from roadledger.operators import penalties, validation
from roadledger.plans import registry, snapshots
from roadledger.sources.tables import load_tables

BATCH_JOBS = [
    "recent_registrations", "missing_vehicles", "banned_owners", "vehicles_per_owner", "officer_theft_stats",
    "never_fined", "department_owners", "recovery_rate", "ambiguous_plates", "owner_registration_mismatch",
    "officer_activity", "score_audit", "damage_quantiles_by_officer", "find_by_plate", "validate_registry",
    "violation_summary", "check_foreign_keys", "coerce_person_intake", "validate_person_intake",
    "quarantine_fine_batch", "assign_fine_ids", "driver_scores", "automatic_bans", "penalty_replay",
    "banned_owners_after_batch", "ban_expiry_report", "fines_during_ban", "points_over_limit_periods",
    "officer_department_workload", "vehicle_history", "plate_reuse_chains", "missing_vehicle_leads",
]


# These jobs store their result; the plan is that of the rows they store.
STORED = {"validate_registry": lambda spark, folder: validation.validate_registry(load_tables(spark, folder)),
          "quarantine_fine_batch": lambda spark, folder: penalties.quarantine_fine_batch(
              *jobs._t(spark, folder, "fine_batch", "people"))}


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_all_pairs_join_and_no_python(spark, data_root, name):
    text = plan(STORED.get(name, getattr(jobs, name))(spark, str(data_root / "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_bans_cut_by_quarter_are_not_broadcast(spark, data_root):
    assert "BroadcastHashJoin" not in plan(jobs.fines_during_ban(spark, str(data_root / "sf0.001")))


def test_people_without_badge_do_not_share_a_join_key(spark, data_root):
    people = jobs._t(spark, str(data_root / "sf0.001"), "people")[0]
    joins = [line for line in plan(registry.flag_table(people, "people", {})).splitlines() if "Left keys" in line]
    assert any("_badge#" in line for line in joins) and not any("badge_no#" in line for line in joins)


def test_few_shared_keys_meet_the_rows_without_a_shuffle(spark, data_root):
    people = jobs._t(spark, str(data_root / "sf0.001"), "people")[0]
    assert "hashpartitioning" not in plan(registry.flag_table(people, "people", {}))


def test_sound_rows_meet_many_dangling_references_without_a_shuffle(spark, data_root):
    people, fines = jobs._t(spark, str(data_root / "sf0.001"), "people", "fines")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no set of references were small
    try:
        sound, doubtful = registry.sort_out(fines, "fines", {"people": people})
        assert "hashpartitioning" not in plan(sound) and "hashpartitioning" in plan(doubtful)
        assert 0 < doubtful.count() < sound.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan(jobs.missing_vehicles(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,missing)" in text
    thefts_scan = [line for line in text.splitlines() if "ReadSchema" in line and "status" in line]
    assert thefts_scan and "damage" not in thefts_scan[0]


def test_running_score_windows_are_partitioned(spark, data_root):
    text = plan(jobs.automatic_bans(spark, str(data_root / "sf0.001")))
    windows = [line for line in text.splitlines() if line.strip().startswith("Arguments") and "specifiedwindowframe" in line.lower()]
    assert windows and all("driver_id" in w for w in windows)


def test_bucketed_layout_aggregates_without_shuffling_thefts(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    people, thefts = jobs._t(spark, folder, "people", "thefts")
    stored = snapshots.write_bucketed_thefts(spark, thefts, str(tmp_path / "b"), table="thefts_plan_check")
    text = plan(stored.groupBy("officer_id").count())
    assert "Exchange" not in text
    same = sorted(map(tuple, snapshots.bucketed_theft_stats(spark, people, thefts, str(tmp_path / "c"),
                                                            table="thefts_plan_check2").collect()))
    assert same == sorted(map(tuple, jobs.officer_theft_stats(spark, folder).collect()))
