"""The nightly run, intake order and interrupted recording on the small registry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.operators import intake
from roadledger.plans import fines, nightly
from roadledger.sources.store import TableStore
from tests import registry_fixture as fx
from tests.registry_fixture import P


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nightly_run_and_rerun(spark, tmp_path):
    folder, home = fx.write(spark, str(tmp_path / "data")), str(tmp_path / "home")
    want = sorted([
        (P["P1"], False, 0, 0, 2, 3), (P["P2"], False, 11, 2, 2, 0), (P["P3"], False, 0, 0, 0, 1),
        (P["P4"], False, 0, 0, 0, 0), (P["P5"], False, 3, 1, 0, 0), (P["P6"], False, 0, 0, 1, 1),
        (P["P7"], False, 10, 1, 0, 1), ("8107071234", True, 0, 0, 0, 0)])
    assert rows(nightly.nightly_registry_run(spark, folder, home)) == want
    assert rows(nightly.nightly_registry_run(spark, folder, home)) == want
    store = TableStore(spark, home, nightly.STORE_SCHEMAS)
    assert {name: store.read(name).count() for name in [
        "people", "fines", "bans", "missing_thefts", "never_fined", "banned_owners", "violations"]} == {
        "people": 8, "fines": 4, "bans": 5, "missing_thefts": 3, "never_fined": 5, "banned_owners": 2, "violations": 0}


def test_intake_order_decides(spark):
    """The second record loses its badge, so the third may have its id."""
    given = [(1, "A", 1), (2, "B", 1), (3, "B", 2), (4, "A", None), (5, "C", None)]
    table = spark.createDataFrame(given, "intake_seq long, person_id string, badge_no long")
    assert [r[0] for r in rows(intake.first_comers(table))] == [1, 3, 5]


def test_person_intake_rules(spark):
    first = fx.person_intake_rows()[0]
    typed = [first, (2, *first[1:]),
             (3, "8208081234", *first[2:6], "nope", *first[7:9], "abc", *first[10:14], [*first[14], "score"])]
    people = fx.tables(spark)["people"]
    table = spark.createDataFrame(typed, S.PERSON_INTAKE)
    assert rows(intake.validate_person_intake(table, people)) == [
        (2, "person_id", "primary_key"), (3, "email", "email"), (3, "score", "cast")]
    screened = intake.screen_person_intake(table, people).select("intake_seq", "accepted", "rules")
    assert rows(screened) == [(1, True, []), (2, False, ["primary_key"]), (3, False, ["cast", "email"])]


def test_delivery_batches_survive_a_stop(spark, tmp_path, monkeypatch):
    """The second delivery arrived first; the run stops before scores are folded into people."""
    moved = fx.tables(spark)["fine_batch"].withColumn("batch_no", F.when(F.col("arrival_seq") < 1, 2).otherwise(1))
    folder = fx.write(spark, str(tmp_path / "data"), overrides={"fine_batch": moved})
    home = str(tmp_path / "home")

    def stop(store):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(fines, "fold_score_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            fines.record_fines_in_batches(spark, folder, home)
    want = sorted([(P["P2"], 11, 1), (P["P7"], 10, 0), (P["P5"], 3, 0)])
    assert rows(fines.record_fines_in_batches(spark, folder, home)) == want
    assert rows(fines.record_fines_in_batches(spark, folder, home)) == want
    store = fines.open_store(spark, home)
    assert store.read("fines").count() == 4
    # In batch order P2's fine of 0 points comes first, on a score of 4.
    scores = {r.arrival_seq: (r.new_score, r.banned) for r in store.read("recorded_fines").collect()}
    assert scores[2] == (4, False) and scores[0] == (11, True)
    assert store.read("fines").agg(F.max("issued_on")).first()[0] == dt.date(2026, 10, 23)
