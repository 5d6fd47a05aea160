"""Accept and reject cases for each registry rule."""

import pytest
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.operators import intake, penalties, validation
from tests import registry_fixture as fx
from tests.registry_fixture import P, V


def _fails(spark, values, predicate):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.f for r in df.select(predicate(F.col("v")).alias("f")).collect()]


@pytest.mark.parametrize("pattern,accept,reject", [
    (S.BIRTH_NUMBER_PATTERN, ["8001011234", "800101/123", "8002311234"],
     ["8051011234", "8013011234", "8001001234", "80010112", "8001011234\n"]),
    (S.EMAIL_PATTERN, ["a.b1@example.org", "..@x.y", "a\\b@x.y"],
     ["a_b@x.org", "a+b@x.org", "a@x1.org", "a@x.co.uk"]),
    (S.VIN_PATTERN, ["1AAAAAAAAAA000001", "1IOQAAAAAAA000001"],
     ["WAAAAAAAAAA000001", "1AAAAAAAAAA00000X", "1aaaaaaaaaa000001"]),
    (S.PLATE_PATTERN, ["AB123CD", "7"], ["ABCDEF", "AG123CD", "ab123cd", "AB 123", "AB123\n", ""]),
])
def test_patterns(spark, pattern, accept, reject):
    assert _fails(spark, accept, lambda c: R.breaks_pattern(c, pattern)) == [False] * len(accept)
    assert _fails(spark, reject, lambda c: R.breaks_pattern(c, pattern)) == [True] * len(reject)
    assert _fails(spark, [None], lambda c: R.breaks_pattern(c, pattern)) == [False]


def test_width_counts_bytes(spark):
    # six two-byte letters are 12 bytes: over a 10-byte limit
    assert _fails(spark, ["ŠŠŠŠŠŠ", "abcdefghij", None], lambda c: R.over_bytes(c, 10)) == [True, False, False]


def _people(spark, changes):
    rows = []
    for label, update in changes:
        base = list(fx.person(label, "Anna", "citizen"))
        for i, v in update.items():
            base[i] = v
        rows.append(tuple(base))
    return spark.createDataFrame(rows, S.PEOPLE)


KIND, BADGE, RANK, DEPT, FIRST = 12, 9, 10, 11, 1


def test_people_rules(spark):
    people = _people(spark, [
        ("P1", {FIRST: ""}),                               # empty first name: required
        ("P2", {RANK: "private"}),                         # citizen with a rank
        ("P3", {KIND: "officer", BADGE: 7, RANK: "major"}),  # officer without a department
        ("P4", {KIND: "Officer"}),                         # kind in another spelling
        ("P5", {KIND: "officer", BADGE: 8, RANK: "major", DEPT: "traffic"}),
        ("P6", {KIND: "officer", BADGE: 8, RANK: "major", DEPT: "traffic"}),
    ])
    got = {(r.row_key, r.column_name, r.rule) for r in validation.validate_registry({"people": people}).collect()}
    assert (P["P1"], "first_name", "required") in got
    assert (P["P2"], "kind", "officer_fields") in got
    assert (P["P3"], "kind", "officer_fields") in got
    assert (P["P4"], "kind", "enum") in got and (P["P4"], "kind", "officer_fields") in got
    assert (P["P5"], "badge_no", "unique") in got and (P["P6"], "badge_no", "unique") in got
    assert not any(k == P["P5"] and r != "unique" for k, _, r in got)


def test_null_badges_may_repeat(spark):
    people = _people(spark, [("P1", {}), ("P2", {})])
    assert validation.check_unique_badge(people).count() == 0


def test_damage_zero_passes_negative_fails(spark):
    rows = [(1, V["V1"], P["P1"], fx.D(2020, 1, 1), "x", 0, "found"),
            (2, V["V1"], P["P1"], fx.D(2020, 1, 1), "x", -1, "found")]
    thefts = spark.createDataFrame(rows, S.THEFTS)
    assert [r.row_key for r in validation.check_non_negative({"thefts": thefts}).collect()] == ["2"]


def test_primary_key_with_and_without_slash(spark):
    people = _people(spark, [("P1", {0: "800101/1234"}), ("P2", {0: "8001011234"}), ("P3", {0: "8001011234"})])
    got = sorted(r.row_key for r in validation.check_primary_key({"people": people}).collect())
    assert got == ["8001011234"]


def _batch(spark, rows):
    full = [(i, 1, fx.dt.datetime(2026, 11, 1, 0, 0, i), d, o, "speed", pts, 30, fx.D(2021, 1, 1), "Road")
            for i, (d, o, pts) in enumerate(rows)]
    return spark.createDataFrame(full, S.FINE_BATCH)


def test_bans_from_second_and_third_fine(spark):
    people = fx.tables(spark)["people"]
    batch = _batch(spark, [(P["P1"], P["P2"], 10), (P["P1"], P["P2"], 1), (P["P1"], P["P2"], 0)])
    assert sorted(r.arrival_seq for r in penalties.automatic_bans(people, batch).collect()) == [1, 2]


def test_null_score_never_bans(spark):
    people = _people(spark, [("P1", {8: None}), ("P2", {})])
    batch = _batch(spark, [(P["P1"], P["P2"], 50)])
    assert penalties.automatic_bans(people, batch).count() == 0
    scores = {r.person_id: r.score for r in penalties.driver_scores(people, batch).collect()}
    assert scores[P["P1"]] is None


def test_unknown_officer_is_quarantined_and_scores_nothing(spark):
    people = fx.tables(spark)["people"]
    batch = _batch(spark, [(P["P1"], "0000000000", 20), (P["P1"], P["P2"], -1), (P["P1"], P["P2"], 3)])
    q = {r.arrival_seq: r.rules for r in penalties.quarantine_fine_batch(batch, people).collect()}
    assert q == {0: ["foreign_key"], 1: ["non_negative"]}
    scores = {r.person_id: r.score for r in penalties.driver_scores(people, batch).collect()}
    assert scores[P["P1"]] == 3


def test_resent_copies_count_once(spark):
    people = fx.tables(spark)["people"]
    batch = _batch(spark, [(P["P1"], P["P2"], 6)])
    twice = batch.unionByName(batch)
    scores = {r.person_id: r.score for r in penalties.driver_scores(people, twice).collect()}
    assert scores[P["P1"]] == 6


def test_coerce_intake_values(spark):
    names = [f.name for f in S.PEOPLE.fields]
    base = ["8107071234", "Gita", "Tester", "1981-07-07", "Street 2", "g@example.org", "pw", "B",
            "0", None, None, None, "citizen"]
    cases = [("2.5", "1981-07-07"), (" 4", "07.07.1981"), ("abc", "1980-02-30"), ("", ""), ("-2.5", "unknown")]
    rows = []
    for i, (score, birth) in enumerate(cases):
        values = list(base)
        values[8], values[3] = score, birth
        rows.append((i, *values, names))
    typed = {r.intake_seq: (r.score, r.birth_date, r.cast_failures) for r in
             intake.coerce_person_intake(spark.createDataFrame(rows, S.PERSON_INTAKE)).collect()}
    assert typed[0] == (3, fx.D(1981, 7, 7), [])
    assert typed[1] == (4, None, ["birth_date"])
    assert typed[2] == (None, None, ["birth_date", "score"])
    assert typed[3] == (None, None, [])
    assert typed[4] == (-3, None, ["birth_date"])


def test_defaults_keep_explicit_null(spark):
    names = [f.name for f in S.PEOPLE.fields]
    values = ["8107071234", "Gita", "Tester", "1981-07-07", "Street 2", "g@example.org", "pw", "B",
              None, None, None, None, "citizen"]
    rows = [(0, *values, [n for n in names if n != "score"]), (1, *values, names)]
    typed = intake.coerce_person_intake(spark.createDataFrame(rows, S.PERSON_INTAKE))
    got = {r.intake_seq: r.score for r in intake.apply_person_defaults(typed).collect()}
    assert got == {0: 0, 1: None}


def test_fines_count_in_arrival_order_not_date_order(spark):
    people = fx.tables(spark)["people"]
    rows = [(i, 1, fx.dt.datetime(2026, 11, 1, 0, 0, i), P["P1"], P["P6"], "speed", pts, 30,
             fx.D(2025 - i, 1, 1), "Road") for i, pts in enumerate([6, 5, 0])]  # later arrivals carry older dates
    batch = spark.createDataFrame(rows, S.FINE_BATCH)
    assert sorted(r.arrival_seq for r in penalties.automatic_bans(people, batch).collect()) == [1, 2]


def test_a_citizen_may_record_a_fine(spark):
    people = fx.tables(spark)["people"]
    batch = _batch(spark, [(P["P1"], P["P6"], 1)])  # P6 is a citizen
    assert penalties.quarantine_fine_batch(batch, people).count() == 0
