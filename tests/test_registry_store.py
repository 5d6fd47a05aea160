"""Loading, reloading and appending to the stored registry."""

import os

import pytest

from roadledger import jobs
from roadledger import schemas as S
from roadledger.operators import reports, validation
from roadledger.plans import deliveries, registry
from tests import registry_fixture as fx
from tests.registry_fixture import P, V


def _multiset(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_reload_gives_the_same_state(spark, tmp_path):
    folder = fx.write(spark, str(tmp_path / "data"))
    out = str(tmp_path / "registry")
    first = _multiset(registry.load_registry(spark, folder, out))
    store = registry.open_registry(spark, out)
    before = {t: _multiset(store.read(t)) for t in S.LOAD_ORDER}
    second = _multiset(registry.load_registry(spark, folder, out))
    again = registry.open_registry(spark, out)
    assert first == second
    assert {t: _multiset(again.read(t)) for t in S.LOAD_ORDER} == before
    assert again.version() == 2


def test_child_of_rejected_parent_is_rejected(spark, tmp_path):
    rows = list(fx.people_rows())
    rows[0] = tuple(list(rows[0])[:5] + ["not an email"] + list(rows[0])[6:])  # P1's email breaks the rule
    folder = fx.write(spark, str(tmp_path / "data"),
                      overrides={"people": spark.createDataFrame(rows, S.PEOPLE)})
    counts = {r.table_name: (r.rows_read, r.rows_rejected)
              for r in registry.load_registry(spark, folder, str(tmp_path / "out")).collect()}
    assert counts["people"] == (7, 1)
    assert counts["vehicles"] == (6, 3)  # V1, V2 and V3 belong to P1
    assert counts["registrations"] == (7, 4)  # theirs, and the earlier one of V1
    store = registry.open_registry(spark, str(tmp_path / "out"))
    rules = {(r.table_name, r.row_key, r.column_name, r.rule) for r in store.read("violations").collect()}
    assert ("people", P["P1"], "email", "email") in rules
    assert ("vehicles", V["V1"], "owner_id", "foreign_key") in rules


def test_values_that_share_a_bit_are_told_apart(spark, data_root, monkeypatch):
    people, thefts, vehicles = jobs._t(spark, str(data_root / "sf0.001"), "people", "thefts", "vehicles")
    parents = {"people": people.filter("kind = 'officer'"), "vehicles": vehicles.filter("built_year > 2000")}
    usual = _multiset(registry.flag_table(thefts, "thefts", parents))
    monkeypatch.setattr(validation, "FILTER_BITS", 2)
    assert _multiset(registry.flag_table(thefts, "thefts", parents)) == usual
    assert len(usual) == thefts.count()


def test_possible_members_leave_out_no_member_and_no_null(spark):
    rows = spark.createDataFrame([(n if n % 10 else None,) for n in range(1000)], "n long")
    found, possible = validation.with_possible_members(rows, {"n": rows.filter("n % 7 = 0").toDF("reference")})
    got = {r.n for r in found.filter(possible).collect()}
    assert {n for n in range(1000) if n % 7 == 0 and n % 10} <= got and None not in got and len(got) < 200
    assert found.count() == 1000


def test_sound_rows_are_written_only_to_the_store(spark, data_root, tmp_path, monkeypatch):
    staged, kept = registry.staged, []
    monkeypatch.setattr(registry, "staged", lambda rows: kept.append(staged(rows)) or kept[-1])
    counts = registry.load_registry(spark, str(data_root / "sf0.001"), str(tmp_path / "registry")).collect()
    whole_rows = sum(rows.count() for rows in kept if len(rows.columns) > 2)
    assert sum(r.rows_rejected for r in counts) <= whole_rows < sum(r.rows_read for r in counts) / 2


def test_append_validated_keeps_good_rows_only(spark, tmp_path):
    folder = fx.write(spark, str(tmp_path / "data"))
    out = str(tmp_path / "registry")
    registry.load_registry(spark, folder, out)
    store = registry.open_registry(spark, out)
    new = spark.createDataFrame([
        ("7AAAAAAAAAA000007", P["P1"], "Zeta", "van", "blue", 2020, "new", "EURO6"),   # good
        (V["V1"], P["P1"], "Copy", "van", "blue", 2020, "new", "EURO6"),               # key already stored
        ("8AAAAAAAAAA000008", "0000000000", "Eta", "van", "blue", 2020, "new", "EURO6"),  # unknown owner
        ("9aaaaaaaaaa000009", P["P2"], "Theta", "van", "blue", 19999, "new", "EURO6"),  # bad VIN, year too wide
    ], S.VEHICLES)
    accepted, rejected = registry.append_validated(store, "vehicles", new)
    assert [r.vin for r in accepted.collect()] == ["7AAAAAAAAAA000007"]
    got = {r.row_key: r.rules for r in rejected.collect()}
    assert got == {V["V1"]: ["primary_key"], "8AAAAAAAAAA000008": ["foreign_key"],
                   "9aaaaaaaaaa000009": ["vin", "width"]}
    after = registry.open_registry(spark, out)
    assert after.read("vehicles").count() == 7
    assert after.read("rejections").count() == 3
    assert os.path.isdir(out)


def test_first_valid_row_of_each_key_is_appended(spark, tmp_path):
    folder = fx.write(spark, str(tmp_path / "data"))
    registry.load_registry(spark, folder, str(tmp_path / "registry"))
    store = registry.open_registry(spark, str(tmp_path / "registry"))

    def person(order, id_, badge, first="Ada"):
        kind = ("officer", "cadet", "harbour") if badge else ("citizen", None, None)
        return (id_, first, "Tester", fx.D(1980, 1, 1), "Main Street 1", "a@example.org", "pw", None, 0, badge,
                kind[1], kind[2], kind[0], order)

    new = [person(1, "8001011111", 900, first=None), person(2, "8001011111", 901), person(3, "8001011111", None),
           person(4, "8001012222", 901), person(5, "8001012222", 902), person(6, P["P1"], None)]
    schema = S._struct(*((f.name, f.dataType) for f in S.PEOPLE.fields), ("sent", S.L))
    accepted, rejected = registry.append_validated(store, "people", spark.createDataFrame(new, schema), order="sent")
    assert sorted((r.person_id, r.badge_no) for r in accepted.collect()) == [("8001011111", 901), ("8001012222", 902)]
    assert sorted((r.row_key, r.rules) for r in rejected.collect()) == sorted([
        ("8001011111", ["required"]), ("8001011111", ["primary_key"]), ("8001012222", ["unique"]), (P["P1"], ["primary_key"])])


def _one_by_one(stored, sent, officers, vins):
    """Decisions of a plain loop over the sent thefts."""
    taken, out = set(stored), {}
    for number, theft_id, vin, officer, status in sent:
        rules = {"enum"} if status not in ("found", "missing") else set()
        rules |= {"foreign_key"} if officer not in officers or vin not in vins else set()
        rules |= {"primary_key"} if theft_id in taken else set()
        stored_in = out.get(str(theft_id), (None, None))[0]
        if not rules:
            taken.add(theft_id)
            stored_in = number
        out[str(theft_id)] = (stored_in, sorted(rules))
    return out


@pytest.mark.parametrize("column", ["officer_id", "vin"])
def test_office_deliveries(spark, tmp_path, column):
    day = fx.D(2026, 3, 1)
    late = [(10, V["V1"], P["P4"], day, "Quay", 5, "Missing "), (11, V["V1"], P["P4"], day, "Quay", 5, "missing"),
            (12, V["V2"], "unknown", day, "Quay", 5, "found"), (13, V["V3"], P["P6"], day, "Quay", 5, "lost")]
    thefts = spark.createDataFrame([*fx.thefts_rows(), *late], S.THEFTS)
    folder, root = fx.write(spark, str(tmp_path / "data"), overrides={"thefts": thefts}), str(tmp_path / "registry")
    got = deliveries.append_office_delivery(spark, folder, root, organised_by=column).filter("table_name = 'thefts'")
    tidy = [(r[0], r[1], r[2], r[6].strip().lower()) for r in late]
    sent = [(1, r[0], r[1], r[2], r[6]) for r in late] + [(2, *r) for r in tidy]
    assert {r.row_key: (r.delivery, r.rules) for r in got.collect()} == _one_by_one(range(1, 6), sent, P.values(), V.values())
    store = registry.open_registry(spark, root)
    assert store.read("thefts").count() == 7
    deliveries.append_office_delivery(spark, folder, root, organised_by=column)
    again = registry.open_registry(spark, root)
    assert again.read("thefts").count() == 7 and again.read("registrations").count() == 7
    stored, plain = (reports.officer_theft_stats(again.read("people"), t) for t in (again.read("thefts"), thefts.filter("theft_id NOT IN (12, 13)")))
    assert _multiset(stored) == _multiset(plain)


def test_found_violations_and_quarantined_fines_are_stored(spark, data_root):
    folder = str(data_root / "sf0.001")
    for job in (jobs.validate_registry, jobs.quarantine_fine_batch):
        rows = job(spark, folder)
        assert rows.count() > 0 and all("/seg-" in f for f in rows.inputFiles())
