"""Jobs for clerks, auditors and analysts, against plain versions on small data."""

import datetime as dt
import hashlib
import hmac
import os
import random
from collections import Counter

import pytest

from roadledger import schemas as S
from roadledger.operators import linkage, repairs, sampling, surges
from roadledger.plans import annulments, pseudonyms, summaries
from roadledger.streaming import roadside
from tests import registry_fixture as fx
from tests.registry_fixture import L, P, V


def _one_slip(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_slip_apart_equals_comparing_all(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("a1é", k=rng.randint(0, 5))) for _ in range(120)]
    keys, others = words[:50], words[50:]
    frames = [spark.createDataFrame([(w,) for w in [*own, None]], "k string") for own in (keys, others)]
    got = repairs.one_slip_apart(*frames).collect()
    assert sorted(map(tuple, got)) == sorted({(a, b) for a in keys for b in others if a and b and _one_slip(a, b)})


def _surges(rows):
    """Month by month, for each town."""
    counts = Counter((place.split(",")[-1].strip(), day.year, day.month) for place, day in rows)
    first, last = min(d for _, d in rows), max(d for _, d in rows)
    out = []
    for town in {t for t, _, _ in counts}:
        level, run = 0.0, []
        for k in range((first.year + 3) * 12, last.year * 12 + last.month + 1):
            year, month = k // 12, k % 12 + 1
            if k < last.year * 12 + last.month:
                past = [counts[town, y, month] for y in range(first.year, year)]
                expected, n = sum(past) / len(past), counts[town, year, month]
                level = max(0.0, round(level + (n - expected) / max(expected, 1) ** 0.5 - 0.5, 6))
            else:
                level = 0.0  # after the last month
            if level > 0:
                run.append((dt.date(year, month, 1), n, expected, level))
                continue
            if run and max(r[3] for r in run) > 5:
                top = max(range(len(run)), key=lambda i: run[i][3])
                kept = run[:top + 1]
                out.append((town, run[0][0], run[top][0], sum(r[1] for r in kept), round(sum(r[2] for r in kept), 6)))
            run = []
    return sorted(out)


def test_theft_surges_equal_a_loop(spark):
    rng = random.Random(8)
    rows = [(f"Street {i % 7}, {rng.choice(['Brno', 'Nitra', 'Zilina'])} ", dt.date(2012 + rng.randrange(9), rng.randint(1, 12), 5))
            for i in range(900)]
    rows += [("Quay, Nitra", dt.date(2017, rng.randint(3, 6), 9)) for _ in range(40)] + [("Brno", dt.date(2020, 12, 9))] * 30
    thefts = spark.createDataFrame(rows, "place string, stolen_on date")
    got = sorted((r.town, r.from_month, r.to_month, r.thefts, round(r.expected, 6)) for r in surges.theft_surges(thefts).collect())
    assert got == _surges(rows) and len(got) >= 2
    assert surges.theft_surges(thefts.limit(0)).collect() == []


def test_audit_sample_is_unbiased_and_repeatable(spark):
    rows = [(i, f"d{i % 5}", "o", i % 12, 1, "x", dt.date(2026, 1, 1), "p") for i in range(400)]
    fines = spark.createDataFrame([(r[0], r[1], r[2], "r", r[3], 1, r[6], "p") for r in rows], S.FINES)
    total, group = sum(r[3] for r in rows), sum(r[3] for r in rows if r[1] == "d1")
    totals = []
    for seed in range(12):
        drawn = sampling.audit_sample_of_fines(fines, 100, seed).collect()
        assert len(drawn) == 100 and all(r.points > 0 and r.factor >= 1 for r in drawn)
        totals.append((sum(r.points * r.factor for r in drawn), sum(r.points * r.factor for r in drawn if r.driver_id == "d1")))
    assert sum(t for t, _ in totals) / 12 == pytest.approx(total, rel=0.05)
    assert sum(g for _, g in totals) / 12 == pytest.approx(group, rel=0.2)
    again = sampling.audit_sample_of_fines(fines.repartition(7), 100, 11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, drawn))
    whole = sampling.audit_sample_of_fines(fines, 1000).collect()
    assert len(whole) == sum(r[3] > 0 for r in rows) and {r.factor for r in whole} == {1.0}


def test_distinct_vehicles_of_any_span(spark, data_root, tmp_path):
    tables = [spark.read.parquet(str(data_root / "sf0.001" / f"{t}.parquet")) for t in ("people", "registrations", "thefts")]
    got = summaries.distinct_vehicles_by_year_span(spark, *tables, str(tmp_path)).collect()
    department = {r.person_id: r.department or "" for r in tables[0].collect()}
    seen = [(department.get(r.officer_id, ""), r.registered_on.year, "registered", r.vin) for r in tables[1].collect()]
    seen += [(department.get(r.officer_id, ""), r.stolen_on.year, "stolen", r.vin) for r in tables[2].collect()]
    years, want = sorted({y for _, y, _, _ in seen}), {}
    for a in years:
        for b in years:
            for d, y, kind, vin in seen:
                if a <= y <= b:
                    want.setdefault((d, a, b), {"registered": set(), "stolen": set()})[kind].add(vin)
    assert {(r.department, r.from_year, r.to_year) for r in got} == set(want)
    for r in got:
        for kind in ("registered", "stolen"):
            exact = len(want[r.department, r.from_year, r.to_year][kind])
            assert abs(r[kind] - exact) <= max(2, 0.05 * exact) and (r[kind] == 0) == (exact == 0)


def test_annulled_fines_leave_one_consistent_state(spark, tmp_path):
    def fine(i, driver, officer, points, month):
        return (i, P[driver], P[officer], "speed", points, 30 + i, fx.D(2026, month, 1), "Bridge")

    fines = [fine(1, "P1", "P3", 9, 1), fine(2, "P1", "P3", 3, 2), fine(3, "P1", "P4", 5, 3), fine(4, "P2", "P3", 20, 11), fine(5, "P2", "P4", 2, 4)]
    bans = [*fx.bans_rows(), (9, P["P1"], P["P4"], S.AUTOMATIC_BAN_REASON, 32, fx.D(2026, 2, 1)), (10, P["P2"], P["P3"], S.AUTOMATIC_BAN_REASON, 34, fx.D(2026, 11, 1))]
    folder = fx.write(spark, str(tmp_path / "data"), overrides={
        "fines": spark.createDataFrame(fines, S.FINES), "bans": spark.createDataFrame(bans, S.BANS)})
    root = str(tmp_path / "store")
    got = annulments.annul_officer_fines(spark, folder, root, from_date=fx.D(2026, 2, 1)).collect()
    assert [tuple(r) for r in got] == [(P["P1"], 1, 17, 14, 2, 1)]
    store = annulments.TableStore(spark, root, annulments.STORE_SCHEMAS)
    assert [r.fine_id for r in store.read("annulled_fines").collect()] == [2] and store.read("fines").count() == 4
    scores = {r.person_id: r.score for r in store.read("people").collect()}
    assert scores[P["P1"]] == 14 and scores[P["P2"]] == 4  # P2 had no fine annulled
    automatic = store.read("bans").filter(f"reason = '{S.AUTOMATIC_BAN_REASON}'").collect()
    assert sorted((r.driver_id, r.duration) for r in automatic) == sorted([(P["P1"], 33), (P["P2"], 34)])
    assert store.read("bans").count() == 5 and store.read("bans").select("ban_id").distinct().count() == 5


def test_pseudonyms_are_keyed_and_nothing_else_is_left(spark, tmp_path):
    tables, key = fx.tables(spark, stored_fines=True), b"a key made up for the test"
    got = pseudonyms.pseudonymise_registry(spark, tables, key, str(tmp_path)).collect()
    assert {r.driver for r in got} == {hmac.new(key, P[p].encode(), hashlib.sha256).hexdigest() for p in ("P2", "P7", "P5")}
    assert {r.driver_born for r in got} == {1980}
    store = pseudonyms.TableStore(spark, str(tmp_path), {})
    secrets = {*P.values(), *V.values(), *L.values(), "Tester", "Main Street 1", "ivana@example.org", "secret", 210}
    for name in S.LOAD_ORDER:
        copy = store.read(name)
        assert copy.count() == tables[name].count()
        assert not secrets & {value for row in copy.collect() for value in row}
        assert all(f.endswith(".zstd.parquet") for f in copy.inputFiles())
    with pytest.raises(ValueError):
        pseudonyms.pseudonym(tables["people"]["person_id"], b"short")


def _person(i, first, last, born, address, email):
    return (f"id{i:04d}", first, last, born, address, email)


def test_duplicate_people_despite_slips(spark):
    rng = random.Random(4)
    firsts, lasts = ["Anna", "Boris", "Cyril", "Dana", "Emil", None], ["Novak", "Kral", "Horak", "Maly", "Vesely", "Urban"]
    people = [_person(i, rng.choice(firsts), rng.choice(lasts), dt.date(1950 + rng.randrange(50), rng.randint(1, 12), rng.randint(1, 28)),
                      f"Street {i // 3}", f"p{i}@example.org") for i in range(900)]  # three to an address
    copies = {}
    for i in range(0, 900, 9):
        id_, first, last, born, address, email = people[i]
        last, born = (last[:-1], born) if i % 2 else (last, born.replace(year=born.year + 1))
        copies[f"no{i}"] = id_
        people.append((f"no{i}", first, last, born, *(("Elsewhere", email) if i % 4 < 2 else (address, f"new{i}@example.org"))))
    schema = "person_id string, first_name string, last_name string, birth_date date, address string, email string"
    got = linkage.duplicate_people(spark.createDataFrame(people, schema)).collect()
    right = [r for r in got if copies.get(r.duplicate_id) == r.person_id]
    assert len(right) >= 0.9 * len(copies) and len(right) >= 0.9 * len(got)
    assert all(0.5 <= r.probability <= 1 for r in got)


def test_alert_comes_whichever_is_first_and_only_once(spark, tmp_path):
    asked = [(1, L["L5"], dt.datetime(2026, 12, 1)), (2, L["L4"], dt.datetime(2026, 12, 1)), (3, None, dt.datetime(2026, 12, 2)),
             (4, L["L5"], dt.datetime(2026, 12, 9))]
    stolen = [(1, V["V4"], P["P4"], fx.D(2026, 11, 30), "x", 1, "missing"), (2, V["V4"], P["P4"], fx.D(2026, 12, 5), "x", 1, "missing"),
              (3, V["V6"], P["P4"], fx.D(2026, 1, 1), "x", 1, "missing"), (4, V["V5"], P["P4"], fx.D(2026, 12, 1), "x", 1, "found")]
    registry, out = fx.tables(spark), str(tmp_path / "out")
    bans = spark.createDataFrame([(1, P["P3"], P["P4"], "x", 5, fx.D(2026, 11, 28))], S.BANS)

    def run(questions, thefts, part):
        for name, rows, schema in (("asked", questions, S.PLATE_LOOKUPS), ("stolen", thefts, S.THEFTS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(str(tmp_path), name, f"part={part}"))
        streams = [spark.readStream.schema(schema).parquet(os.path.join(str(tmp_path), name, "*"))
                   for name, schema in (("asked", S.PLATE_LOOKUPS), ("stolen", S.THEFTS))]
        return roadside.run_roadside_stream(spark, *streams, registry["registrations"], bans, out)

    def now(stores):
        return {r.lookup_id: (r.vehicles, r.missing, r.banned_owners) for r in roadside.current_answers(*stores).collect()}

    first = run(asked[:2], stolen[1:3], 0)
    assert now(first) == {1: (1, [], [P["P3"]]), 2: (1, [], [])}
    second = run(asked[2:], [stolen[0], stolen[3]], 1)  # the report comes after question 1
    assert now(second) == {1: (1, [V["V4"]], [P["P3"]]), 2: (1, [], []), 3: (0, [], []), 4: (1, [V["V4"]], [])}
    pairs = [(r.lookup_id, r.theft_id) for r in second[1].read("alerts").collect()]
    assert sorted(pairs) == [(1, 1), (4, 1), (4, 2)]
