"""Histories and enforcement reports on small cases worked out by hand; all rows are made up."""

import datetime as dt
import random

import pytest

from roadledger import schemas as S
from roadledger.operators import enforcement, histories

D = dt.date


def fine(spark, rows):
    """Fines from (id, driver, points, days, issued_on)."""
    return spark.createDataFrame([(i, d, "o", "r", p, n, day, "x") for i, d, p, n, day in rows], S.FINES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def bans(spark):
    return spark.createDataFrame([
        (1, "A", "o", "r", 10, D(2024, 1, 1)), (2, "A", "o", "r", 9999, D(2024, 1, 5)), (3, "A", "o", "r", 0, D(2024, 1, 2)),
    ], S.BANS)


@pytest.fixture(scope="module")
def registrations(spark):
    """V1 has plate X, gives it to V2, takes Y, and gets X back after V2 has taken Z."""
    given = [("V1", "a", 2001, "X"), ("V1", "b", 2002, "X"), ("V2", "b", 2003, "X"), ("V1", "a", 2005, "Y"),
             ("V2", "c", 2010, "Z"), ("V1", "a", 2012, "X"), ("V3", "d", 2012, "W")]
    return spark.createDataFrame([(i, v, "o", owner, D(year, 6, 1), plate)
                                  for i, (v, owner, year, plate) in enumerate(given, 1)], S.REGISTRATIONS)


def thefts(spark, given):
    return spark.createDataFrame([(i, v, "o", day, "x", 1, status) for i, (v, day, status) in enumerate(given, 1)], S.THEFTS)


def test_fines_during_ban(spark, bans):
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 6), D(2024, 1, 11)]
    fines = fine(spark, [(i, "A", 0, 1, day) for i, day in enumerate(days)] + [(9, "B", 1, 1, days[2])])
    assert [(r[0], r[3], r[4]) for r in rows(enforcement.fines_during_ban(fines, bans))] == [(1, 1, 1), (2, 2, 2), (3, 1, 2)]


def test_fines_during_bans_over_many_quarters(spark):
    rng, first = random.Random(9), D(2019, 11, 20)
    fined = [(i, rng.choice("AB"), 0, 1, first + dt.timedelta(rng.randrange(900))) for i in range(150)]
    banned = [(i, rng.choice("AB"), "o", "r", rng.choice([1, 2, 30, 92, 200, 9999]), first + dt.timedelta(rng.randrange(1000)))
              for i in range(40)]
    want = []
    for i, driver, _, _, day in fined:
        held = [(b[5], b[0]) for b in banned if b[1] == driver and b[5] < day and (b[4] == 9999 or day < b[5] + dt.timedelta(b[4]))]
        if held:
            want.append((i, driver, day, len(held), max(held)[1]))
    assert rows(enforcement.fines_during_ban(fine(spark, fined), spark.createDataFrame(banned, S.BANS))) == sorted(want, key=repr)


def test_ban_expiry(bans):
    early = rows(enforcement.ban_expiry_report(bans, D(2024, 1, 4)))
    assert early == [(1, "A", D(2024, 1, 1), 10, D(2024, 1, 11), 1, D(2024, 1, 11))]
    late = rows(enforcement.ban_expiry_report(bans, D(2024, 1, 10)))
    assert [(r[0], r[4], r[5], r[6]) for r in late] == [(1, D(2024, 1, 11), 2, None), (2, None, 2, None)]
    assert [r[0] for r in rows(enforcement.ban_expiry_report(bans, D(2024, 1, 11)))] == [2]


def test_points_over_limit(spark):
    fines = fine(spark, [(1, "A", 8, 10, D(2024, 1, 1)), (2, "A", 5, 3, D(2024, 1, 5)), (3, "A", 6, 9999, D(2024, 1, 8)),
                         (4, "A", 5, 9999, D(2024, 2, 1)), (5, "B", 10, 9999, D(2024, 1, 1)), (6, "B", 9, 0, D(2024, 1, 1))])
    assert rows(enforcement.points_over_limit_periods(fines)) == [
        ("A", D(2024, 1, 5), D(2024, 1, 10), 14), ("A", D(2024, 2, 1), None, 11)]


def test_plate_reuse_chains(registrations):
    assert rows(histories.plate_reuse_chains(registrations)) == [
        ("X", 1, "V1", D(2001, 6, 1), D(2003, 6, 1)), ("X", 2, "V2", D(2003, 6, 1), D(2010, 6, 1)),
        ("X", 3, "V1", D(2012, 6, 1), None)]


def test_vehicle_history(spark, registrations):
    stolen = thefts(spark, [("V1", D(2000, 1, 1), "found"), ("V1", D(2002, 6, 1), "missing"), ("V9", D(2003, 1, 1), None)])
    got = rows(histories.vehicle_history(registrations, stolen))
    assert [(r[1], r[2], r[3], r[5], r[6], r[7], r[8]) for r in got if r[0] == "V1"] == [
        (1, "theft", 1, None, None, 0, "found"), (2, "registration", 1, "X", "a", 1, None),
        (3, "registration", 2, "X", "b", 2, None), (4, "theft", 2, "X", "b", 2, "missing"),
        (5, "registration", 4, "Y", "a", 3, None), (6, "registration", 6, "X", "a", 3, None)]
    assert len(got) == 10


def test_missing_vehicle_leads(spark, registrations):
    stolen = thefts(spark, [("V1", D(2004, 1, 1), "missing"), ("V2", D(2004, 1, 1), "found")])
    asked = spark.createDataFrame(
        [(1, "X", dt.datetime(2004, 2, 1)), (2, "Y", dt.datetime(2005, 6, 1, 23)), (3, "Y", dt.datetime(2012, 6, 1)),
         (4, None, dt.datetime(2006, 1, 1)), (5, "X", dt.datetime(2013, 1, 1)), (6, "X", dt.datetime(2003, 12, 31))],
        S.PLATE_LOOKUPS)
    # V1 was not re-registered when V2 got its plate, so it still counts as carrying X in 2004.
    assert [r[:3] for r in rows(histories.missing_vehicle_leads(stolen, registrations, asked))] == [
        (1, "lookup", 1), (1, "lookup", 2), (1, "lookup", 5), (1, "registration", 4), (1, "registration", 6)]


def test_theft_networks(spark, registrations):
    stolen = thefts(spark, [("V1", D(2004, 1, 1), "found"), ("V1", D(2005, 1, 1), None), ("V2", D(2004, 1, 1), "found"),
                            ("V3", D(2013, 1, 1), "missing")])
    vehicles = spark.createDataFrame([("V2", "e", "m", "b", "c", 2000, "good", "E")], S.VEHICLES)
    assert rows(histories.theft_networks(stolen, vehicles, registrations)) == [
        *((person, "a", 4, 2, 3) for person in "abc"), ("d", "d", 1, 1, 1), ("e", "a", 4, 2, 3)]
