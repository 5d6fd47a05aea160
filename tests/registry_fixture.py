"""A small, clean registry built in code; all of it was made up for the tests.

Seven people, six vehicles, seven registrations, five thefts, four new fines
and three manual bans, with the relationships the reports are checked against.
"""

from __future__ import annotations

import datetime as dt
import os

from roadledger import schemas as S

D = dt.date

# Labels P1..P7 are people, V1..V6 vehicles, L1..L7 plates.
P = {
    "P1": "7705121010", "P2": "8211302020", "P3": "6908213030", "P4": "9103174040",
    "P5": "8806255050", "P6": "7301096060", "P7": "9912317070",
}
V = {f"V{i}": f"{i}AAAAAAAAAA00000{i}" for i in range(1, 7)}
L = {f"L{i}": f"AB{i}00CD" for i in range(1, 8)}
MODEL = {"V1": "Tern", "V2": "Heron", "V3": "Stork", "V4": "Finch", "V5": "Crane", "V6": "Swift"}


def person(label, first, kind, badge=None, rank=None, dept=None, licence="B", score=0):
    return (P[label], first, "Tester", D(1980, 1, 1), "Main Street 1", f"{first.lower()}@example.org",
            "secret", licence, score, badge, rank, dept, kind)


def people_rows():
    return [
        person("P1", "Ivana", "citizen"),
        person("P2", "Jan", "citizen", score=4),
        person("P3", "Klara", "officer", 210, "inspector", "traffic"),
        person("P4", "Leo", "officer", 211, "cadet", "harbour"),
        person("P5", "Mira", "citizen", licence=None),
        person("P6", "Nora", "officer", 212, "captain", "traffic"),
        person("P7", "Oto", "citizen"),
    ]


def vehicle(label, owner, year):
    return (V[label], P[owner], MODEL[label], "sedan", "red", year, "good", "EURO6")


def vehicles_rows():
    return [vehicle("V1", "P1", 2008), vehicle("V2", "P1", 2021), vehicle("V3", "P1", 1999),
            vehicle("V4", "P3", 2016), vehicle("V5", "P6", 2001), vehicle("V6", "P7", 2012)]


def registrations_rows():
    """V1 was P2's before it was P1's; every other vehicle was registered once."""
    rows = [("V1", "P4", "P2", 2009), ("V1", "P4", "P1", 2015), ("V2", "P3", "P1", 2021), ("V3", "P4", "P1", 2003),
            ("V4", "P4", "P3", 2017), ("V5", "P3", "P6", 2005), ("V6", "P4", "P7", 2013)]
    return [(i, V[v], P[officer], P[owner], D(year, 9, i), L[f"L{i}"])
            for i, (v, officer, owner, year) in enumerate(rows, 1)]


def thefts_rows():
    rows = [("V2", "P4", 4000, "missing"), ("V2", "P4", 800, "found"), ("V6", "P6", 1500, "found"),
            ("V1", "P4", 300, "missing"), ("V4", "P6", 0, "missing")]
    return [(i, V[v], P[o], D(2022, 2 * i, 11), "Car park", damage, status)
            for i, (v, o, damage, status) in enumerate(rows, 1)]


def fine_batch_rows():
    rows = [("P2", 7, 365), ("P7", 10, 90), ("P2", 0, 30), ("P5", 3, 730)]
    return [(i, 1, dt.datetime(2026, 11, 1, 8, i), P[driver], P["P3"], "no lights", points, days, D(2026, 10, 20 + i),
             "Bridge") for i, (driver, points, days) in enumerate(rows)]


def bans_rows():
    return [(1, P["P6"], P["P3"], "unsafe load", 120, D(2024, 6, 2)),
            (2, P["P1"], P["P4"], "no insurance", 365, D(2025, 1, 15)),
            (3, P["P1"], P["P3"], "blocked a tram", 365, D(2025, 8, 30))]


def fines_rows():
    """The new fines once recorded (ids 1-4)."""
    return [(i + 1, r[3], r[4], r[5], r[6], r[7], r[8], r[9]) for i, r in enumerate(fine_batch_rows())]


def plate_lookup_rows():
    return [(1, L["L5"], dt.datetime(2026, 12, 1)), (2, "ZZ999ZZ", dt.datetime(2026, 12, 2))]


def person_intake_rows():
    names = [f.name for f in S.PEOPLE.fields]
    return [(1, "8107071234", "Gita", "Tester", "1981-07-07", "Main Street 2", "gita@example.org", "pw",
             "B", None, None, None, None, "citizen", [n for n in names if n != "score"])]


def tables(spark, stored_fines: bool = False) -> dict:
    out = {
        "people": spark.createDataFrame(people_rows(), S.PEOPLE),
        "vehicles": spark.createDataFrame(vehicles_rows(), S.VEHICLES),
        "registrations": spark.createDataFrame(registrations_rows(), S.REGISTRATIONS),
        "thefts": spark.createDataFrame(thefts_rows(), S.THEFTS),
        "fines": spark.createDataFrame(fines_rows() if stored_fines else [], S.FINES),
        "bans": spark.createDataFrame(bans_rows(), S.BANS),
        "fine_batch": spark.createDataFrame(fine_batch_rows(), S.FINE_BATCH),
        "plate_lookups": spark.createDataFrame(plate_lookup_rows(), S.PLATE_LOOKUPS),
        "person_intake": spark.createDataFrame(person_intake_rows(), S.PERSON_INTAKE),
    }
    return out


def write(spark, folder: str, stored_fines: bool = False, overrides: dict | None = None) -> str:
    """Write the fixture as ``<name>.parquet`` folders; returns the folder."""
    frames = tables(spark, stored_fines)
    frames.update(overrides or {})
    for name, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
