"""Corrections and searches through past owners, against plain versions on small data."""

import random

import numpy as np
import pytest

from roadledger import schemas as S
from roadledger.operators import suspicion
from roadledger.plans import repair
from roadledger.sources.store import TableStore
from tests import registry_fixture as fx
from tests.registry_fixture import L, V


def _walks(links, missing, steps=400):
    """Expected ends of the walks at each person, move by move."""
    people, vins = sorted({p for p, _ in links}), sorted({v for _, v in links})
    joined = np.zeros((len(people), len(vins)))
    for p, v in links:
        joined[people.index(p), vins.index(v)] = 1
    at = np.array([float(v in missing) for v in vins])
    ends = np.zeros(len(people))
    for _ in range(steps):
        owners = joined @ (0.5 * at / joined.sum(axis=0))
        ends += 0.5 * owners
        at = joined.T @ (0.5 * owners / joined.sum(axis=1))
    return {p: e for p, e in zip(people, ends, strict=True) if e > 0}


def test_suspicion_scores_equal_walks(spark):
    rng = random.Random(6)
    links = {(f"p{rng.randrange(40)}", f"v{rng.randrange(45)}") for _ in range(70)}
    links |= {(f"q{i + k}", f"w{i}") for i in range(12) for k in (0, 1)}  # a long chain
    links |= {("dealer", f"v{i}") for i in range(0, 45, 3)}
    missing = {"v3", "v7", "v20", "w0", "unowned"}
    rows = sorted(links)
    vehicles = spark.createDataFrame([*rows[::2], (None, "v3"), ("p1", None)], "owner_id string, vin string")
    registrations = spark.createDataFrame([*rows[1::2], *rows[:9]], "owner_id string, vin string")
    thefts = spark.createDataFrame(
        [(v, "missing") for v in sorted(missing)] * 2 + [("v9", "found"), ("v10", "Missing"), ("v11", None)], "vin string, status string")
    got = {r.person_id: r.score for r in suspicion.network_suspicion_scores(thefts, vehicles, registrations).collect()}
    assert got == pytest.approx(_walks(links, missing), rel=0.001)
    assert sum(got.values()) == pytest.approx(4 / 3, rel=0.001)
    assert suspicion.network_suspicion_scores(thefts.limit(0), vehicles, registrations).count() == 0


def test_corrected_registry_loses_fewer_rows(spark, tmp_path):
    tables = fx.tables(spark)
    slips = {  # made up for the test
        V["V1"]: " " + V["V1"].lower(),  # tidied
        V["V2"]: V["V2"][:-1] + "O",  # one character from a number that thefts name
        V["V4"]: V["V4"][:-2] + "OO",  # two characters away
    }
    vehicles = [(slips.get(r[0], r[0]), *r[1:]) for r in fx.vehicles_rows()]
    vehicles += [(V["V5"].lower(), *vehicles[4][1:])]  # the tidy value is taken
    registrations = [(*r[:5], "ab1 00cd" if r[5] == L["L1"] else r[5]) for r in fx.registrations_rows()]
    registrations[1] = (registrations[1][0], slips[V["V1"]], *registrations[1][2:])
    thefts = [(*r[:6], " Missing\n" if r[0] == 1 else "lost" if r[0] == 2 else r[6]) for r in fx.thefts_rows()]
    tables |= {"vehicles": spark.createDataFrame(vehicles, S.VEHICLES), "thefts": spark.createDataFrame(thefts, S.THEFTS),
               "registrations": spark.createDataFrame(registrations, S.REGISTRATIONS)}
    got = repair.repair_registry(spark, tables, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted([
        ("vehicles", slips[V["V1"]], "vin", slips[V["V1"]], V["V1"]), ("vehicles", slips[V["V2"]], "vin", slips[V["V2"]], V["V2"]),
        ("registrations", "2", "vin", slips[V["V1"]], V["V1"]), ("registrations", "1", "plate", "ab1 00cd", L["L1"]),
        ("thefts", "1", "status", " Missing\n", "missing")])
    corrected = TableStore(spark, str(tmp_path / "corrected"), S.REGISTRY_SCHEMAS)
    assert all(corrected.read(name).count() == tables[name].count() for name in S.LOAD_ORDER)
    loaded = TableStore(spark, str(tmp_path / "registry"), {})
    assert {r.vin for r in loaded.read("vehicles").collect()} == {V[v] for v in ("V1", "V2", "V3", "V5", "V6")}
    assert {r.registration_id for r in loaded.read("registrations").collect()} == {1, 2, 3, 4, 6, 7}
    assert ("thefts", "2", "enum") in {(r.table_name, r.row_key, r.rule) for r in loaded.read("violations").collect()}
