"""Typing raw text to declared types, and defaults for omitted columns."""

from roadledger import schemas as S
from roadledger.functions.casting import apply_defaults, coerce_types


def test_coerce_vehicle_text(spark):
    raw = spark.createDataFrame(
        [("1AAAAAAAAAA000001", "8001011111", "Alpha", "van", "red", " 2003 ", "good", "EURO6"),
         ("1AAAAAAAAAA000002", "", "Beta", "van", "red", "19x9", "good", "EURO6"),
         ("1AAAAAAAAAA000003", "8001011111", "Gamma", "van", "red", "1999.5", "good", "")],
        "vin string, owner_id string, model string, body_type string, colour string, "
        "built_year string, condition string, emission_class string")
    typed = {r.vin: (r.owner_id, r.built_year, r.emission_class, r.cast_failures)
             for r in coerce_types(raw, S.VEHICLES).collect()}
    assert typed["1AAAAAAAAAA000001"] == ("8001011111", 2003, "EURO6", [])
    assert typed["1AAAAAAAAAA000002"] == (None, None, "EURO6", ["built_year"])
    assert typed["1AAAAAAAAAA000003"] == ("8001011111", 2000, None, [])


def test_defaults_only_for_omitted_columns(spark):
    rows = [("x", None, 5, ["vin", "owner_id"]), ("y", "z", None, ["vin"])]
    df = spark.createDataFrame(rows, "vin string, owner_id string, built_year int, given array<string>")
    schema = S.VEHICLES.__class__([S.VEHICLES["vin"], S.VEHICLES["owner_id"], S.VEHICLES["built_year"]])
    got = {r.vin: (r.owner_id, r.built_year) for r in apply_defaults(df, schema, {"built_year": 1900}).collect()}
    assert got == {"x": (None, 1900), "y": (None, 1900)}
