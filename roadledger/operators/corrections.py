"""Correcting misspelt plates, kinds, statuses and vehicle numbers, so that fewer rows are lost.

A value that fails its rule is first tidied: blanks go and letters get the usual
case.  A vehicle number that still fails may be one replaced character away from a
number that registrations or thefts name and no vehicle has.  A number is only
given to a vehicle if no other could claim it.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.operators.repairs import one_slip_apart
from roadledger.sources.workspace import staged

_BLANKS = " \t\r\n"
_ENUMS = {(table, column): values for table, column, values in S.ENUM_RULES}


def in_capitals(value: Column) -> Column:
    return F.translate(value, ascii_lowercase + _BLANKS, ascii_uppercase)


def in_small_letters(value: Column) -> Column:
    return F.translate(value, ascii_uppercase + _BLANKS, ascii_lowercase)


def _bad_vin(value: Column) -> Column:
    return R.breaks_pattern(value, S.VIN_PATTERN)


def _tidied(table: str, column: str) -> Column | None:
    """The tidy value of a failing plate, kind or status if that passes, else NULL."""
    value = F.col(column)
    if column == "plate":
        tidy = in_capitals(value)
        return F.when(R.breaks_pattern(value, S.PLATE_PATTERN) & ~R.breaks_pattern(tidy, S.PLATE_PATTERN), tidy)
    if (table, column) in _ENUMS:
        tidy, allowed = in_small_letters(value), _ENUMS[table, column]
        return F.when(R.not_in(value, allowed) & ~R.not_in(tidy, allowed), tidy)
    return None


def corrected_vins(vehicles: DataFrame, registrations: DataFrame, thefts: DataFrame) -> DataFrame:
    """(vin, new_vin) for every vehicle number that can be corrected; both are unique."""
    stored = vehicles.select("vin").filter("vin IS NOT NULL")
    failing = staged(stored.filter(_bad_vin(F.col("vin"))).groupBy("vin").agg(F.count("*").alias("vehicles")))
    tidy = (failing.withColumn("new_vin", in_capitals(F.col("vin"))).filter(~_bad_vin(F.col("new_vin")))
            .groupBy("new_vin").agg(F.min("vin").alias("vin"), F.sum("vehicles").alias("claims")).filter("claims = 1"))
    tidy = staged(tidy.join(stored.select(F.col("vin").alias("new_vin")), "new_vin", "left_anti").select("vin", "new_vin"))

    left = failing.join(tidy, "vin", "left_anti")
    lost = (registrations.select("vin").unionByName(thefts.select("vin"))
            .filter(F.col("vin").isNotNull() & ~_bad_vin(F.col("vin"))).distinct()
            .join(stored, "vin", "left_anti").join(tidy.select(F.col("new_vin").alias("vin")), "vin", "left_anti"))
    close = staged(one_slip_apart(left.select("vin"), lost).filter(F.char_length("key") == F.char_length("other"))
                   .select(F.col("key").alias("vin"), F.col("other").alias("new_vin")).join(left, "vin"))
    one_number = close.groupBy("vin").agg(F.count("*").alias("n"), F.min("new_vin").alias("new_vin")).filter("n = 1")
    one_vehicle = close.groupBy("new_vin").agg(F.sum("vehicles").alias("n")).filter("n = 1")
    found = one_number.drop("n").join(one_vehicle, "new_vin", "left_semi")
    return staged(tidy.unionByName(found))


def corrected_registry(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six tables with all corrections made, and the list of corrections.

    The list has table_name, row_key (the row's first column before the
    correction), column_name, old_value and new_value.  NULLs stay.
    """
    vins = corrected_vins(tables["vehicles"], tables["registrations"], tables["thefts"])
    repaired, lists = {}, []
    for table in S.LOAD_ORDER:
        rows, names = tables[table], S.REGISTRY_SCHEMAS[table].names
        new = {c: tidy for c in names if (tidy := _tidied(table, c)) is not None}
        if "vin" in names:
            rows, new["vin"] = rows.join(vins, "vin", "left"), F.col("new_vin")
        repaired[table] = rows.select(*(F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in names))
        if new:
            changes = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), value.alias("new_value"))
                                for c, value in new.items()))
            lists.append(rows.select(
                F.lit(table).alias("table_name"), F.col(names[0]).cast("string").alias("row_key"),
                F.inline(F.filter(changes, lambda change: change["new_value"].isNotNull()))))
    return repaired, reduce(DataFrame.unionByName, lists)
