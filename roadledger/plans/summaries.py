"""Stored summaries that tell how many different vehicles departments dealt with in any span of months.

Distinct counts of months can't be added up, since a vehicle may be seen in
several.  A HyperLogLog sketch per department, table and month can: sketches of
any months merge, and the tables themselves are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.sources.store import TableStore

PRECISION = 14  # 2^14 registers: a standard error below 1%
SUMMARY = T.StructType([
    T.StructField("department", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("month", T.DateType()), T.StructField("vehicles", T.BinaryType()),
])
STORE_SCHEMAS = {"vehicles_by_month": SUMMARY}


def summarise_vehicles(people: DataFrame, registrations: DataFrame, thefts: DataFrame) -> DataFrame:
    """A sketch of the different vehicles per department, kind of record and month.

    Vehicles are made distinct per officer and month before officers meet
    ``people``; unknown officers and people without a department count as ''.
    """
    seen = registrations.select("officer_id", "vin", F.lit("registered").alias("kind"), F.trunc("registered_on", "month").alias("month"))
    seen = seen.unionByName(thefts.select("officer_id", "vin", F.lit("stolen").alias("kind"), F.trunc("stolen_on", "month").alias("month")))
    by_officer = seen.filter("month IS NOT NULL").groupBy("officer_id", "kind", "month").agg(F.hll_sketch_agg("vin", PRECISION).alias("vehicles"))
    departments = people.groupBy(F.col("person_id").alias("officer_id")).agg(F.max("department").alias("department"))
    return by_officer.join(departments, "officer_id", "left").groupBy(
        F.coalesce("department", F.lit("")).alias("department"), "kind", "month").agg(F.hll_union_agg("vehicles").alias("vehicles"))


def distinct_vehicles(summary: DataFrame, spans: DataFrame) -> DataFrame:
    """Different vehicles ``registered`` and ``stolen`` per department in each span.

    ``spans`` has the first day of the months ``from_month`` and ``to_month``,
    both included, and may have more columns, which are kept.  Departments
    without any record in a span are left out.
    """
    inside = spans.select("*", F.explode(F.sequence("from_month", "to_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counts = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("kind") == kind, F.col("vehicles")))), F.lit(0))
              .cast("long").alias(kind) for kind in ("registered", "stolen")]
    return summary.join(inside, "month").groupBy("department", *spans.columns).agg(*counts)


def distinct_vehicles_by_year_span(spark: SparkSession, people: DataFrame, registrations: DataFrame, thefts: DataFrame,
                                   store_root: str) -> DataFrame:
    """Store the monthly summaries and answer every span of whole years from them."""
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    store.commit(replace={"vehicles_by_month": summarise_vehicles(people, registrations, thefts)}, note="summaries")
    summary = store.read("vehicles_by_month")
    years = summary.select(F.year("month").alias("year")).distinct()
    until = years.agg(F.sort_array(F.collect_set("year")).alias("years"))  # one short row: the calendar
    spans = until.select(F.explode("years").alias("from_year"), "years").select(
        "from_year", F.explode("years").alias("to_year")).filter("from_year <= to_year")
    months = spans.select("from_year", "to_year", F.make_date("from_year", F.lit(1), F.lit(1)).alias("from_month"),
                          F.make_date("to_year", F.lit(12), F.lit(1)).alias("to_month"))
    return distinct_vehicles(summary, months).select("department", "from_year", "to_year", "registered", "stolen")
