"""Adding the deliveries of regional offices to a stored registry.

An office sends its new registrations and thefts, and sends them again with
slips corrected.  Rows are taken in the order in which they were sent, and the
first valid row of each key stays, so nothing has to be sorted out by hand: a
row that was good at once is not stored twice, and one that was not gets
another chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.plans import registry
from roadledger.sources.store import TableStore
from roadledger.sources.tables import load_tables

DATES = {"registrations": "registered_on", "thefts": "stolen_on"}
DECISIONS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("delivery", T.IntegerType()), T.StructField("rules", T.ArrayType(T.StringType())),
])


def tidied(rows: DataFrame) -> DataFrame:
    """Rows with plates in capitals and statuses in small letters, both without blanks, tabs and line breaks."""
    small, capital = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rules = {"plate": (small, capital), "status": (capital, small)}
    return rows.withColumns({c: F.translate(c, f"{old} \t\r\n", new) for c, (old, new) in rules.items() if c in rows.columns})


def append_deliveries(store: TableStore, table: str, deliveries: list[DataFrame]) -> DataFrame:
    """Append several deliveries of one table, the first valid row of each key.

    Returns, per key, the delivery (from 1) whose copy was stored, NULL if none
    was, and the sorted rules that the copy in the last delivery failed.
    Accepted rows and rejections are published in one version.
    """
    sent = None
    for number, rows in enumerate(deliveries, 1):
        part = rows.withColumn("delivery", F.lit(number))
        sent = part if sent is None else sent.unionByName(part)
    screened = registry.screened_for(store, table, sent, order="delivery")
    accepted, rejected = registry.split_screened(screened, table)
    # Copies of one row in one delivery are one row.
    store.commit(append={table: accepted.dropDuplicates([S.PRIMARY_KEYS[table]]), "rejections": rejected},
                 order=[table, "rejections"], note=f"deliveries of {table}")
    names = R.sorted_rule_names(F.col("_failures"))
    return screened.withColumn("rules", names).groupBy(F.col(S.PRIMARY_KEYS[table]).cast("string").alias("row_key")).agg(
        F.min(F.when(F.size("rules") == 0, F.col("delivery"))).alias("delivery"),
        F.max_by("rules", F.struct("delivery", F.size("rules"))).alias("rules"),
    ).select(F.lit(table).alias("table_name"), "row_key", "delivery", "rules")


def append_office_delivery(spark: SparkSession, data_dir: str, store_root: str, organised_by: str = "officer_id",
                           since: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Load the registry as it was before ``since``, then add what an office delivers from then on.

    Registrations and thefts are kept organised by a column of the caller's
    choice.  In a store that has a registry already only the deliveries are
    added; those it has already are not stored again.
    """
    tables = load_tables(spark, data_dir)
    store = registry.open_registry(spark, store_root, dict.fromkeys(DATES, organised_by))
    if store.version() is None:
        registry.load_into(store, tables, only={t: F.col(day) < F.lit(since) for t, day in DATES.items()})
    out = None
    for table, day in DATES.items():
        new = tables[table].filter(F.col(day) >= F.lit(since))
        decisions = append_deliveries(store, table, [new, tidied(new)])
        out = decisions if out is None else out.unionByName(decisions)
    return out
