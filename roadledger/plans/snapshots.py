"""Stored snapshots and layouts of the thefts table.

* ``missing_thefts_snapshot`` stores every theft still marked exactly
  'missing'.  The snapshot is a separately written table, not a view or a
  cache: it stays as written until the job runs again, which is the refresh
  and replaces it whole (published atomically through a ``TableStore``).
* ``snapshot_staleness`` compares the stored snapshot with the current thefts.
* ``bucketed_theft_layout`` stores thefts bucketed and sorted by recording
  officer, so per-officer aggregates read them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.operators import reports
from roadledger.sources.store import TableStore

SNAPSHOT = "missing_thefts"
STORE_SCHEMAS = {SNAPSHOT: S.THEFTS}


def unresolved_thefts(thefts: DataFrame) -> DataFrame:
    return thefts.filter(F.col("status") == F.lit(S.MISSING))


def refresh_missing_thefts(spark: SparkSession, thefts: DataFrame, store_root: str) -> DataFrame:
    """Write (or refresh) the snapshot of unresolved thefts and return it as stored."""
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    store.commit(replace={SNAPSHOT: unresolved_thefts(thefts)}, note="refresh")
    return store.read(SNAPSHOT)


def read_missing_thefts(spark: SparkSession, store_root: str) -> DataFrame | None:
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    return store.read(SNAPSHOT) if store.has(SNAPSHOT) else None


def snapshot_changes(snapshot: DataFrame, thefts: DataFrame) -> DataFrame:
    """(theft_id, change) for each theft the snapshot no longer reflects.

    'added': now missing but not in the snapshot; 'removed': in the snapshot
    but no longer a missing theft; 'changed': in both with a differing column
    (NULLs compare equal).  A full outer join on theft_id, one shuffle per side.
    """
    cols = S.THEFTS.names
    old = snapshot.select(*[F.col(c).alias(f"old_{c}") for c in cols])
    new = unresolved_thefts(thefts).select(*[F.col(c).alias(f"new_{c}") for c in cols])
    joined = old.join(new, F.col("old_theft_id") == F.col("new_theft_id"), "full_outer")
    differs = None
    for c in cols[1:]:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("old_theft_id").isNull(), F.lit("added"))
        .when(F.col("new_theft_id").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(F.coalesce("old_theft_id", "new_theft_id").alias("theft_id"),
                         change.alias("change")).filter(F.col("change").isNotNull())


def write_bucketed_thefts(spark: SparkSession, thefts: DataFrame, path: str,
                          table: str = "thefts_by_officer", buckets: int | None = None) -> DataFrame:
    """Store thefts bucketed and sorted by officer_id and return the stored table.

    The bucket count defaults to the session's shuffle partitions, so a join of
    the per-officer aggregate with a shuffled ``people`` keeps the bucketed side
    in place.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (thefts.write.mode("overwrite").bucketBy(n, "officer_id").sortBy("officer_id")
     .option("path", path).format("parquet").saveAsTable(table))
    return spark.table(table)


def bucketed_theft_stats(spark: SparkSession, people: DataFrame, thefts: DataFrame, path: str,
                         table: str = "thefts_by_officer", buckets: int | None = None) -> DataFrame:
    """officer_theft_stats computed from the bucketed layout."""
    stored = write_bucketed_thefts(spark, thefts, path, table, buckets)
    return reports.officer_theft_stats(people, stored)
