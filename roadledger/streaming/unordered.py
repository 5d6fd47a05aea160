"""Penalties over a fine stream whose micro-batches come out of arrival order.

Scores depend on arrival order, so a fine that arrives after later fines of
its driver changes their scores.  Each fine is scored as soon as it arrives;
when an earlier one shows up late, the driver's later fines are written again
with corrected scores and a higher ``revision``.  The current answer for a fine
is its highest revision, so the sink stays append-only and no fine waits.

The stored fines are the stream's memory.  A micro-batch rescores the fines of
the drivers it touches with the batch operators, so the final revisions equal
the batch result whatever the disorder, and a re-sent fine is recognised
however old it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators import penalties
from roadledger.sources.store import TableStore
from roadledger.sources.workspace import join, staged
from roadledger.streaming.io import StoreSink, run_to_end

REVISED = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("driver_id", T.StringType()),
    T.StructField("points", T.LongType()), T.StructField("opening_score", T.LongType()),
    T.StructField("new_score", T.LongType()), T.StructField("banned", T.BooleanType()),
    T.StructField("revision", T.LongType()),
])
STORE_SCHEMAS = {"revised_fines": REVISED}


def revised_batch(store: TableStore, people: DataFrame, threshold: int = S.BAN_THRESHOLD):
    """Turns a micro-batch of fines into the new and corrected scores it causes."""

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        stored = current_scores(store.read("revised_fines"))
        fresh = staged(penalties.valid_fines(batch, people).join(stored, "arrival_seq", "left_anti").select(
            "arrival_seq", "driver_id", "points", "opening_score", F.lit(None).cast("long").alias("old_score"),
            F.lit(-1).cast("long").alias("revision")))
        earlier = stored.join(fresh.select("driver_id").distinct(), "driver_id", "left_semi").select(
            "arrival_seq", "driver_id", "points", "opening_score", F.col("new_score").alias("old_score"), "revision")
        scored = penalties.score_fines(fresh.unionByName(earlier), threshold=threshold)
        changed = (F.col("revision") < 0) | ~F.col("new_score").eqNullSafe(F.col("old_score"))
        return {"revised_fines": scored.filter(changed).withColumn("revision", F.col("revision") + 1)}

    return split


def run_unordered_stream(spark: SparkSession, fines: DataFrame, people: DataFrame, out_dir: str) -> TableStore:
    """Run the stream over everything available; the same ``out_dir`` resumes it."""
    store = TableStore(spark, join(out_dir, "tables"), STORE_SCHEMAS)
    writer = fines.writeStream.foreachBatch(StoreSink(store, revised_batch(store, people)))
    run_to_end(spark, writer, join(out_dir, "checkpoint"))
    return store


def current_scores(revised: DataFrame) -> DataFrame:
    """The latest revision of every fine."""
    latest = revised.groupBy("arrival_seq").agg(F.max_by(F.struct(*REVISED.names), "revision").alias("latest"))
    return latest.select("latest.*")
