"""Penalty points and automatic bans applied to fines as they arrive.

Each micro-batch goes through the batch operators: its fines are checked
against ``people`` and scored on top of the score that the fines stored so far
left each driver with.  The results are published exactly once into a
``TableStore``, which is also the stream's memory: a fine is a re-sent copy
when its ``arrival_seq`` is stored already, however long ago.  No watermark and
no per-driver state can drop a fine.  One that arrives late, after fines with a
higher ``arrival_seq``, is scored on the total at that moment.

What a micro-batch costs depends on its own fines and on the number of drivers,
not on the age of the stream.  Fines are stored by ranges of ``arrival_seq``, and
only the ranges of the micro-batch are searched for copies.  The current scores
of drivers are a table of their own, to which each micro-batch adds the drivers
that it changes; every few micro-batches it is reduced to one row per driver.

The checkpoint holds the offsets, so a restart resumes without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators import penalties
from roadledger.sources.store import TableStore
from roadledger.sources.workspace import join, staged
from roadledger.streaming.io import StoreSink, read_stream, run_to_end

SCORED = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("driver_id", T.StringType()),
    T.StructField("officer_id", T.StringType()), T.StructField("points_valid_for", T.LongType()),
    T.StructField("issued_on", T.DateType()), T.StructField("new_score", T.LongType()),
    T.StructField("banned", T.BooleanType()),
])
BANS = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("driver_id", T.StringType()),
    T.StructField("officer_id", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("duration", T.LongType()), T.StructField("issued_on", T.DateType()),
])
QUARANTINE = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("driver_id", T.StringType()),
    T.StructField("officer_id", T.StringType()), T.StructField("rules", T.ArrayType(T.StringType())),
])
DRIVER_TOTALS = T.StructType([
    T.StructField("driver_id", T.StringType()), T.StructField("score", T.LongType()), T.StructField("fines", T.LongType()),
])
STORE_SCHEMAS = {"scored_fines": SCORED, "automatic_bans": BANS, "fine_quarantine": QUARANTINE,
                 "driver_totals": DRIVER_TOTALS}
ARRIVALS_IN_RANGE = 1 << 18
REDUCE_AFTER = 16  # micro-batches


def _filed(rows: DataFrame, width: int) -> DataFrame:
    """The rows with the range of ``arrival_seq`` that they are stored under."""
    return rows.withColumn("arrivals", F.floor(F.col("arrival_seq") / width).cast("long"))


def stored_arrivals(store: TableStore, table: str, batch: DataFrame, width: int = ARRIVALS_IN_RANGE) -> DataFrame:
    """The stored ``arrival_seq`` values in the ranges that the micro-batch has fines in."""
    ranges = [r[0] for r in _filed(batch.select("arrival_seq").filter("arrival_seq IS NOT NULL"), width)
              .select("arrivals").distinct().collect()]
    return store.read_parts(table, "arrivals", ranges).select("arrival_seq")


def _write_filed(store: TableStore, table: str, rows: DataFrame, width: int) -> list[str]:
    return list(store.write_split(table, _filed(rows, width), by="arrivals").values())


def driver_totals(store: TableStore) -> DataFrame:
    """Each driver's current score and number of fines."""
    # Points are never negative, so a driver's highest score is the latest.
    return store.read("driver_totals").groupBy("driver_id").agg(F.max("score").alias("score"), F.sum("fines").alias("fines"))


def scored_batch(store: TableStore, people: DataFrame, threshold: int = S.BAN_THRESHOLD,
                 width: int = ARRIVALS_IN_RANGE):
    """Turns a micro-batch of fines into the rows it adds to the store."""

    def split(batch: DataFrame) -> dict[str, DataFrame | list[str]]:
        if len(store.manifest().get("driver_totals", ([], None))[0]) >= REDUCE_AFTER:
            store.commit(replace={"driver_totals": driver_totals(store)}, note=store.note())
        current = driver_totals(store).select("driver_id", F.col("score").alias("_current"))
        new = penalties.valid_fines(batch, people).join(stored_arrivals(store, "scored_fines", batch, width), "arrival_seq", "left_anti")
        opened = new.join(current, "driver_id", "left").withColumn(
            "opening_score", F.coalesce("_current", "opening_score"))
        scored = staged(penalties.score_fines(opened, threshold=threshold).select(*SCORED.names))
        return {"scored_fines": _write_filed(store, "scored_fines", scored, width),
                "automatic_bans": penalties.ban_rows(scored), "driver_totals": latest_scores(scored)}

    return split


def run_penalty_stream(spark: SparkSession, fines: DataFrame, people: DataFrame, out_dir: str,
                       threshold: int = S.BAN_THRESHOLD, width: int = ARRIVALS_IN_RANGE) -> TableStore:
    """Run the scoring stream over everything available; results land in ``out_dir``.

    Calling it again with the same ``out_dir`` resumes from its checkpoint.
    """
    store = TableStore(spark, join(out_dir, "tables"), STORE_SCHEMAS)
    writer = fines.writeStream.foreachBatch(StoreSink(store, scored_batch(store, people, threshold, width)))
    run_to_end(spark, writer, join(out_dir, "checkpoint"))
    return store


def latest_scores(scored: DataFrame) -> DataFrame:
    """Each driver's current score and number of fines."""
    return scored.groupBy("driver_id").agg(F.max("new_score").alias("score"), F.count("*").alias("fines"))


def quarantined_batch(store: TableStore, people: DataFrame):
    """Turns a micro-batch of fines into its invalid ones that are not stored yet."""

    def split(batch: DataFrame) -> dict[str, list[str]]:
        invalid = penalties.quarantine_fine_batch(batch, people).join(
            stored_arrivals(store, "fine_quarantine", batch), "arrival_seq", "left_anti")
        return {"fine_quarantine": _write_filed(store, "fine_quarantine", staged(invalid), ARRIVALS_IN_RANGE)}

    return split


def run_quarantine_stream(spark: SparkSession, fines: DataFrame, people: DataFrame, out_dir: str) -> TableStore:
    store = TableStore(spark, join(out_dir, "tables"), STORE_SCHEMAS)
    writer = fines.writeStream.foreachBatch(StoreSink(store, quarantined_batch(store, people)))
    run_to_end(spark, writer, join(out_dir, "checkpoint"))
    return store


# --- jobs over a folder of tables ---------------------------------------------------

def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadledger.sources.tables import read_table
    return read_table(spark, data_dir, "people")


def stream_penalties(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score ``fine_batch`` as a stream; each valid fine with its new score and ban flag."""
    store = run_penalty_stream(spark, read_stream(spark, data_dir, "fine_batch"), _people(spark, data_dir), out_dir)
    return store.read("scored_fines").select("arrival_seq", "driver_id", "new_score", "banned")


def stream_automatic_bans(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    store = run_penalty_stream(spark, read_stream(spark, data_dir, "fine_batch"), _people(spark, data_dir), out_dir)
    return store.read("automatic_bans")


def stream_driver_scores(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    store = run_penalty_stream(spark, read_stream(spark, data_dir, "fine_batch"), _people(spark, data_dir), out_dir)
    return driver_totals(store)


def stream_fine_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    store = run_quarantine_stream(spark, read_stream(spark, data_dir, "fine_batch"), _people(spark, data_dir), out_dir)
    return store.read("fine_quarantine")
