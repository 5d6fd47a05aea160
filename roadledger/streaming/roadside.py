"""Answers to officers who ask about a plate at the roadside, and alerts that follow later.

Questions and theft reports are two streams, and either may come first.  A
question is answered at once from the registrations and bans.  Whether a vehicle
is reported missing comes from a join of both streams: it emits each pair of a
question and a missing vehicle once, in the micro-batch in which the later one of
the two arrives.  The join keeps both streams as state on disk without a time
limit, since a report can come at any time; a micro-batch only looks up its own
vehicles there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from roadledger import schemas as S
from roadledger.operators.enforcement import end_of
from roadledger.sources.store import TableStore
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import join, staged
from roadledger.streaming.io import StoreSink, read_stream, run_to_end

ANSWERS = T.StructType([
    T.StructField("lookup_id", T.LongType()), T.StructField("vehicles", T.LongType()),
    T.StructField("banned_owners", T.ArrayType(T.StringType())),
])
ALERTS = T.StructType([
    T.StructField("lookup_id", T.LongType()), T.StructField("vin", T.StringType()), T.StructField("theft_id", T.LongType()),
])
STORE_SCHEMAS = {"answers": ANSWERS, "alerts": ALERTS}


def plate_periods(registrations: DataFrame) -> DataFrame:
    """(plate, vin, owner_id, since, until): who carried a plate when; ``until`` is excluded, NULL if it still holds."""
    order = Window.partitionBy("vin").orderBy("registered_on", "registration_id")
    periods = registrations.select("plate", "vin", "owner_id", F.col("registered_on").alias("since"),
                                   F.lead("registered_on").over(order).alias("until"))
    return periods.filter("until IS NULL OR since < until")


def carried(questions: DataFrame, periods: DataFrame) -> DataFrame:
    """(lookup_id, asked_on, vin, owner_id): the vehicles that carried each plate on the UTC day it was asked about."""
    asked_on = F.date_from_unix_date(F.floor(F.unix_seconds("asked_at") / 86_400).cast("int"))
    return questions.select("lookup_id", "plate", asked_on.alias("asked_on")).join(periods, "plate").filter(
        "since <= asked_on AND (until IS NULL OR asked_on < until)").select("lookup_id", "asked_on", "vin", "owner_id")


def answers(questions: DataFrame, periods: DataFrame, bans: DataFrame) -> DataFrame:
    """One row per question: the number of vehicles with the plate, and their owners who are banned from driving."""
    found = carried(questions, periods)
    running = bans.filter("duration > 0").select(
        F.col("driver_id").alias("owner_id"), "issued_on", end_of(F.col("issued_on"), F.col("duration")).alias("ends_on"))
    banned = found.join(running, "owner_id").filter(
        "issued_on <= asked_on AND (ends_on IS NULL OR asked_on < ends_on)").groupBy("lookup_id").agg(
        F.sort_array(F.collect_set("owner_id")).alias("banned_owners"))
    counts = found.groupBy("lookup_id").agg(F.countDistinct("vin").alias("vehicles"))
    return questions.select("lookup_id").join(counts, "lookup_id", "left").join(banned, "lookup_id", "left").select(
        "lookup_id", F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
        F.coalesce("banned_owners", F.array().cast("array<string>")).alias("banned_owners"))


def run_roadside_stream(spark: SparkSession, questions: DataFrame, thefts: DataFrame, registrations: DataFrame,
                        bans: DataFrame, out_dir: str) -> tuple[TableStore, TableStore]:
    """Answer everything that has arrived; returns the stores of answers and of alerts.

    Calling it again with the same ``out_dir`` resumes without losing or
    repeating an answer or an alert.
    """
    periods = staged(plate_periods(registrations))
    replies = TableStore(spark, join(out_dir, "answers"), STORE_SCHEMAS)
    run_to_end(spark, questions.writeStream.foreachBatch(StoreSink(replies, lambda b: {"answers": answers(b, periods, bans)})),
               join(out_dir, "answers_checkpoint"))
    missing = thefts.filter(F.col("status") == F.lit(S.MISSING)).select("theft_id", F.col("vin").alias("stolen_vin"), "stolen_on")
    told = carried(questions, periods).join(missing, F.expr("vin = stolen_vin AND stolen_on <= asked_on")).select(*ALERTS.names)
    alerts = TableStore(spark, join(out_dir, "alerts"), STORE_SCHEMAS)
    run_to_end(spark, told.writeStream.foreachBatch(StoreSink(alerts, lambda b: {"alerts": b})), join(out_dir, "alerts_checkpoint"))
    return replies, alerts


def current_answers(replies: TableStore, alerts: TableStore) -> DataFrame:
    """(lookup_id, vehicles, missing, banned_owners): each answer with the alerts so far."""
    missing = alerts.read("alerts").groupBy("lookup_id").agg(F.sort_array(F.collect_set("vin")).alias("missing"))
    return replies.read("answers").join(missing, "lookup_id", "left").select(
        "lookup_id", "vehicles", F.coalesce("missing", F.array().cast("array<string>")).alias("missing"), "banned_owners")


def stream_roadside_checks(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run ``plate_lookups`` and ``thefts`` as streams against the stored registrations and bans."""
    return current_answers(*run_roadside_stream(
        spark, read_stream(spark, data_dir, "plate_lookups"), read_stream(spark, data_dir, "thefts"),
        read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "bans"), out_dir))
