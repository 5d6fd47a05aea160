"""Reports kept current while theft reports and plate questions stream in.

* Recovery rate: a global streaming aggregate (found and total counts) whose
  state is a single row; each micro-batch replaces the stored result.
* Plate lookups: each question is joined to a plate index written once from
  the static registrations and vehicles (so the index is not recomputed per
  micro-batch), and every answer is published exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators import lookups
from roadledger.sources.store import TableStore
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import join
from roadledger.streaming.io import StoreSink, read_stream, run_to_end

RATE = T.StructType([
    T.StructField("found", T.LongType()), T.StructField("total", T.LongType()),
    T.StructField("percent", T.DoubleType()),
])
PLATE_INDEX = T.StructType([
    T.StructField("plate", T.StringType()), T.StructField("matches", T.LongType()),
    T.StructField("built_year", T.IntegerType()), T.StructField("model", T.StringType()),
])
ANSWERS = T.StructType([
    T.StructField("lookup_id", T.LongType()), T.StructField("plate", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("built_year", T.IntegerType()),
    T.StructField("model", T.StringType()),
])
STORE_SCHEMAS = {"recovery_rate": RATE, "plate_index": PLATE_INDEX, "plate_answers": ANSWERS}


def recovery_counts(thefts: DataFrame) -> DataFrame:
    """Running found/total counts and percent over a stream of theft reports."""
    counts = thefts.agg(
        F.count_if(F.col("status") == F.lit(S.FOUND)).alias("found"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select("found", "total", F.when(
        F.col("total") > 0, F.col("found").cast("double") * F.lit(100.0) / F.col("total")).alias("percent"))


def run_recovery_stream(spark: SparkSession, thefts: DataFrame, out_dir: str) -> TableStore:
    store = TableStore(spark, join(out_dir, "tables"), STORE_SCHEMAS)
    writer = recovery_counts(thefts).writeStream.outputMode("complete").foreachBatch(
        StoreSink(store, lambda b: {"recovery_rate": b.coalesce(1)}, replace=("recovery_rate",)))
    run_to_end(spark, writer, join(out_dir, "checkpoint"))
    return store


def stream_recovery_rate(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    store = run_recovery_stream(spark, read_stream(spark, data_dir, "thefts"), out_dir)
    rate = store.read("recovery_rate")
    if store.has("recovery_rate"):
        return rate
    return spark.createDataFrame([(0, 0, None)], RATE)


def write_plate_index(spark: SparkSession, registrations: DataFrame, vehicles: DataFrame,
                      store: TableStore) -> DataFrame:
    """Materialise the plate index once; the stream joins the stored copy."""
    if not store.has("plate_index"):
        store.commit(replace={"plate_index": lookups.plate_index(registrations, vehicles)}, note="index")
    return store.read("plate_index")


def run_plate_stream(spark: SparkSession, questions: DataFrame, registrations: DataFrame,
                     vehicles: DataFrame, out_dir: str) -> TableStore:
    index_store = TableStore(spark, join(out_dir, "index"), STORE_SCHEMAS)
    index = write_plate_index(spark, registrations, vehicles, index_store)
    store = TableStore(spark, join(out_dir, "tables"), STORE_SCHEMAS)
    answers = lookups.answer_lookups(questions, index)
    writer = answers.writeStream.foreachBatch(StoreSink(store, lambda b: {"plate_answers": b}))
    run_to_end(spark, writer, join(out_dir, "checkpoint"))
    return store


def stream_plate_lookups(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    store = run_plate_stream(
        spark, read_stream(spark, data_dir, "plate_lookups"),
        read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "vehicles"), out_dir)
    return store.read("plate_answers")
