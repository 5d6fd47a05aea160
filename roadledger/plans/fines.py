"""Recording new fines into a stored registry.

One run validates a batch of new fines, gives the valid ones ids after the
stored fines, adds their points to the drivers' scores, derives the automatic
bans and quarantines the rest.  Fines, scores, bans and the quarantine are
published as one version of the registry store, so they change together or
not at all.  The checked and scored fines are computed once and every
output is derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators import penalties
from roadledger.sources.store import TableStore
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.workspace import staged

RECORDED = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("fine_id", T.LongType()),
    T.StructField("driver_id", T.StringType()), T.StructField("new_score", T.LongType()),
    T.StructField("banned", T.BooleanType()),
])
FINE_QUARANTINE = T.StructType(
    [T.StructField("arrival_seq", T.LongType())]
    + [f for f in S.FINES.fields if f.name != "fine_id"]
    + [T.StructField("rules", T.ArrayType(T.StringType()))]
)
SCORE_CHANGES = T.StructType([T.StructField("driver_id", T.StringType()), T.StructField("points", T.LongType())])
STORE_SCHEMAS = {**S.REGISTRY_SCHEMAS, "recorded_fines": RECORDED, "fine_quarantine": FINE_QUARANTINE,
                 "score_changes": SCORE_CHANGES}


def open_store(spark: SparkSession, store_root: str, data_dir: str | None = None) -> TableStore:
    """The registry store; a new store starts from the tables in ``data_dir``
    (published in place, not copied)."""
    store = TableStore(spark, store_root, STORE_SCHEMAS)
    if store.version() is None:
        if data_dir is None:
            raise ValueError(f"no registry stored in {store_root}")
        store.adopt({n: table_path(data_dir, n) for n in S.LOAD_ORDER}, note="adopted")
    return store


def record_batch(store: TableStore, batch: DataFrame, note: str | None = None,
                 chunk: int = penalties.DEFAULT_CHUNK) -> int:
    """Record one batch of new fines into the store; returns the new version."""
    fold_score_changes(store)
    frames = penalties.record_fines_frames(
        store.read("people"), store.read("fines"), store.read("bans"), batch, chunk=chunk)
    return store.commit(
        replace={"people": frames["people"]},
        append={"fines": frames["new_fines"], "bans": frames["new_bans"],
                "fine_quarantine": frames["quarantine"], "recorded_fines": frames["result"]},
        order=["people", "fines", "bans", "fine_quarantine", "recorded_fines"],
        note=note,
    )


def record_fines(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Record ``fine_batch`` into the registry stored at ``store_root``.

    Returns one row per valid distinct fine: arrival_seq, fine_id, driver_id,
    new_score and banned.
    """
    store = open_store(spark, store_root, data_dir)
    batch = read_table(spark, data_dir, "fine_batch")
    record_batch(store, not_yet_recorded(store, batch), note="fine_batch")
    return store.read("recorded_fines").join(batch.select("arrival_seq").distinct(), "arrival_seq", "left_semi").select(
        *RECORDED.names)


def not_yet_recorded(store: TableStore, batch: DataFrame) -> DataFrame:
    """The arrivals that the store has neither recorded nor quarantined, so that a rerun adds nothing."""
    seen = store.read("recorded_fines").select("arrival_seq").unionByName(
        store.read("fine_quarantine").select("arrival_seq"))
    return batch.join(staged(seen.distinct()), "arrival_seq", "left_anti").select(*batch.columns)


def current_people(store: TableStore) -> DataFrame:
    """The stored people with the points of delivery batches that are not in their scores yet."""
    return penalties.with_points(store.read("people"), store.read("score_changes"))


def record_fines_in_batches(spark: SparkSession, data_dir: str, store_root: str,
                            chunk: int = penalties.DEFAULT_CHUNK) -> DataFrame:
    """Record ``fine_batch`` delivery batch by delivery batch, in batch_no order.

    The fines are checked and scored in one pass, by batch and then arrival,
    which gives each the score it would get on the state the previous batch
    left.  Each table is written once, split by batch.  Each batch's fines, bans
    and score changes are then published on their own, so a stopped run resumes
    at the first batch not yet stored.  The score changes are folded into people
    once, at the end.  Returns, per person whose
    score changed or who got new automatic bans, the final score and the
    number of new automatic bans.
    """
    store = open_store(spark, store_root, data_dir)
    place = F.col("batch_no") * F.lit(1 << 40) + F.col("arrival_seq")
    pending = staged(not_yet_recorded(store, read_table(spark, data_dir, "fine_batch")).withColumn("_place", place))
    frames = penalties.record_fines_frames(
        current_people(store), store.read("fines"), store.read("bans"), pending, order="_place", chunk=chunk)
    scored = frames["scored"]
    segments = {name: store.write_split(name, rows, by="batch_no") for name, rows in {
        "fines": scored,
        "bans": frames["new_bans_by_arrival"],
        "fine_quarantine": penalties.quarantine_rows(frames["checked"], keep=["batch_no"]),
        "recorded_fines": scored,
        "score_changes": scored.groupBy("driver_id", "batch_no").agg(F.sum("points").alias("points")),
    }.items()}
    for number in sorted(set().union(*segments.values())):
        store.commit(append={name: split[number] for name, split in segments.items() if number in split},
                     note=f"batch_no={number}")
    fold_score_changes(store)
    return batch_outcome(read_table(spark, data_dir, "people"), store.read("people"), store.read("recorded_fines"))


def fold_score_changes(store: TableStore) -> None:
    """Write the points of recorded delivery batches into people, if there are any."""
    if store.has("score_changes") and not store.read("score_changes").isEmpty():
        store.commit(replace={"people": current_people(store),
                              "score_changes": store.read("score_changes").limit(0)}, note="score changes folded")


def batch_outcome(before: DataFrame, after: DataFrame, recorded: DataFrame) -> DataFrame:
    """Per person: final score and new automatic bans, for people with a change."""
    bans = recorded.filter(F.col("banned")).groupBy(F.col("driver_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("new_bans"))
    old = before.select("person_id", F.col("score").alias("_old")).dropDuplicates(["person_id"])
    return (
        after.select("person_id", F.col("score").alias("final_score"))
        .join(old, "person_id", "left")
        .join(bans, "person_id", "left")
        .select("person_id", "final_score",
                F.coalesce(F.col("new_bans"), F.lit(0).cast("long")).alias("new_bans"),
                (~F.col("final_score").eqNullSafe(F.col("_old"))).alias("_changed"))
        .filter(F.col("_changed") | (F.col("new_bans") > 0))
        .drop("_changed")
    )


def main(argv=None) -> None:
    import argparse

    from roadledger.session import build_session

    parser = argparse.ArgumentParser(description="Record a batch of new fines into a stored registry.")
    parser.add_argument("--input", required=True, help="folder with fine_batch and, for a new store, the registry")
    parser.add_argument("--store", required=True, help="folder of the stored registry")
    parser.add_argument("--by-delivery-batch", action="store_true", help="publish one version per batch_no")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.by_delivery_batch:
        record_fines_in_batches(spark, args.input, args.store).show(truncate=False)
    else:
        record_fines(spark, args.input, args.store).groupBy("banned").count().show()


if __name__ == "__main__":
    main()
