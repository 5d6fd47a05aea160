"""Stream sources and an exactly-once sink for the streaming jobs.

Sources are Parquet landing folders read with their declared schema.  A table
stored as a single ``<name>.parquet`` file inside a folder of tables is read by
streaming that folder with a glob filter on the file name.

The sink commits every micro-batch into a ``TableStore`` (several tables at
once, atomically) and remembers the batch id in the commit, so a micro-batch
replayed after a restart is recognised and not written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadledger.schemas import ALL_SCHEMAS
from roadledger.sources.store import TableStore


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: ``data_dir/<name>`` (a landing folder of files) or
    the single file ``data_dir/<name>.parquet``."""
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder = os.path.join(data_dir, name)
    single = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir:
        # On a cluster file system a table is a folder of parts written by Spark.
        return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if os.path.isdir(single):
        return reader.parquet(single)
    if os.path.isdir(folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


class StoreSink:
    """``foreachBatch`` target that publishes each micro-batch exactly once.

    ``split`` turns the micro-batch into ``{table: rows}``; tables named in
    ``replace`` are replaced (a running aggregate), the others appended.  With
    ``reuse`` the micro-batch is cached while several tables are derived from
    it; a sink writing one table leaves it uncached.
    """

    def __init__(self, store: TableStore, split, replace: tuple[str, ...] = (), reuse: bool = False):
        self.store = store
        self.split = split
        self.replace = set(replace)
        self.reuse = reuse

    def last_batch(self) -> int:
        note = self.store.note()
        if note and note.startswith("batch="):
            return int(note.split("=", 1)[1])
        return -1

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            return
        if self.reuse:
            batch = batch.persist()
        try:
            tables = self.split(batch)
            self.store.commit(
                replace={k: v for k, v in tables.items() if k in self.replace},
                append={k: v for k, v in tables.items() if k not in self.replace},
                order=list(tables), note=f"batch={batch_id}",
            )
        finally:
            if self.reuse:
                batch.unpersist()


def run_to_end(spark: SparkSession, query_writer, checkpoint: str, state_partitions: int | None = None):
    """Start a stream that processes everything available, then stops.

    ``state_partitions`` fixes the number of shuffle (and state) partitions a
    new stream is created with; by default one per core the cluster offers,
    so a small local run is not split into hundreds of state partitions and a
    large cluster still uses every core.  A restarted stream keeps the number
    it was created with.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    return query
