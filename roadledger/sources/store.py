"""A stored registry whose tables change together or not at all.

Parquet has no transactions, yet recording fines changes three tables at once
and a reload must leave the previous registry readable if it fails.  The
store therefore never rewrites a committed file:

* every write goes to a new segment folder ``<root>/<table>/seg-<id>``;
* a commit adds one small Parquet folder under ``<root>/_log`` listing, for
  the new version, the segments that make up each table (append-only tables keep
  their old segments and add one; replaced tables list only the new one);
* readers take the highest committed version and read exactly its segments.

A job that dies before its commit leaves only unlisted segments behind, which
readers never see.  Only plain DataFrame reads and writes are used, so the
store works on any file system Spark can write to.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.sources.workspace import join

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("manifest", T.StringType(), False),  # JSON: table name -> list of segments
    T.StructField("note", T.StringType(), True),
])


class TableStore:
    """Versioned tables under one root folder (one writer at a time).

    Tables without a declared schema keep the columns they are written with.
    ``organised_by`` names a column for some tables: their rows are written by
    ranges of it, sorted, so that a query for some of its values reads few files
    and few row groups.  Rows of a frequent value are spread by the first column.
    ``compression`` names a Parquet codec other than the session's.
    """

    FORMAT = "store1"  # layout of the log; part of stable job folder names

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 organised_by: dict[str, str] | None = None, compression: str | None = None):
        self.spark = spark
        self.write_options = {"compression": compression} if compression else {}
        self.root = root
        self.schemas = schemas
        self.organised_by = organised_by or {}
        self._latest: tuple[int, dict] | None = None  # the manifest this writer last saw or wrote

    # -- reading ----------------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(
                join(self.root, "_log"))
        except Exception as exc:  # a store with no commit yet has no log folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def version(self) -> int | None:
        if self._latest is not None:
            return self._latest[0]
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def manifest(self, version: int | None = None) -> dict[str, tuple[list[str], str | None]]:
        """Table name -> (segments, note) at a version (default: the latest)."""
        if version is None and self._latest is not None:
            return self._latest[1]
        log = self._log()
        if log is None:
            return {}
        latest = version is None
        version = self.version() if latest else version
        row = log.filter(F.col("version") == version).first()
        found = {} if row is None else {
            name: (list(segs), row["note"]) for name, segs in json.loads(row["manifest"]).items()}
        if latest:
            self._latest = (version, found)
        return found

    def refresh(self) -> None:
        """Forget the cached manifest (another writer may have committed)."""
        self._latest = None

    def note(self) -> str | None:
        notes = {n for _, n in self.manifest().values()}
        return next(iter(notes), None)

    def has(self, name: str) -> bool:
        return name in self.manifest()

    def read(self, name: str, version: int | None = None) -> DataFrame:
        segments = self.manifest(version).get(name, ([], None))[0]
        if not segments:
            return self.spark.createDataFrame([], self.schemas[name])
        paths = [s if "/" in s else join(self.root, name, s) for s in segments]
        reader = self.spark.read.schema(self.schemas[name]) if name in self.schemas else self.spark.read
        return reader.parquet(*paths)

    def read_parts(self, name: str, by: str, values: list) -> DataFrame:
        """Only the rows that ``write_split`` filed under these values of ``by``."""
        ends = tuple(f"/{by}={value}" for value in values)
        paths = [s for s in self.manifest().get(name, ([], None))[0] if s.endswith(ends)] if ends else []
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def read_last_segment(self, name: str) -> DataFrame:
        """Only the rows the latest write to a table added."""
        segments = self.manifest().get(name, ([], None))[0]
        path = segments[-1] if "/" in segments[-1] else join(self.root, name, segments[-1])
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    # -- writing ----------------------------------------------------------------
    def write_segment(self, name: str, df: DataFrame) -> str:
        """Write rows as a new, not yet committed segment; returns its id."""
        seg = f"seg-{uuid.uuid4().hex}"
        columns = self.schemas[name].names if name in self.schemas else df.columns
        rows = df.select(*columns)
        if name in self.organised_by:
            order = list(dict.fromkeys([self.organised_by[name], columns[0]]))
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        rows.write.mode("errorifexists").options(**self.write_options).parquet(join(self.root, name, seg))
        return seg

    def write_ahead(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a table's rows before the commit that publishes them.

        Returns the segment, for ``commit(replace=...)``, and its rows, from
        which other tables of the same version can be derived.
        """
        segment = self.write_segment(name, df)
        return segment, self.spark.read.schema(self.schemas[name]).parquet(join(self.root, name, segment))

    def write_split(self, name: str, df: DataFrame, by: str) -> dict[object, str]:
        """Write a table's rows before their commits, one segment per value of ``by``.

        Returns the segment of each value, for ``commit(append=...)``.  Rows
        are spread by ranges of ``by`` and the table's first column, so a value
        with many rows is written by many tasks, and a task writes few values.
        """
        columns = self.schemas[name].names
        folder = join(self.root, name, f"seg-{uuid.uuid4().hex}")
        df.select(*columns, by).repartitionByRange(by, columns[0]).write.partitionBy(by).parquet(folder)
        values = df.select(by).distinct().collect()
        return {value: join(folder, f"{by}={value}") for value, in values}

    def commit(self, replace: dict[str, DataFrame | str | list[str]] | None = None,
               append: dict[str, DataFrame | str | list[str]] | None = None, note: str | None = None,
               order: list[str] | None = None) -> int:
        """Write all changes, then publish them as one new version.

        Tables are written in ``order`` (parents first); nothing is visible to
        readers until the final log append.  Segments that ``write_ahead`` or
        ``write_split`` have written can stand for their rows.
        """
        replace, append = replace or {}, append or {}
        current = self.manifest()
        version = (self.version() or 0) + 1
        names = order or list(dict.fromkeys([*replace, *append]))
        segments = {n: list(segs) for n, (segs, _) in current.items()}
        for name in names:
            rows = replace.get(name, append.get(name))
            kept = [] if name in replace else segments.get(name, [])
            written = rows if isinstance(rows, list) else [rows if isinstance(rows, str) else self.write_segment(name, rows)]
            segments[name] = [*kept, *written]
        self._publish(version, segments, note)
        return version

    def _publish(self, version: int, segments: dict[str, list[str]], note: str | None) -> None:
        """Add this version's manifest to the log as one small single-row file.

        The folder is named by the version alone, so of two writers that start
        from the same version the second fails instead of hiding the first.
        """
        rows = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"),
            F.lit(json.dumps(segments, sort_keys=True)).alias("manifest"),
            F.lit(note).cast("string").alias("note"))
        rows.coalesce(1).write.mode("errorifexists").parquet(
            join(self.root, "_log", f"v{version:012d}"))
        self._latest = (version, {n: (list(segs), note) for n, segs in segments.items()})

    def adopt(self, tables: dict[str, str], note: str | None = None) -> int:
        """Publish existing Parquet folders or files as the first version, without copying."""
        version = (self.version() or 0) + 1
        self._publish(version, {n: [path] for n, path in tables.items()}, note)
        return version
