"""Reading registry tables and raw inputs under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadledger.schemas import ALL_SCHEMAS, REGISTRY_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a table inside a folder of Parquet tables.

    A table is either ``<name>.parquet`` (a file or a folder of parts) or a
    plain folder ``<name>``; the first that exists wins.
    """
    for candidate in (f"{name}.parquet", name):
        path = os.path.join(base_dir, candidate)
        if "://" in base_dir or os.path.exists(path):
            return path
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; the schema is never inferred."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """The six registry tables (or the given names) as DataFrames."""
    return {n: read_table(spark, base_dir, n) for n in (names or REGISTRY_SCHEMAS)}
