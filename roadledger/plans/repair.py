"""Correct the registry's misspelt values, then load it.

The corrected tables and the list of corrections are stored together below
``corrected``; the validated registry that a load makes of them, with its
violations, is stored below ``registry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadledger import schemas as S
from roadledger.operators.corrections import corrected_registry
from roadledger.plans.registry import store_registry
from roadledger.sources.store import TableStore
from roadledger.sources.workspace import join

CORRECTIONS = T.StructType([T.StructField(c, T.StringType()) for c in (
    "table_name", "row_key", "column_name", "old_value", "new_value")])


def repair_registry(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Store the corrected and the validated registry in ``output_dir``; returns the corrections as stored."""
    store = TableStore(spark, join(output_dir, "corrected"), {**S.REGISTRY_SCHEMAS, "corrections": CORRECTIONS})
    repaired, corrections = corrected_registry(tables)
    store.commit(replace={**repaired, "corrections": corrections}, note="repair")
    store_registry(spark, {name: store.read(name) for name in S.LOAD_ORDER}, join(output_dir, "registry"))
    return store.read("corrections")
