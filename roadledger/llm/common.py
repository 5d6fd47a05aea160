"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.sources import workspace


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of parts) of a data folder."""
    return spark.read.parquet(workspace.join(data_dir, f"{name}.parquet"))


def staged(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read back."""
    return workspace.staged(df, "corpus")


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def column(df: DataFrame, name: str) -> Column:
    """A column by its plain name, dots and blanks included."""
    return df["`" + name.replace("`", "``") + "`"]


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from its id written as text (NULL: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
