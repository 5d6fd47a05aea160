"""From raw documents to piece ids for training, in five stages.

Each stage reads what the one before it wrote: documents in no known language
go, one document of each near-duplicate group stays, secrets are masked,
sources are mixed to their weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.llm import language, mixing, pieces, secrets, simhash
from roadledger.llm.common import read_table, staged
from roadledger.llm.queries import piece_model


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.keep_identified(docs, language.fit(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle_words=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Ids and source spans of each document's pieces; the text itself is left out."""
    return pieces.encode(docs, piece_model()).select("doc_id", "lang", "source", "pieces.*")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
