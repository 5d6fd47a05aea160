"""One function per corpus job: takes a session and a data folder, returns a DataFrame."""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm import (
    alignment,
    articles,
    embeddings,
    language,
    mixing,
    passages,
    pieces,
    secrets,
    sharding,
    simhash,
    top_products,
    toxicity,
)
from roadledger.llm.common import fold, read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def piece_model(folder: str | None = None) -> bytes:
    """The piece model's bytes, from a folder of tokenizer files (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Tokens and merge ranks of the byte-level vocabulary, from the same folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_RANKS), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 16 shards of near-equal size; equal texts stay together."""
    placed = sharding.shard_by_size(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mixture of all sources in which small sources weigh more than their size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.col("pieces.ids")
    return pieces.encode(docs, piece_model(), decoded="decoded").select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a network that never saw a third of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model that never saw a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has secrets: counts by kind, a digest of the certain ones, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    certain = F.filter("secrets", lambda s: s["rank"] < len(secrets.SECRETS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, p.kind)) for p in secrets.SECRETS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{p.kind}")
              for p, others in zip(secrets.SECRETS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the passages that an earlier document has, and the spans removed."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates under its label, and the smallest vector of its group."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every 50th vector, on components rounded down to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    return top_products.top_products(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = articles.extract_articles(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over each document."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), byte_ranks(), piece_model())
