"""Steps from raw documents to training tokens, each on a table like ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gainboard.llm import bpe, minhash, mixing, quality, secrets
from gainboard.llm.storage import free_name, keep, read_collection, sent_if_few
from gainboard.session import fresh_folder


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling towards the good ones in ``labels`` keeps."""
    return docs.filter(quality.resample(docs, read_collection(spark, data_dir, "labels"))[1])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows without an id stay; repeated rows of one id stay or go together.
    """
    copies = keep(minhash.near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_copy")), "copies")
    copies = sent_if_few(copies)
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact_secrets(docs, fresh_folder(spark, "secret-ledger"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, as repeated rows.

    Repeated rows of one id, or rows without one, share one number of copies.
    """
    key, number, copy = (free_name(docs, name) for name in ("_id", "_copies", "_copy"))
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(number))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies[key])).filter(F.col(number) > 0)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(number).cast("int")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids per row with their number, and the number of bytes they decode to."""
    tokens = bpe.decode(bpe.encode(docs.select("doc_id", "source", "lang", "text")))
    return tokens.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"),
                         F.octet_length("decoded").alias("n_bytes"))
