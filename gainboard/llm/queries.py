"""The operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gainboard.llm import (bpe, hosts, minhash, mixing, pages, periodic, quality, quantised, repeats, secrets, vantage,
                           voting, whitening)
from gainboard.llm.storage import read_collection
from gainboard.session import fresh_folder


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return pages.extract_main_text(read_collection(spark, data_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    return quantised.near_duplicate_vectors(read_collection(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = read_collection(spark, data_dir, "embeddings")
    return vantage.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(read_collection(spark, data_dir, "documents"), words=4, similarity=0.8)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats others, and a digest of the rest."""
    cut = repeats.remove_repeats(read_collection(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights of all documents, and which of them resampling keeps."""
    return quality.resample(read_collection(spark, data_dir, "documents"), read_collection(spark, data_dir, "labels"))[0]


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets per document, from a new ledger."""
    found = secrets.scan_secrets(read_collection(spark, data_dir, "documents"), fresh_folder(spark, "secret-ledger"))
    base = secrets.BASE_RULES

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_rank(rank):
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", *[of_rank(i).alias(f"n_{rule.kind}") for i, rule in enumerate(base)],
                        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return hosts.judge_urls(read_collection(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the bytes they decode to."""
    docs = read_collection(spark, data_dir, "documents").select("doc_id", "text")

    @F.arrow_udf("string")
    def ids_sha256(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in ids])

    tokens = bpe.decode(bpe.encode(docs))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         ids_sha256("token_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mix = mixing.mix_sources(read_collection(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the weighed votes of all quality rules keep."""
    return voting.judge_quality(read_collection(spark, data_dir, "documents"))


def component_scores(vectors: DataFrame) -> DataFrame:
    """Whitened vectors of ``vec_id`` and ``embedding``, one row per vector and component.

    Beside them stand the share of variance that the component explains, the
    number of vectors, how far whitened rows are from unit covariance, and each
    vector's ``deviation``: the sum over its entries of (n * entry - total)
    squared. With whole numbers that is exact, or NULL beyond 64 bits.
    """
    rows, fit = whitening.whiten(vectors)
    entry = rows.schema["vector"].dataType.elementType
    totals = F.lit(fit.sums or None).cast(f"array<{entry.simpleString()}>")
    apart = F.transform(F.arrays_zip("vector", totals.alias("total")),
                        lambda e: F.try_subtract(F.try_multiply(e["vector"], F.lit(fit.n).cast(entry)), e["total"]))
    deviation = F.aggregate(apart, F.lit(0).cast(entry), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    scores = rows.select("vec_id", deviation.cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return scores.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(F.lit(fit.explained or None).cast("array<double>"), F.col("at")).alias("explained"),
                         F.lit(fit.identity_error).alias("identity_error"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """How often each document repeats a phrase over and over, its strongest run, and digests of all runs and of what is left.

    The strongest run has the most periods; ties go to the first, then to the shorter period.
    """
    found = periodic.collapse_runs(docs)
    strongest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"),
                         F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
