"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gainboard.llm import hashing
from gainboard.llm.storage import keep, ship_package

BUCKETS = 1 << 14
# Labelled documents that the target model is fitted on, at most.
MOST_LABELS = 20_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and rows of all words, runs of signs, and pairs of neighbours among them.

    Pairs of one token with itself share a bucket, whatever the token.
    """
    tokens, rows = hashing.token_hashes(data, offsets, hashing.WORDS_AND_SIGNS)
    pairs = rows[1:] == rows[:-1]
    one, next_one = tokens[:-1][pairs], tokens[1:][pairs]
    both = np.where(one == next_one, np.uint64(1), hashing.mix(one * np.uint64(3) + next_one))
    buckets = (np.concatenate([tokens, both]) % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.concatenate([rows, rows[1:][pairs]])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of one task, over all its texts and over those marked as target."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        wanted = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        for first, data, offsets in hashing.text_chunks(batch.column("text")):
            buckets, rows = _grams(data, offsets)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[wanted[first + rows]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([np.arange(BUCKETS), raw, target], ["bucket", "raw", "target"])


def fit_log_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most_labels: int = MOST_LABELS) -> tuple[np.ndarray, float]:
    """Log probability ratio, target over raw, of every n-gram bucket; and the share of documents to keep.

    The raw model counts all texts. The target model counts those labelled
    ``quality`` 1, in a sample of at most ``most_labels`` labelled documents
    taken by hash of their id. Rare buckets are pulled towards ratio one. The
    share to keep is that of good ones among all labelled documents plus two
    standard errors, so that chance among the labels costs no good document. Only the bucket counts
    reach the driver. Without texts or good labels all ratios are one and
    everything is kept.
    """
    ship_package(docs.sparkSession)
    rated = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    labelled, share = rated.agg(F.count(F.lit(1)), F.avg((F.col("quality") == 1).cast("double"))).first()
    sample = keep(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels), "quality-labels")
    good = sample.filter("quality = 1").select(F.col("doc_id").alias("_labelled"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # The sample is bounded, so it may go to every task.
    marked = texts.join(F.broadcast(good), F.col("_id") == F.col("_labelled"), "left").select(
        "text", F.col("_labelled").isNotNull().alias("target"))
    counts = marked.mapInArrow(_count_grams, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts.bucket], target[counts.bucket] = counts.raw, counts.target
    if not raw.sum() or not target.sum():
        return np.zeros(BUCKETS), 1.0
    prior = (raw + 1) / (raw + 1).sum()
    return np.log((target + 5 * BUCKETS * prior) / (target.sum() + 5 * BUCKETS)) - np.log(prior), min(
        1.0, share + 2 * (share * (1 - share) / labelled) ** 0.5)


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """Log importance weight of a text: the sum of its n-grams' log ratios; 0 without any."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for first, data, offsets in hashing.text_chunks(texts):
            buckets, rows = _grams(data, offsets)
            count = len(offsets) - 1
            weights[first:first + count] = np.bincount(rows, log_ratios[buckets], minlength=count)
        return pa.array(weights)
    return weigh(text)


def gumbel_key(doc_id: Column, weight: Column, seed: int = 0) -> Column:
    """``weight`` plus Gumbel noise fixed by id and seed.

    The k largest keys are a sample of k documents without replacement, drawn
    in proportion to the weights whose logarithm ``weight`` is.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(2**52)) + 0.5) / 2.0**52
    return weight - F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of ``column``, counting repeats; minus infinity if there are fewer, infinity for none.

    Counts rows per equal bin between the bounds in play and narrows these to
    the bin with the wanted row, until it holds a single value.
    """
    value = F.col(column)
    if k < 1:
        return float("inf")
    low, high, n = keys.agg(F.min(value), F.max(value), F.count(value)).first()
    if n < k:
        return float("-inf")
    above = 0
    while low < high:
        at = F.least(F.floor((value - low) / ((high - low) / bins)), F.lit(bins - 1))
        found = keys.filter(value.between(low, high)).groupBy(at.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(found, key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 0) -> tuple[DataFrame, Column]:
    """Scores of all documents, and a condition on ``docs`` that holds for those selected.

    The scores have one row per input row: ``doc_id``, ``log_weight`` (how
    much likelier the text is under the model of good texts than under that of
    all texts), ``key`` (with Gumbel noise) and ``kept``. As many documents are
    kept as ``fit_log_ratios`` finds good, those with the largest keys; ties at
    the end are all kept. NULL and empty texts weigh 0, as neither good nor
    bad. Rows without an id share their noise.
    """
    log_ratios, share = fit_log_ratios(docs, labels, id_col, text_col)
    weight = log_weight(F.col(text_col), log_ratios)
    scores = keep(docs.select(F.col(id_col).alias("doc_id"), weight.alias("log_weight")).withColumn(
        "key", gumbel_key(F.col("doc_id"), F.col("log_weight"), seed)), "quality-scores")
    least = kth_largest(scores, "key", round(share * scores.count()))
    return (scores.withColumn("kept", F.col("key") >= least),
            gumbel_key(F.col(id_col), weight, seed) >= least)
