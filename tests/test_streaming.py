"""Streams give the same result as the batch jobs, across restarts."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from gainboard.plans.jobs import  working_store
from gainboard.session import DISK_STATE_STORE, STATE_STORE_KEY
from gainboard.sources.documents import load_snapshot_documents
from gainboard.sources.store import  read_report
from gainboard.sources.tables import table_path
from gainboard.streaming import (start_ingest_volume, start_latest_readings
                                 )
from gainboard.streaming.boards import ingest_volume, latest_readings


def _land(df, folder: str, parts: int, start: int = 0) -> None:
    """Write ``df`` as ``parts`` files, oldest first, by doc_id ranges."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("doc_id")))
    for k in range(1, parts + 1):
        chunk = ordered.filter(F.col("_part") == k).drop("_part")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{start + k:03d}"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_boards_equal_batch(spark, sf001, scratch_dir):
    docs = load_snapshot_documents(spark, table_path(sf001, "snapshot_docs"))
    landing = os.path.join(scratch_dir, "landing")
    # Late documents first: arrival order must not matter.
    _land(docs.orderBy(F.col("doc_id").desc()), landing, 3)
    out = os.path.join(scratch_dir, "boards")
    _run(start_latest_readings(spark, landing + "/*", out, os.path.join(scratch_dir, "c1"), max_files_per_trigger=1))
    _run(start_ingest_volume(spark, landing + "/*", out, os.path.join(scratch_dir, "c2"), max_files_per_trigger=1))
    assert sorted(read_report(spark, out, "latest_readings").collect()) == sorted(latest_readings(docs).collect())
    assert sorted(read_report(spark, out, "ingest_volume").collect()) == sorted(ingest_volume(docs).collect())


def test_boards_resume_after_restart(spark, sf001, scratch_dir):
    docs = load_snapshot_documents(spark, table_path(sf001, "snapshot_docs"))
    landing = os.path.join(scratch_dir, "landing")
    later = docs.filter(F.col("doc_id") >= 1580547965049)
    earlier = docs.filter(F.col("doc_id") < 1580547965049)
    out = os.path.join(scratch_dir, "boards")
    c1, c2 = os.path.join(scratch_dir, "c1"), os.path.join(scratch_dir, "c2")
    # The later documents land first; after the restart the earlier (late)
    # ones land together with redelivered copies of documents already seen.
    _land(later, landing, 2)
    _run(start_latest_readings(spark, landing + "/*", out, c1, max_files_per_trigger=1))
    _run(start_ingest_volume(spark, landing + "/*", out, c2, max_files_per_trigger=1))
    assert spark.conf.get(STATE_STORE_KEY) == DISK_STATE_STORE
    _land(earlier.unionByName(later.limit(7)), landing, 2, start=2)
    _run(start_latest_readings(spark, landing + "/*", out, c1, max_files_per_trigger=1))
    _run(start_ingest_volume(spark, landing + "/*", out, c2, max_files_per_trigger=1))
    assert sorted(read_report(spark, out, "latest_readings").collect()) == sorted(latest_readings(docs).collect())
    assert sorted(read_report(spark, out, "ingest_volume").collect()) == sorted(ingest_volume(docs).collect())
