"""Live boards kept by stateful streaming aggregations.

Both boards are idempotent in the face of redelivered documents: the latest
reading is a max-by aggregate (a copy cannot change it) and the volume board
drops repeated doc ids with streaming state.  Neither uses a watermark: late
documents must still count, so state is kept for every key.  Each board is
rewritten in full after every micro-batch (complete output mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gainboard.functions.labels import metric_label
from gainboard.functions.timefmt import utc_hour
from gainboard.operators.ingest import ACTIVITIES, BOSSES, SKILLS
from gainboard.schemas import SNAPSHOT_DOCS
from gainboard.session import fresh_folder, prefer_disk_state
from gainboard.sources.documents import parse_snapshot_documents
from gainboard.sources.store import publish_report, read_report
from gainboard.sources.tables import table_path
from gainboard.streaming.source import landed_stream

_READINGS = (("skills", SKILLS, "experience"), ("bosses", BOSSES, "kills"), ("activities", ACTIVITIES, "score"))


def latest_readings(docs: DataFrame) -> DataFrame:
    """Per (rsn, family, metric): the reading of the latest valid document."""
    parsed = parse_snapshot_documents(docs).filter(F.col("reason").isNull())
    parts = []
    for family, path, field in _READINGS:
        parts.append(parsed.select(
            "rsn", "doc_id", "created_at", F.lit(family).alias("family"),
            F.explode(F.map_values(F.col(path))).alias("e"))
            .select("rsn", "doc_id", "created_at", "family",
                    metric_label(F.col("e.metric")).alias("metric"),
                    F.col(f"e.{field}").cast("bigint").alias("reading")))
    readings = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("metric").isNotNull())
    latest = F.max_by(F.struct("reading", "created_at", "doc_id"), F.struct("created_at", "doc_id"))
    board = readings.groupBy("rsn", "family", "metric").agg(latest.alias("r"))
    return board.select("rsn", "family", "metric", "r.reading", "r.created_at", "r.doc_id")


def ingest_volume(docs: DataFrame) -> DataFrame:
    """Landed documents per UTC hour of fetch, usable and quarantined."""
    once = docs.dropDuplicates(["doc_id"])
    parsed = parse_snapshot_documents(once)
    return (parsed.groupBy(utc_hour("fetched_at").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n_docs"),
                       F.count_if(F.col("reason").isNull()).alias("n_valid"))
                  .withColumn("n_rejected", F.col("n_docs") - F.col("n_valid")))


def _start_board(board: DataFrame, out_dir: str, name: str, checkpoint: str,
                 available_now: bool, processing_time: str | None) -> StreamingQuery:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        publish_report(batch, out_dir, name)

    prefer_disk_state(board.sparkSession)
    writer = (board.writeStream.outputMode("complete").foreachBatch(handle)
                   .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_latest_readings(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    stream = landed_stream(spark, SNAPSHOT_DOCS, landing, max_files_per_trigger)
    return _start_board(latest_readings(stream), out_dir, "latest_readings", checkpoint,
                        available_now, processing_time)


def start_ingest_volume(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    stream = landed_stream(spark, SNAPSHOT_DOCS, landing, max_files_per_trigger)
    return _start_board(ingest_volume(stream), out_dir, "ingest_volume", checkpoint,
                        available_now, processing_time)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "board")
    query = start_latest_readings(spark, table_path(data_dir, "snapshot_docs"), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return read_report(spark, root, "latest_readings")


def stream_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "board")
    query = start_ingest_volume(spark, table_path(data_dir, "snapshot_docs"), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return read_report(spark, root, "ingest_volume")
