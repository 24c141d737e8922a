"""Landed documents: competition rosters and player snapshot bodies.

Both are read with explicit schemas.  Snapshot bodies arrive as JSON text and
are parsed once with ``from_json``; the few rows the parser flags are checked
again for plain JSON syntax so that truncated text and well-formed bodies
without a snapshot get different quarantine reasons.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.timefmt import ingest_stamp, parse_timestamp
from gainboard.schemas import CORRUPT_FIELD, ROSTER_DOCS, SNAPSHOT_DOCS, SNAPSHOT_PAYLOAD
from gainboard.sources.tables import table_path

# Quarantine reasons.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
NO_SNAPSHOT = "no_snapshot"
# Repeated documents whose ids are sent to every task at most.
MOST_SENT = 1_000_000
# Where a document was read.
PLACE = "_place"


def load_roster_documents(spark: SparkSession, path: str) -> DataFrame:
    """Roster documents as landed, with the explicit nested schema."""
    return spark.read.schema(ROSTER_DOCS).parquet(path)


def load_snapshot_documents(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot documents as landed (envelope plus JSON text)."""
    return spark.read.schema(SNAPSHOT_DOCS).parquet(path)


def roster_documents(roster_docs: DataFrame, competition_id: int | None = None) -> DataFrame:
    """One row per roster fetch: list length and whether the fetch failed."""
    df = roster_docs
    if competition_id is not None:
        df = df.filter(F.col("competition_id") == F.lit(competition_id))
    return df.select(
        "doc_id", "fetched_at", "competition_id",
        F.when(F.col("participations").isNotNull(), F.size("participations"))
         .cast("int").alias("n_participations"),
        F.col("participations").isNull().alias("failed"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Count every doc_id once; redelivered copies are identical rows."""
    return docs.dropDuplicates(["doc_id"])


def with_places(docs: DataFrame) -> DataFrame:
    """Documents read from files, each with its file and its row there."""
    return docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE))


def single_deliveries(docs: DataFrame) -> DataFrame:
    """Like ``distinct_documents``, for documents with their bodies: those stay where they were read.

    Copies are found from ids and places in the files alone. Of each document
    delivered more than once the first copy stays. A stream's batch has places
    if the stream was read ``with_places``. Other documents that don't come
    straight from files are compared as they are.
    """
    if PLACE in docs.columns:
        placed, docs = docs, docs.drop(PLACE)
    else:
        try:
            placed = with_places(docs)
        except AnalysisException:
            return distinct_documents(docs)
    first = placed.groupBy(F.col("doc_id").alias("_id")).agg(F.min(PLACE).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = first.filter("_n > 1").drop("_n")
    # Sent to all tasks while few; beyond that both sides are shuffled.
    if repeated.count() <= MOST_SENT:
        repeated = F.broadcast(repeated)
    kept = placed.join(repeated, F.col("doc_id") == F.col("_id"), "left").filter(
        F.col("_first").isNull() | (F.col(PLACE) == F.col("_first")))
    return kept.select(*docs.columns)


def allow_repeated_names(spark: SparkSession) -> None:
    """Let a name stand twice in a JSON object, which is still valid.

    Streams run in a copy of their session, so it must be set before they start:
    Spark finds persisted documents again only if both sessions agree on it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_snapshot_documents(docs: DataFrame) -> DataFrame:
    """Parse bodies into ``doc`` (struct) and classify them.

    Adds ``doc`` (NULL unless the text is valid JSON), ``created_at``
    (snapshot time, NULL when absent or unparsable) and ``reason`` (NULL for
    a usable document, else the quarantine reason).
    """
    allow_repeated_names(docs.sparkSession)
    parsed = F.from_json(F.col("payload"), SNAPSHOT_PAYLOAD,
                         {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE",
                          "allowSingleQuotes": "false"})
    df = docs.withColumn("_parsed", parsed)
    # The typed parse ignores whatever follows the first value.  A second,
    # syntax-only parse of the body inside an object reaches the field after
    # it only if the body is one whole value.
    valid_json = F.expr(
        """coalesce(try_variant_get(try_parse_json(concat('{"body":', payload, ',"after body":0}')),
                                    '$["after body"]', 'int') = 0, false)""")
    df = df.withColumn("doc", F.when(valid_json, F.col("_parsed")))
    created_at = parse_timestamp(F.col("doc.latest_snapshot.created_at"))
    df = df.withColumn("created_at", created_at)
    reason = (F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
              .when(F.col("doc").isNull(), F.lit(MALFORMED))
              .when(F.col("doc.latest_snapshot.created_at").isNull(), F.lit(NO_SNAPSHOT)))
    return df.withColumn("reason", reason).drop("_parsed")


def valid_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def split_failed_documents(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable documents, rejected documents with their reason)."""
    return valid_documents(parsed), parsed.filter(F.col("reason").isNotNull())


def _map_size(col: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.size(col)).cast("int")


def snapshot_envelopes(parsed: DataFrame) -> DataFrame:
    """Envelope, snapshot time and totals of each parsed document."""
    return parsed.select(
        "doc_id", "fetched_at", "rsn", "created_at",
        F.col("doc.player.ehb").alias("ehb"),
        F.col("doc.player.ehp").alias("ehp"),
        _map_size("doc.latest_snapshot.data.skills").alias("n_skills"),
        _map_size("doc.latest_snapshot.data.bosses").alias("n_bosses"),
        _map_size("doc.latest_snapshot.data.activities").alias("n_activities"),
    )


def stamped(valid: DataFrame) -> DataFrame:
    """Add the stored time columns of a usable document."""
    return (valid.withColumn("snapshot_date", F.col("created_at"))
                 .withColumn("created_date", ingest_stamp("fetched_at")))


def read_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs"))
    return distinct_documents(snapshot_envelopes(parse_snapshot_documents(docs)))


def read_roster_documents(spark: SparkSession, data_dir: str,
                          competition_id: int | None = None) -> DataFrame:
    docs = load_roster_documents(spark, table_path(data_dir, "roster_docs"))
    return roster_documents(docs, competition_id)
