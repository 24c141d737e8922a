"""Jobs over landed snapshot documents (read-only views of what ingest does)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.labels import metric_label
from gainboard.operators import ingest as ops
from gainboard.operators.players import resolve_player_ids as _resolve
from gainboard.operators.roster import flatten_roster
from gainboard.plans.jobs import working_store
from gainboard.sources.documents import (distinct_documents, load_roster_documents,
                                         load_snapshot_documents, parse_snapshot_documents, single_deliveries,
                                         split_failed_documents as _split, stamped)
from gainboard.sources.store import QUARANTINE
from gainboard.sources.tables import read_table, table_path

_MAPS = (("skills", ops.SKILLS), ("bosses", ops.BOSSES), ("activities", ops.ACTIVITIES))


def _valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable landed documents, redelivered copies included: callers drop those from narrow rows."""
    docs = load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs"))
    return _split(parse_snapshot_documents(docs))[0]


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed document once, parsed and classified."""
    docs = load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs"))
    return parse_snapshot_documents(single_deliveries(docs))


def usable_documents(parsed: DataFrame, players: DataFrame) -> DataFrame:
    """Valid documents of stored names, with player_id and stored times."""
    valid, _ = _split(parsed)
    return stamped(_resolve(valid, players))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_documents(parsed_documents(spark, data_dir), read_table(spark, data_dir, "players"))


def split_failed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put unusable documents into the store's quarantine; returns them with the reason."""
    _, rejected = _split(parsed_documents(spark, data_dir))
    store = working_store(spark, data_dir)
    with store.batch("quarantine") as batch_id:
        store.write_batch(QUARANTINE, rejected, batch_id)
    return store.batch_rows(QUARANTINE, batch_id).select("doc_id", "rsn", "reason")


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = distinct_documents(_valid_deliveries(spark, data_dir).select("doc_id", "rsn"))
    return _resolve(valid, read_table(spark, data_dir, "players")).select("doc_id", "rsn", "player_id")


def flatten_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_skills(_usable(spark, data_dir)).drop("id")


def flatten_bosses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_bosses(_usable(spark, data_dir)).drop("id")


def route_clue_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_clue_activities(_usable(spark, data_dir)).drop("id")


def route_guardian_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_guardian_activities(_usable(spark, data_dir)).drop("id")


def union_boss_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.union_boss_sources(_usable(spark, data_dir)).drop("id")


def extract_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extract_player_totals(_usable(spark, data_dir)).drop("id")


def unrouted_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unrouted_activities(_usable(spark, data_dir))


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric slug in valid documents (any name) with its stored label."""
    valid = _valid_deliveries(spark, data_dir)
    parts = []
    for family, path in _MAPS:
        parts.append(valid.select("doc_id", F.lit(family).alias("family"),
                                  F.explode(F.map_values(F.col(path))).alias("e"))
                          .select("doc_id", "family", F.col("e.metric").alias("slug")))
    slugs = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("slug").isNotNull())
    counted = slugs.groupBy("family", "slug").agg(F.countDistinct("doc_id").alias("n_documents"))
    return counted.select("family", "slug", metric_label("slug").alias("label"), "n_documents")


def document_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between the upstream observation and the fetch of each document."""
    valid = distinct_documents(
        _valid_deliveries(spark, data_dir).select("doc_id", "rsn", "created_at", "fetched_at"))
    lag = (F.unix_micros("fetched_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return valid.select("doc_id", "rsn", "created_at", "fetched_at", lag.alias("lag_seconds"))


def redelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs"))
    counted = docs.groupBy("doc_id").agg(F.first("rsn").alias("rsn"), F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1)


def unregistered_snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with usable documents but no stored player, and whether a roster lists them."""
    valid = _valid_deliveries(spark, data_dir)
    players = read_table(spark, data_dir, "players")
    unknown = valid.join(players.select("rsn"), "rsn", "left_anti")
    per_name = unknown.groupBy("rsn").agg(F.countDistinct("doc_id").alias("n_documents"))
    roster = flatten_roster(load_roster_documents(spark, table_path(data_dir, "roster_docs")))
    listed = roster.filter(F.col("rsn").isNotNull()).select("rsn").distinct().withColumn("in_roster", F.lit(True))
    return (per_name.join(listed, "rsn", "left")
                    .select("rsn", "n_documents", F.coalesce("in_roster", F.lit(False)).alias("in_roster")))
