"""Jobs over landed roster documents and the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainboard.functions.labels import simple_lower
from gainboard.operators import roster as ops
from gainboard.operators.membership import membership_spans
from gainboard.plans.jobs import load_roster_batch, working_store
from gainboard.sources.documents import load_roster_documents
from gainboard.sources.tables import read_table, table_path


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_roster_documents(spark, table_path(data_dir, "roster_docs"))


def flatten_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_roster(_roster(spark, data_dir)).select("doc_id", "pos", "rsn", "team", "build")


def dedupe_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = ops.flatten_roster(_roster(spark, data_dir))
    return ops.dedupe_roster(flat).select("rsn", "team", "build", "doc_id", "pos")


def register_new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the players that rosters name for the first time; returns the rows added."""
    return load_roster_batch(working_store(spark, data_dir), _roster(spark, data_dir))


def latest_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants of each competition's most recent successful fetch."""
    docs = _roster(spark, data_dir).filter(F.col("participations").isNotNull())
    latest = (docs.groupBy("competition_id")
                  .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")))
    flat = ops.flatten_roster(docs.join(latest.select("doc_id"), "doc_id", "left_semi"))
    first = F.min_by(F.struct("team", "build", "pos"), F.col("pos"))
    names = (flat.filter(F.col("rsn").isNotNull())
                 .groupBy("competition_id", "doc_id", "rsn").agg(first.alias("f")))
    return names.select("competition_id", "doc_id", "rsn", "f.team", "f.build", "f.pos")


def roster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was on which team of each competition, from when to when."""
    return membership_spans(_roster(spark, data_dir))


def roster_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, distinct names and first-time names of every successful fetch."""
    docs = _roster(spark, data_dir).filter(F.col("participations").isNotNull())
    flat = ops.flatten_roster(docs)
    named = flat.filter(F.col("rsn").isNotNull())
    firsts = (named.groupBy("competition_id", "rsn").agg(F.min("doc_id").alias("doc_id"))
                   .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_new_names")))
    per_doc = named.groupBy("doc_id").agg(F.countDistinct("rsn").alias("n_names"))
    base = docs.select("doc_id", "competition_id", "fetched_at",
                       F.size("participations").cast("bigint").alias("n_entries"))
    return (base.join(per_doc, "doc_id", "left").join(firsts, "doc_id", "left")
                .select("doc_id", "competition_id", "fetched_at", "n_entries",
                        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
                        F.coalesce("n_new_names", F.lit(0)).cast("bigint").alias("n_new_names")))


def roster_team_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored players whom rosters list on another team than the stored one."""
    flat = ops.flatten_roster(_roster(spark, data_dir)).filter(F.col("rsn").isNotNull())
    players = read_table(spark, data_dir, "players").select(
        F.col("id").alias("player_id"), "rsn", F.col("team").alias("stored_team"))
    joined = flat.join(players, "rsn", "inner").withColumnRenamed("team", "landed_team")
    differs = ~F.col("landed_team").eqNullSafe(F.col("stored_team"))
    return (joined.filter(differs)
                  .groupBy("player_id", "rsn", "stored_team", "landed_team")
                  .agg(F.count(F.lit(1)).alias("n_entries"), F.min("doc_id").alias("first_doc_id")))


def case_variant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names that become equal when case is ignored."""
    players = read_table(spark, data_dir, "players")
    listed = ops.flatten_roster(_roster(spark, data_dir)).filter(F.col("rsn").isNotNull())
    names = (players.select("rsn", F.lit(True).alias("registered"))
                    .unionByName(listed.select("rsn", F.lit(False).alias("registered")))
                    .groupBy("rsn").agg(F.max("registered").alias("registered"))
                    .withColumn("folded", simple_lower("rsn")))
    w = Window.partitionBy("folded")
    shared = names.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") > 1)
    return shared.select("folded", "rsn", "registered")


def team_roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    players = read_table(spark, data_dir, "players")
    active = read_table(spark, data_dir, "stats").select(F.col("player_id").alias("id")).distinct()
    flagged = players.join(active.withColumn("_active", F.lit(1)), "id", "left")
    return flagged.groupBy("team").agg(F.count(F.lit(1)).alias("n_players"),
                                       F.count("_active").alias("n_with_snapshots"))


def players_without_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    players = read_table(spark, data_dir, "players")
    seen = None
    for name in ("stats", "skilling", "bossing", "clues"):
        ids = read_table(spark, data_dir, name).select(F.col("player_id").alias("id")).distinct()
        seen = ids if seen is None else seen.unionByName(ids)
    return players.join(seen, "id", "left_anti").select("id", "rsn", "team", "created_date")
