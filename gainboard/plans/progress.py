"""Who played when, how teams race, and how gains are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators import profiles, race, sessions
from gainboard.operators.gains import all_family_rows
from gainboard.plans import analytics
from gainboard.plans.common import tables
from gainboard.session import fresh_folder


def _timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of registered players with a metric and a store time, with the player's team."""
    t = tables(spark, data_dir, "players", "skilling", "bossing", "clues")
    rows = all_family_rows(t).filter(F.col("metric").isNotNull() & F.col("created_date").isNotNull())
    return rows.select("id", "player_id", "family", "metric", "reading", "created_date").join(
        t["players"].select(F.col("id").alias("player_id"), "team"), "player_id")


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's sessions, at most a day between rises, and what they brought."""
    return sessions.play_sessions(_timed_rows(spark, data_dir).drop("team"))


def team_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's estimated gain per metric at each midnight."""
    gains = race.gains_at_midnights(_timed_rows(spark, data_dir), ["player_id", "team", "family", "metric"])
    return gains.groupBy("team", "family", "metric", "midnight").agg(
        F.count(F.lit(1)).alias("n_players"), F.sum("gain").alias("gain"))


def gain_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active players and the spread of daily gains for every week, from stored daily summaries."""
    path = fresh_folder(spark, "daily-gain-summaries")
    profiles.summarise_days(analytics.daily_gains(spark, data_dir)).write.parquet(path)
    summaries = spark.read.parquet(path)
    return profiles.gains_between(summaries, profiles.weeks_of(summaries))
