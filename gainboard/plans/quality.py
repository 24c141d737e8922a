"""Data-quality views: orphans, gaps, regressions, repeats and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.gains import all_family_rows
from gainboard.operators.players import orphan_rows
from gainboard.operators.scoring import usable_rates
from gainboard.operators.series import later_min, series_steps
from gainboard.plans.common import tables
from gainboard.schemas import BOSS, FACT_TABLES, SKILL
from gainboard.sources.tables import read_table

SERIES = ["player_id", "family", "metric"]


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_family_rows(tables(spark, data_dir, "skilling", "bossing", "clues"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    players = read_table(spark, data_dir, "players")
    parts = []
    for name in FACT_TABLES:
        lost = orphan_rows(read_table(spark, data_dir, name), players)
        parts.append(lost.groupBy("player_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("created_date").alias("first_created"))
            .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "player_id", "n_rows", "first_created")


def null_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _long(spark, data_dir).groupBy("family", "metric").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reading").isNull()).alias("n_null"),
        F.count_if(F.col("reading") == -1).alias("n_unranked"),
        F.count_if(F.col("rank").isNull()).alias("n_null_rank"))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = series_steps(_long(spark, data_dir), SERIES, ["reading"])
    fell = (F.col("reading").isNotNull() & F.col("previous_reading").isNotNull()
            & (F.col("reading") < F.col("previous_reading")))
    return steps.filter(fell).select("family", "id", "player_id", "metric", "previous_reading", "reading")


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = series_steps(read_table(spark, data_dir, "stats"), ["player_id"], [],
                         carry=["snapshot_date", "id"])
    repeat = (F.col("snapshot_date").isNotNull()
              & (F.col("snapshot_date") == F.col("previous_snapshot_date")))
    return steps.filter(repeat).select("id", "player_id", "snapshot_date", "created_date",
                                       F.col("previous_id").alias("previous_id"))


def same_second_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = read_table(spark, data_dir, "stats").filter(F.col("created_date").isNotNull())
    grouped = stats.groupBy("player_id", "created_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    return grouped.filter(F.col("n_rows") >= 2)


def first_seen_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _long(spark, data_dir).groupBy("family", "metric").agg(
        F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created"),
        F.countDistinct("player_id").alias("n_players"), F.count(F.lit(1)).alias("n_rows"))


def late_restored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows preceded in id order by a row stored later in time."""
    marked = later_min(_long(spark, data_dir), SERIES, "id")
    return marked.filter(F.col("later_min_id") < F.col("id")).select(
        "family", "id", "player_id", "metric", "created_date")


def derived_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates implied by upstream's hour figures beside the hand-kept ones."""
    t = tables(spark, data_dir, "skilling", "bossing", "rates")
    rows = all_family_rows(t, [SKILL, BOSS])
    usable = rows.filter((F.col("reading") > 0) & (F.col("hours") > 0))
    implied = usable.groupBy("family", "metric").agg(
        (F.sum(F.col("reading").cast("double")) / F.sum("hours")).alias("implied_rate"),
        F.count(F.lit(1)).alias("n_rows"))
    given = usable_rates(t["rates"]).select("family", "metric", F.col("rate").alias("given_rate"))
    return implied.join(given, ["family", "metric"], "left")


def impossible_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains worth more hours than passed upstream between the two snapshots.

    They point to bad readings or foul play.  Only metrics with a positive
    rate can be judged.
    """
    t = tables(spark, data_dir, "skilling", "bossing", "clues", "rates")
    rates = usable_rates(t["rates"]).filter(F.col("rate") > 0)
    rated = all_family_rows(t).join(rates, ["family", "metric"], "left_semi")
    steps = series_steps(rated.select("id", *SERIES, "reading", "snapshot_date", "created_date"),
                         SERIES, ["reading"], carry=["snapshot_date"])
    elapsed = F.unix_micros("snapshot_date") - F.unix_micros("previous_snapshot_date")
    gains = steps.withColumn("gain", F.col("reading") - F.col("previous_reading")).filter(F.col("gain") > 0)
    judged = gains.withColumn("elapsed_hours", elapsed / 3_600_000_000).join(rates, ["family", "metric"]).withColumn(
        "gain_hours", F.col("gain") / F.col("rate"))
    return judged.filter(F.col("gain_hours") > F.col("elapsed_hours")).select(
        "family", "id", "player_id", "metric", "gain", "gain_hours", "elapsed_hours")
