"""Upkeep of the stored history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.gains import all_family_rows
from gainboard.operators.layout import write_bucketed
from gainboard.operators.series import series_latest, series_steps
from gainboard.plans.common import tables
from gainboard.plans.jobs import ingest_batch, working_store
from gainboard.schemas import FACT_TABLES, FAMILIES
from gainboard.session import fresh_folder
from gainboard.sources.documents import load_snapshot_documents
from gainboard.sources.tables import read_table, table_path

# Metric column of each fact table, and the readings that reports are built from.
READINGS = {
    "stats": (None, ["ehb", "ehp", "ehc"]),
    "skilling": ("skill_name", ["exp", "ehp"]),
    "bossing": ("boss_name", ["kills", "ehb"]),
    "clues": ("clue_type", ["clue_completions"]),
}


def without_repeats(rows: DataFrame, players: DataFrame, metric: str | None, readings: list[str]) -> DataFrame:
    """Fact rows without those that only repeat the reading before them.

    A series is the rows of one player name and metric.  The first of a run of
    equal rows stays, and so does the last row of a series, from which reports
    take the latest reading and change.  Rows of unknown players and rows with
    a NULL metric belong to no series and stay.  An id registered under
    several names counts under the first by alphabet.
    """
    names = players.groupBy(F.col("id").alias("player_id")).agg(F.min("rsn").alias("_rsn"), F.lit(True).alias("_known"))
    joined = rows.join(names, "player_id", "left")
    in_series = F.col("_known").isNotNull() & (F.col(metric).isNotNull() if metric else F.lit(True))
    tracked = ["player_id", *readings]
    steps = series_steps(joined.filter(in_series), ["_rsn", *([metric] if metric else [])], [], carry=tracked)
    repeats = F.coalesce(F.col("player_id") == F.col("previous_player_id"), F.lit(False)) & ~F.col("closes_series")
    for reading in readings:
        repeats &= F.col(reading).eqNullSafe(F.col(f"previous_{reading}"))
    return steps.filter(~repeats).select(*rows.columns).union(joined.filter(~in_series).select(*rows.columns))


def compact_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the four fact tables of ``data_dir`` without repeated readings to ``out_dir``.

    Every report is the same over the written tables.  Returns ``table_name``,
    ``metric`` (NULL for the account totals) and the rows before and after.
    """
    t = tables(spark, data_dir, "players", *FACT_TABLES)
    counts = None
    for name, (metric, readings) in READINGS.items():
        without_repeats(t[name], t["players"], metric, readings).write.parquet(table_path(out_dir, name))
        label = (F.col(metric) if metric else F.lit(None).cast("string")).alias("metric")
        both = t[name].select(label, F.lit(1).alias("old")).union(
            read_table(spark, out_dir, name).select(label, F.lit(0).alias("old")))
        part = both.groupBy("metric").agg(F.sum("old").alias("n_before"), F.sum(1 - F.col("old")).alias("n_after"))
        part = part.select(F.lit(name).alias("table_name"), "metric", "n_before", "n_after")
        counts = part if counts is None else counts.union(part)
    return counts


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink the stored history into a new folder; the given one stays as it is."""
    return compact_tables(spark, data_dir, fresh_folder(spark, "compacted"))


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landed documents day by day, then merge all batches; returns batches and rows before and after."""
    store = working_store(spark, data_dir, "compacted-store")
    ingest_batch(store, load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs")), by_day=True)
    before = store.batch_counts(FACT_TABLES)
    store.compact()
    after = store.batch_counts(FACT_TABLES)
    return before.toDF("table_name", "n_batches_before", "n_rows_before").join(
        after.toDF("table_name", "n_batches_after", "n_rows_after"), "table_name").select(
        "table_name", "n_batches_before", "n_batches_after", "n_rows_before", "n_rows_after")


def lay_out_by_player(spark: SparkSession, data_dir: str, out_dir: str, prefix: str) -> dict[str, str]:
    """Save the fact tables in buckets by player; returns the catalogue name of each."""
    names = {name: f"{prefix}_{name}" for name in FACT_TABLES}
    for name, table in names.items():
        write_bucketed(read_table(spark, data_dir, name), table, table_path(out_dir, name))
    return names


def bucketed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading and gain of every series, from fact tables laid out by player.

    Only the layout moves rows. This query and later ones find each player's
    rows in one bucket.
    """
    names = lay_out_by_player(spark, data_dir, fresh_folder(spark, "bucketed"), f"history_{uuid.uuid4().hex[:12]}")
    parts = []
    for family in FAMILIES:
        rows = all_family_rows({family.table: spark.table(names[family.table])}, [family]).filter(F.col("metric").isNotNull())
        gains = series_latest(rows.select("id", "player_id", "family", "metric", "reading", "created_date"),
                              ["player_id", "metric"], ["reading"], ["family", "created_date"])
        parts.append(gains.select("player_id", "family", "metric", "reading", F.col("cumulative_reading").alias("gain"), "created_date"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
