"""Long-form readings of all metric families and their per-series gains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.operators.players import attach_players
from gainboard.operators.series import first_key, series_latest
from gainboard.schemas import FAMILIES, Family


def family_rows(table: DataFrame, family: Family) -> DataFrame:
    """A fact table in the shared long form.

    Columns: id, player_id, family, metric, reading, hours, rank,
    snapshot_date, created_date.
    """
    hours = F.col(family.hours) if family.hours else F.lit(None).cast("double")
    return table.select(
        "id", "player_id", F.lit(family.name).alias("family"),
        F.col(family.metric).alias("metric"), F.col(family.reading).alias("reading"),
        hours.alias("hours"), "rank", "snapshot_date", "created_date")


def all_family_rows(tables: Mapping[str, DataFrame],
                    families: Sequence[Family] = FAMILIES) -> DataFrame:
    """Union of the family tables in long form (one scan each, no shuffle)."""
    parts = [family_rows(tables[f.table], f) for f in families]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_by_name(long_rows: DataFrame, players: DataFrame, measures: Sequence[str],
                   with_first_key: bool = False) -> DataFrame:
    """The latest row of every (rsn, family, metric) series (see ``series_latest``), with its team.

    Series are keyed by name as the reports are; facts of unknown players and
    rows with a NULL metric are dropped.  While every name belongs to one
    player, series are built by player id and only their latest rows meet the
    players; otherwise all rows do.
    """
    rows = long_rows.filter(F.col("metric").isNotNull())
    if players.groupBy("rsn").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty():
        latest = series_latest(rows, ["player_id", "family", "metric"], measures, ["created_date"])
        named = attach_players(latest, players).drop("player_id")
        return named.withColumn("first_key", first_key()) if with_first_key else named
    return series_latest(attach_players(rows, players), ["rsn", "family", "metric"], measures,
                         ["team", "created_date"], with_first_key=with_first_key)


def series_gains(long_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Per (rsn, family, metric): the gain of the series since its first row."""
    latest = latest_by_name(long_rows, players, ["reading"])
    return latest.select("rsn", "team", "family", "metric",
                         F.col("cumulative_reading").alias("gain"))
