"""Joins between facts and the players dimension.

``players`` is small next to the fact tables.  No join here carries a
broadcast hint: Spark broadcasts it only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks
at run time), and falls back to a shuffled join, with skewed-partition
splitting, beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_players(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Inner equi-join on ``player_id = players.id`` adding ``rsn`` and ``team``.

    Facts of unknown players and players without facts drop out.
    """
    dim = players.select(F.col("id").alias("player_id"), "rsn", "team")
    return facts.join(dim, "player_id", "inner")


def ids_by_name(players: DataFrame) -> DataFrame:
    """One id per exact name: the largest id when a name is stored twice."""
    return players.groupBy("rsn").agg(F.max("id").alias("player_id"))


def resolve_player_ids(docs: DataFrame, players: DataFrame) -> DataFrame:
    """Attach the stored id to each document by exact name; others drop out."""
    return docs.join(ids_by_name(players), "rsn", "inner")


def orphan_rows(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Fact rows whose player_id matches no stored player."""
    return facts.join(players.select(F.col("id").alias("player_id")), "player_id", "left_anti")
