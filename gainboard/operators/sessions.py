"""When players were playing: sessions of rising counters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.operators.series import series_steps

DAY = timedelta(days=1)


def rises(rows: DataFrame, keys: Sequence[str] = ("player_id", "family", "metric")) -> DataFrame:
    """Readings above the one before them in their series, with the ``gain``."""
    steps = series_steps(rows, keys, ["reading"])
    return steps.filter(F.col("reading") > F.col("previous_reading")).select(
        *keys, "created_date", (F.col("reading") - F.col("previous_reading")).alias("gain"))


def session_times(moments: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Sessions of each player: longest runs of times with less than ``gap`` from one to the next.

    Works on batches and on streams alike. Returns ``player_id``,
    ``started_at``, ``ended_at`` and the different ``times`` in between.
    """
    # Spark still joins times that are exactly its gap apart.
    shorter = f"{gap // timedelta(microseconds=1) - 1} microseconds"
    sessions = moments.groupBy("player_id", F.session_window("created_date", shorter)).agg(
        F.min("created_date").alias("started_at"), F.max("created_date").alias("ended_at"),
        F.collect_set("created_date").alias("times"))
    return sessions.drop("session_window")


def play_sessions(rows: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Sessions with what each of them brought per metric.

    Only a player's different times go through the session window. Rises then
    find their session by player and time, so that a busy player's rises stay
    spread over many tasks.
    """
    risen = rises(rows)
    sessions = session_times(risen.select("player_id", "created_date").distinct(), gap)
    session = ["player_id", "started_at", "ended_at", "n_snapshots"]
    moments = sessions.withColumn("n_snapshots", F.size("times").cast("bigint")).select(
        *session, F.explode("times").alias("created_date"))
    gains = risen.join(moments, ["player_id", "created_date"]).groupBy(*session, "family", "metric").agg(F.sum("gain").alias("gain"))
    return gains.groupBy(*session).agg(F.sort_array(F.collect_list(F.struct("family", "metric", "gain"))).alias("gains"))
