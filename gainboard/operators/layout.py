"""Fact tables laid out by player, so that a player's series are read and windowed where they lie."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gainboard.schemas import FAMILIES


def write_bucketed(rows: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Save ``rows`` as a catalogue table at ``path``, in buckets by player.

    Rows are shuffled to their buckets once, here, so that each bucket is one
    file, sorted by player and metric. Queries keyed by ``player_id``, alone or
    with other columns, then read whole buckets and shuffle no rows. By default
    there are as many buckets as the session has shuffle partitions.
    """
    buckets = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    metric = next((family.metric for family in FAMILIES if family.metric in rows.columns), None)
    (rows.repartition(buckets, "player_id").write.option("path", path)
         .bucketBy(buckets, "player_id").sortBy("player_id", *([metric] if metric else [])).saveAsTable(table))
