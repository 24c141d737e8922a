"""Roster documents to players: flatten, first occurrence wins, insert-only.

Names are exact identities (case, spaces and Unicode count).  The first
listing of a name, by document id and list position, fixes its team and
build; names already stored are never updated.  New players are numbered
after the largest stored id in first-occurrence order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.timefmt import ingest_stamp


def flatten_roster(docs: DataFrame) -> DataFrame:
    """One row per participation (NULL names included), with its position."""
    listed = docs.filter(F.col("participations").isNotNull()).select(
        "doc_id", "fetched_at", "competition_id",
        F.posexplode("participations").alias("pos", "p"))
    return listed.select(
        "doc_id", F.col("pos").cast("int").alias("pos"),
        F.col("p.participation.player.display_name").alias("rsn"),
        F.col("p.participation.data.team_name").alias("team"),
        F.col("p.participation.player.build").alias("build"),
        "fetched_at", "competition_id")


def dedupe_roster(flat: DataFrame) -> DataFrame:
    """First occurrence of each exact name by (doc_id, pos).

    An aggregate rather than a window, so partial aggregation on the map
    side keeps names listed in many fetches cheap.
    """
    first = F.min_by(F.struct("team", "build", "doc_id", "pos", "fetched_at"),
                     F.struct("doc_id", "pos"))
    picked = flat.filter(F.col("rsn").isNotNull()).groupBy("rsn").agg(first.alias("f"))
    return picked.select("rsn", "f.team", "f.build", "f.doc_id", "f.pos", "f.fetched_at")


def assign_player_ids(new: DataFrame, base_id: int) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in (doc_id, pos) order.

    Two-level numbering instead of one global sort: rows are counted per
    document, the counts are summed over documents (one row each), and
    rows are numbered within their own document only.
    """
    per_doc = new.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_doc.select("doc_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("doc_id").orderBy("pos")
    numbered = new.join(offsets, "doc_id", "inner").withColumn(
        "_k", F.col("_offset") + F.row_number().over(within))
    return numbered.withColumn("id", F.lit(base_id).cast("bigint") + F.col("_k")).drop("_offset", "_k")


def max_player_id(players: DataFrame) -> int:
    """The largest stored id (0 for an empty table); a single scalar."""
    return int(players.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")).first()["base"])


def register_new_players(deduped: DataFrame, players: DataFrame) -> DataFrame:
    """Rows to append to players: names not stored yet, with new ids."""
    new = deduped.join(players.select("rsn"), "rsn", "left_anti")
    numbered = assign_player_ids(new, max_player_id(players))
    stamp = ingest_stamp("fetched_at")
    return numbered.select("id", "rsn", "team", "build", stamp.alias("created_date"),
                           stamp.alias("modified_date"))
