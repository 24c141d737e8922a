"""Who was on which team from when to when, from successive fetches of a competition's list.

A competition's list is fetched again and again. Names come, go and change
team in between, and a failed fetch says nothing about anyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.timefmt import utc_day
from gainboard.operators.roster import flatten_roster

SPAN = ("competition_id", "rsn")


def numbered_fetches(docs: DataFrame) -> DataFrame:
    """Successful fetches of each competition in turn, with the time of the next one.

    An empty list counts as a fetch: everyone has left.
    """
    in_turn = Window.partitionBy("competition_id").orderBy("fetched_at", "doc_id")
    return docs.filter(F.col("participations").isNotNull()).select("doc_id", "competition_id", "fetched_at").select(
        "*", F.row_number().over(in_turn).alias("turn"), F.lead("fetched_at").over(in_turn).alias("next_at"))


def membership_spans(docs: DataFrame) -> DataFrame:
    """One row per longest run of fetches that list a name with the same team.

    A name listed twice in one fetch counts with its first entry. ``left_at``
    is the time of the first fetch after the span, NULL while it lasts. No team
    is a team like any other here.
    """
    listed = flatten_roster(docs).filter(F.col("rsn").isNotNull()).groupBy("doc_id", "rsn").agg(
        F.min_by(F.struct("team"), "pos").alias("entry"))
    listed = listed.join(numbered_fetches(docs), "doc_id").select(
        *SPAN, "entry.team", "doc_id", "fetched_at", "turn", "next_at")
    in_turn = Window.partitionBy(*SPAN).orderBy("turn")
    goes_on = (F.lag("turn").over(in_turn) == F.col("turn") - 1) & F.lag("team").over(in_turn).eqNullSafe(F.col("team"))
    listed = listed.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    listed = listed.withColumn("_span", F.sum("_starts").over(in_turn))
    ends = listed.groupBy(*SPAN, "_span").agg(
        F.min_by(F.struct("doc_id", "fetched_at", "team"), "turn").alias("first"),
        F.max_by(F.struct("doc_id", "fetched_at", "next_at"), "turn").alias("last"), F.count(F.lit(1)).alias("n_fetches"))
    return ends.select(*SPAN, "first.team", F.col("first.doc_id").alias("first_doc_id"), F.col("first.fetched_at").alias("joined_at"),
                       F.col("last.doc_id").alias("last_doc_id"), F.col("last.fetched_at").alias("last_seen_at"), "n_fetches",
                       F.col("last.next_at").alias("left_at"))


def attach_memberships(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of ``rsn`` and ``created_date`` with each ``competition_id`` and ``team`` they had at that time.

    Rows and spans meet by name and UTC day, so a row only sees the spans that
    touch its day, and the rows of one busy player spread over many tasks. Rows
    outside all spans drop out.
    """
    last_day = F.lit(rows.agg(F.max(utc_day("created_date"))).first()[0]).cast("date")
    covered = spans.select(F.col("rsn").alias("_rsn"), "competition_id", "team", "joined_at", "left_at",
                           utc_day("joined_at").alias("_from"),
                           F.least(F.coalesce(utc_day("left_at"), last_day), last_day).alias("_until"))
    covered = covered.filter(F.col("_from") <= F.col("_until")).withColumn("_day", F.explode(F.sequence("_from", "_until")))
    at = F.col("created_date")
    met = rows.join(covered, (F.col("rsn") == F.col("_rsn")) & (utc_day(at) == F.col("_day")))
    return met.filter((F.col("joined_at") <= at) & (F.col("left_at").isNull() | (at < F.col("left_at")))).drop(
        "_rsn", "_day", "_from", "_until", "joined_at", "left_at")
